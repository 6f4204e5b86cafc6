"""Predefined jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write data also take an ``output`` directory, which defaults to a new one under the shared
checkpoint directory. Each ``*_SQL`` constant is the DuckDB reference query for the corresponding
job; the tests compare their results.
"""
