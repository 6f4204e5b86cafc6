"""Test the built-in jobs against their reference SQL and through the CLI."""

import duckdb
import pytest
from pyspark.sql.functions import col, transform

from pairwell.llm import __main__ as command_line
from pairwell.llm import jobs
from tests.comparing import assert_rows
from tests.llm.corpora import write_input_tables


def query_parquet(statement, view_name, path_glob):
    with duckdb.connect() as connection:
        connection.read_parquet(path_glob).to_view(view_name)
        return connection.sql(statement).fetchall()


@pytest.mark.parametrize(
    ("job", "statement", "name"),
    [
        (jobs.near_duplicate_classes, jobs.NEAR_DUPLICATE_CLASSES_SQL, "documents"),
        (jobs.url_verdicts, jobs.URL_VERDICTS_SQL, "pages"),
    ],
    ids=["near duplicates", "urls"],
)
def test_job_matches_sql_on_sample_corpus(spark, medium_tables, job, statement, name):
    expected = query_parquet(statement, name, f"{medium_tables}/{name}.parquet")
    assert_rows(job(spark, medium_tables), expected)


def test_embedding_job_matches_sql_with_near_duplicates(spark, tmp_path, small_tables):
    embeddings_df = jobs.read(spark, small_tables, "embeddings")
    shifted = transform("embedding", lambda value: (value + 0.01).cast("float"))
    duplicates_df = embeddings_df.where("vec_id % 3 = 0").select(
        col("vec_id") + 10_000, shifted, "label"
    )
    tables_dir = write_input_tables(
        tmp_path, embeddings=embeddings_df.union(duplicates_df)
    )
    path_glob = f"{tables_dir}/embeddings.parquet/*.parquet"
    expected = query_parquet(jobs.EMBEDDING_CLASSES_SQL, "embeddings", path_glob)
    assert not all(is_kept for *_, is_kept in expected)
    assert_rows(jobs.embedding_classes(spark, tables_dir), expected)


def test_cli_writes_job_output(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["document_fingerprints", small_tables, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.columns == ["doc_id", "fingerprint"]
    assert output_df.count() == jobs.read(spark, small_tables, "documents").count()
