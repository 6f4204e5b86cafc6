"""Structured Streaming jobs that keep the results of the batch jobs up to date."""
