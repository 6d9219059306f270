"""Structured Streaming jobs that read Parquet file feeds.

Each job is a ``StreamJob`` that can run indefinitely. Functions taking ``(spark, data_dir)`` replay
the tables stored in ``data_dir`` through a job and return its final output table.
"""
