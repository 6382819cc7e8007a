"""Feed ingestion over a folder holding the ``transaction_feed`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import scratch_path
from ledgerlens.sources import feed, history, schemas, tables


def ingest_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files into a new sales history; return its accepted lines."""
    root = scratch_path(spark, "history")
    history.load_files(tables.read_table(spark, data_dir, schemas.FEED), root)
    return history.read_loaded(spark, root, "lines").drop("repeats_original", "loaded_at")


def feed_resend_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_resend_duplicates(tables.read_table(spark, data_dir, schemas.FEED))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.quarantine_feed(tables.read_table(spark, data_dir, schemas.FEED))


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_file_summary(tables.read_table(spark, data_dir, schemas.FEED))
