"""Incremental maintenance of the clean transactions table.

Raw lines arrive in batches cut by arrival time (``loaded_at``).  Merging a
batch keeps the clean table equal to a full clean of everything arrived so
far: new lines are cleaned and appended, and because a product's median
price moves when new prices arrive, imputed prices are computed again.  A
product that the batch doesn't touch gets the same median as before.

The table is a versioned layer (see ``ledgerlens.sources.layers``) whose
version ids are the batch cut-offs, so committing the table and recording
the cut-off are one step.  A run stopped at any point resumes after the last
committed cut-off; no batch is applied twice or skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.missing import null_missing_text
from ledgerlens.operators import cleaning
from ledgerlens.session import discard, scratch_path, stored
from ledgerlens.sources import layers, schemas, tables
from ledgerlens.streaming import state

TABLE = "clean_transactions"
CLEAN_COLUMNS = ["transaction_id", "customer_id", "product_id", "transaction_date", "quantity", "price",
                 "status", "loaded_at", "status_missing"]
STORED_SCHEMA = schemas.CLEAN_TRANSACTIONS + ", price_was_missing boolean"


def _cutoff_version(cutoff: dt.datetime) -> str:
    return cutoff.strftime("%Y%m%dT%H%M%S%f")


def _cutoff_time(version: str) -> dt.datetime:
    return dt.datetime.strptime(version, "%Y%m%dT%H%M%S%f")


def last_cutoff(spark: SparkSession, root: str) -> str | None:
    versions = state.committed_versions(spark, root, TABLE)
    return versions[-1] if versions else None


def _clean_new_lines(raw: DataFrame) -> DataFrame:
    t = null_missing_text(raw, [c for c in raw.columns if c != "transaction_date"])
    t = cleaning.parse_date_column(t, "transaction_date")
    t = t.withColumn("price_was_missing", F.col("price").isNull())
    return cleaning.flag_and_fill(t, "status", "status_missing", "Unknown")


def merge_batch(spark: SparkSession, root: str, raw_batch: DataFrame, cutoff: dt.datetime) -> bool:
    """Merge raw lines arrived up to ``cutoff``; returns False when that cut-off is already committed."""
    version = _cutoff_version(cutoff)
    done = last_cutoff(spark, root)
    if done is not None and done >= version:
        return False
    old = (spark.read.parquet(layers.version_path(root, TABLE, done)) if done
           else spark.createDataFrame([], STORED_SCHEMA))
    new = _clean_new_lines(raw_batch).select(*old.columns)
    arrived = old.unionByName(new).withColumn("price", F.expr("CASE WHEN NOT price_was_missing THEN price END"))
    refreshed = cleaning.impute_group_median(arrived, "price", "product_id").select(*old.columns)
    layers.write_version(refreshed, root, TABLE, version=version)
    return True


def merge_arrivals(spark: SparkSession, raw: DataFrame, root: str, cutoffs: list[dt.datetime]) -> DataFrame:
    """Merge ``raw`` in arrival batches ending at each cut-off.

    A batch holds the lines that arrived after the last committed cut-off, so
    a later call may bring new lines and any new cut-offs without merging a
    line twice.
    """
    done = last_cutoff(spark, root)
    merged_to = _cutoff_time(done) if done else None
    for cutoff in sorted(cutoffs):
        if merged_to is None or cutoff > merged_to:
            batch = raw.where(F.col("loaded_at") <= F.lit(cutoff))
            if merged_to is not None:
                batch = batch.where(F.col("loaded_at") > F.lit(merged_to))
            batch = stored(batch, "arrivals")
            merge_batch(spark, root, batch, cutoff)
            discard(batch)
            merged_to = cutoff
    return current_table(spark, root)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean transactions table after the last committed batch."""
    done = last_cutoff(spark, root)
    if done is None:
        return spark.createDataFrame([], schemas.CLEAN_TRANSACTIONS)
    return spark.read.parquet(layers.version_path(root, TABLE, done)).select(*CLEAN_COLUMNS)


def arrival_cutoffs(raw: DataFrame, batches: int) -> list[dt.datetime]:
    """``batches`` cut-offs splitting the arrival-time range evenly; the last is the latest arrival."""
    row = raw.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if row["lo"] is None:
        return []
    step = (row["hi"] - row["lo"]) / batches
    return [row["lo"] + step * (i + 1) for i in range(batches - 1)] + [row["hi"]]


def incremental_clean_merge(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Clean shop_transactions in ``batches`` arrival batches into a fresh table; return the result."""
    raw = tables.read_table(spark, data_dir, schemas.TRANSACTIONS)
    root = scratch_path(spark, "incremental-clean")
    return merge_arrivals(spark, raw, root, arrival_cutoffs(raw, batches))
