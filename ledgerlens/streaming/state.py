"""Exactly-once state tables for ``foreachBatch`` handlers.

A micro-batch handler derives the new contents of a state table from the
version committed by the previous batch and writes them as the version named
after its own batch id (see ``ledgerlens.sources.layers``).  When Spark
replays a batch after a failure, the handler finds its version already
committed and does nothing, so no batch is applied twice or lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import layers


def batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    try:
        rows = spark.read.schema("version string").json(f"{root.rstrip('/')}/{name}/_commits/*").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise
    return sorted(r["version"] for r in rows)


def is_committed(spark: SparkSession, root: str, name: str, batch_id: int) -> bool:
    return batch_version(batch_id) in committed_versions(spark, root, name)


def read_before(spark: SparkSession, root: str, name: str, batch_id: int, schema: str) -> DataFrame:
    """The state table as committed by the latest batch before ``batch_id`` (empty if none)."""
    older = [v for v in committed_versions(spark, root, name) if v < batch_version(batch_id)]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(layers.version_path(root, name, older[-1]))


def read_current(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The latest committed state table (empty if none)."""
    versions = committed_versions(spark, root, name)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(layers.version_path(root, name, versions[-1]))


def read_added(spark: SparkSession, root: str, name: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows of a table whose versions hold only what their batch added, up to the batch ``before`` if given."""
    versions = [v for v in committed_versions(spark, root, name) if before is None or v < batch_version(before)]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[layers.version_path(root, name, v) for v in versions])


def add_new(rows: DataFrame, root: str, name: str, batch_id: int, schema: str) -> DataFrame:
    """Add the distinct ``rows`` that no earlier batch added (nulls equal), once per batch; return them."""
    spark = rows.sparkSession
    if not is_committed(spark, root, name, batch_id):
        rows = rows.distinct()
        earlier = read_added(spark, root, name, schema, before=batch_id)
        commit(rows.join(earlier, null_safe_match(rows, earlier, rows.columns), "left_anti"), root, name, batch_id)
    return spark.read.schema(schema).parquet(layers.version_path(root, name, batch_version(batch_id)))


def commit(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    layers.write_version(df, root, name, "parquet", version=batch_version(batch_id))


def write_pending(df: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """Write a batch's version of a table, which counts only after ``commit_pending``; return it as written."""
    path = layers.version_path(root, name, batch_version(batch_id))
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def commit_pending(spark: SparkSession, root: str, name: str, batch_id: int) -> None:
    layers.write_record(spark, f"{root.rstrip('/')}/{name}", batch_version(batch_id), "parquet", [name])


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def merge_add(old: DataFrame, delta: DataFrame, keys: Sequence[str], adds: Sequence[str],
              mins: Sequence[str] = (), maxs: Sequence[str] = ()) -> DataFrame:
    """Combine two keyed tables: sum ``adds``, keep the least ``mins`` and greatest ``maxs``."""
    both = old.unionByName(delta.select(*old.columns))
    aggs = ([F.sum(c).alias(c) for c in adds] + [F.min(c).alias(c) for c in mins]
            + [F.max(c).alias(c) for c in maxs])
    return both.groupBy(*keys).agg(*aggs).select(*old.columns)
