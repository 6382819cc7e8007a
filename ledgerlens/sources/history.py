"""The sales history: every delivered file loaded once.

Below the history's folder each load has its own partition in three tables::

    lines/load=<id>/      accepted lines with their typed fields
    refused/load=<id>/    refused lines as delivered, with the reason
    files/load=<id>/      names of the files the load covers
    withdrawn/load=<id>/  names of files taken back
    _commits/<id>/        one-row record, written last

Readers only see loads with a record, so the lines of a file and its name in
the ledger appear together.  A load that stops midway leaves nothing behind
that counts, and the next run loads its files again.  One load runs at a time.

Files delivered by mistake are withdrawn by name.  Their rows stay in place but
count no more, and they aren't loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import discard, stored
from ledgerlens.sources import feed as feed_source
from ledgerlens.sources import layers

SCHEMAS = {
    "lines": feed_source.INGESTED_SCHEMA + ", repeats_original boolean, loaded_at timestamp_ntz",
    "refused": feed_source.QUARANTINE_SCHEMA,
    "files": "file_name string",
    "withdrawn": "file_name string",
}
HISTORY_COLUMNS = ["transaction_id", "customer_id", "product_id", "transaction_date", "quantity", "price", "status", "loaded_at"]


def _stored_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    records = layers.read_records(spark, root)
    loads = records.where(f"array_contains(tables, '{name}')").selectExpr("version AS load") if records is not None else None
    if loads is None or loads.isEmpty():
        return spark.createDataFrame([], SCHEMAS[name])
    rows = spark.read.schema(f"{SCHEMAS[name]}, load string").parquet(f"{root.rstrip('/')}/{name}")
    return rows.join(loads, "load", "left_semi").drop("load")


def read_loaded(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of ``lines``, ``refused`` or ``files`` from all complete loads, without those of withdrawn files.

    A line repeats its original only as long as that file counts.
    """
    rows, withdrawn = (_stored_rows(spark, root, table) for table in (name, "withdrawn"))
    rows = rows.join(withdrawn, "file_name", "left_anti")
    if name == "lines":
        gone = withdrawn.selectExpr("file_name AS _original", "true AS _gone")
        rows = (rows.join(gone, F.expr(f"repeats_original AND {feed_source.ORIGINAL_NAME} = _original"), "left")
                .withColumn("repeats_original", F.expr("repeats_original AND _gone IS NULL")).drop("_original", "_gone"))
    return rows


def load_files(feed: DataFrame, root: str) -> bool:
    """Load the files of ``feed`` that no earlier load covers; False if there are none.

    Lines of a re-delivered file that repeat its original, from this load or an
    earlier one, are kept with ``repeats_original`` set.
    """
    spark = feed.sparkSession
    fresh = feed.join(_stored_rows(spark, root, "files"), "file_name", "left_anti")
    files = stored(fresh.select("file_name").distinct(), "feed-files")
    if files.isEmpty():
        return False
    parsed = stored(feed_source.parse_feed(fresh), "feed-lines")
    earlier = _stored_rows(spark, root, "lines").unionByName(_stored_rows(spark, root, "refused"), allowMissingColumns=True)
    repeats = (feed_source.repeated_lines(parsed, parsed.unionByName(earlier.select(*parsed.columns)))
               .where("accepted").selectExpr("file_name", "line_number", "true AS repeats_original"))
    lines = (parsed.where("reason IS NULL").drop("line", "reason").join(repeats, ["file_name", "line_number"], "left")
             .withColumns({"repeats_original": F.expr("coalesce(repeats_original, false)"), "loaded_at": F.expr("localtimestamp()")}))
    _add(root, {"lines": lines, "refused": parsed.where("reason IS NOT NULL").select("file_name", "line_number", "line", "reason"), "files": files})
    discard(parsed)
    discard(files)
    return True


def _add(root: str, outputs: dict[str, DataFrame]) -> None:
    """Add rows to several tables; the record written last makes them count."""
    load = layers.new_version()
    for name, rows in outputs.items():
        rows.write.parquet(f"{root.rstrip('/')}/{name}/load={load}")
    layers.write_record(rows.sparkSession, root, load, "parquet", list(outputs))


def withdraw_files(names: DataFrame, root: str) -> bool:
    """Take the named files back out; False if none of them counts.  ``names`` has the column file_name."""
    counted = read_loaded(names.sparkSession, root, "files")
    named = stored(counted.join(names.select("file_name"), "file_name", "left_semi"), "withdrawn-files")
    if named.isEmpty():
        return False
    _add(root, {"withdrawn": named})
    discard(named)
    return True


def sales_history(first: DataFrame, root: str) -> DataFrame:
    """The lines of ``first`` and all loaded ones, without those that repeat their original file."""
    loaded = read_loaded(first.sparkSession, root, "lines").where("NOT repeats_original")
    return first.select(*HISTORY_COLUMNS).unionByName(loaded.select(*HISTORY_COLUMNS))
