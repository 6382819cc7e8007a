"""Versioned table layers with atomic replacement.

A table ``name`` under ``root`` is a set of immutable version folders plus a
commit log::

    root/name/<version>/part-*        data of one complete write
    root/name/_commits/<version>/     one-row record naming that version
    root/_commits/<version>/          the same for tables written together

A write goes to a fresh version folder; only after Spark's committer has
finished it is the commit record written.  Readers take the newest
committed version, so a job stopped midway leaves the previous version in
force (never a partial or doubled table), and a rerun simply commits a new
version.  Folders starting with ``_`` are hidden from Spark's file readers,
so a half-written commit record is never seen.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions import sql
from ledgerlens.sources.tables import read_csv_table

# CSV options that keep values exactly: quotes doubled inside quoted fields,
# no trimming of leading or trailing spaces, times to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _table_root(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _write_data(df: DataFrame, path: str, fmt: str) -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)


def write_record(spark: SparkSession, folder: str, version: str, fmt: str, tables: list[str]) -> None:
    """Make ``version`` of ``tables`` visible: a one-row record below ``folder``."""
    names = ", ".join(sql.quote(t) for t in tables)
    record = spark.range(1).selectExpr(f"{sql.quote(version)} AS version", f"{sql.quote(fmt)} AS format",
                                       f"array({names}) AS tables", "current_timestamp() AS committed_at")
    record.coalesce(1).write.mode("overwrite").json(f"{folder.rstrip('/')}/_commits/{version}")


def read_records(spark: SparkSession, folder: str) -> DataFrame | None:
    """Commit records (version, format, tables) below ``folder``, or None if there are none yet."""
    try:
        return spark.read.schema("version string, format string, tables array<string>").json(f"{folder.rstrip('/')}/_commits/*")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def write_version(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                  version: str | None = None) -> str:
    """Write ``df`` as a new committed version of table ``name``; return the version id."""
    version = version or new_version()
    _write_data(df, version_path(root, name, version), fmt)
    write_record(df.sparkSession, _table_root(root, name), version, fmt, [name])
    return version


def write_together(outputs: dict[str, DataFrame], root: str, fmt: str = "parquet") -> str:
    """Write several tables as one version: one record, written last, replaces them all at once."""
    version = new_version()
    for name, df in outputs.items():
        _write_data(df, version_path(root, name, version), fmt)
    write_record(df.sparkSession, root, version, fmt, list(outputs))
    return version


def latest_version(spark: SparkSession, root: str, name: str) -> tuple[str, str] | None:
    """(version, format) of the newest committed version, or None if there is none."""
    found = []
    for folder in (_table_root(root, name), root):
        records = read_records(spark, folder)
        if records is not None:
            newest = (records.where(f"tables IS NULL OR array_contains(tables, {sql.quote(name)})")
                      .agg(F.expr("max(struct(version, format)) AS newest")).first()["newest"])
            found += [tuple(newest)] if newest else []
    return max(found, default=None)


def read_latest(spark: SparkSession, root: str, name: str, schema: str | StructType | None = None,
                strict: bool = True) -> DataFrame:
    """Read the newest committed version of table ``name``.

    CSV versions are read by header name and cast to ``schema``; with
    ``strict`` a non-null value that does not read as its type is an error.
    """
    found = latest_version(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    version, fmt = found
    path = f"{_table_root(root, name)}/{version}"
    if fmt == "csv":
        if schema is None:
            raise ValueError("reading a CSV table needs its schema")
        return read_csv_table(spark, path, schema, strict=strict)
    return spark.read.format(fmt).load(path)


def version_path(root: str, name: str, version: str) -> str:
    return f"{_table_root(root, name)}/{version}"
