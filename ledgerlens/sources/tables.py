"""Reading raw tables.

Raw tables live in a folder as ``<name>.parquet`` (one Parquet dataset per
table).  Headered CSV exports are read by header name and cast to the declared
types, so a file with reordered columns binds correctly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions import sql
from ledgerlens.functions.missing import MISSING_TOKENS, null_missing
from ledgerlens.operators.order_stats import running_totals
from ledgerlens.session import stored
from ledgerlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.CUSTOMERS)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.PRODUCTS)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.TRANSACTIONS)


def read_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three raw tables keyed ``customers``, ``products``, ``transactions``."""
    return {
        "customers": read_customers(spark, data_dir),
        "products": read_products(spark, data_dir),
        "transactions": read_transactions(spark, data_dir),
    }


def read_raw_csv(spark: SparkSession, raw_dir: str, types: dict[str, str] | None = None,
                 multi_line: bool = True) -> dict[str, DataFrame]:
    """The three raw CSV exports (customers.csv, products.csv, transactions.csv), bound by header name.

    ``types`` replaces the declared columns of a table, for example to read
    fractional quantities: ``{"transactions": "..., quantity double, ..."}``.
    """
    return {key: read_csv_table(spark, os.path.join(raw_dir, file), (types or {}).get(key, schema), multi_line=multi_line)
            for key, (file, schema) in schemas.CSV_FILES.items()}


def _decimal_to_long(col):
    # Whole numbers written as "2.0" are accepted; "2.5" or "two" are not.
    d = col.try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


READ_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "inferSchema": False}
# Largest CSV file that one task reads.
WHOLE_FILE_BYTES = 32 * 2**20

_QUOTED = r'"(?:[^"]++|"")*+"'
# A line that starts outside quotes and ends there too, even with stray quotes in its fields.
CLOSED_LINE = rf'^(?:{_QUOTED}[^,]*+|(?!")[^,]*+)(?:,(?:{_QUOTED}[^,]*+|(?!")[^,]*+))*+\z'
# A record whose quotes all enclose a field or are doubled inside one.
REGULAR_RECORD = rf'^(?:{_QUOTED}|[^",]*+)(?:,(?:{_QUOTED}|[^",]*+))*+\z'


def _read_in_parts(spark: SparkSession, path: str, whole: DataFrame) -> DataFrame:
    """The rows of ``whole``, a CSV read with one task per file, read by many tasks per file.

    If every line ends outside quotes, lines are records.  Otherwise a line
    starts a record if an even number of quotes comes before it in its file.
    Where that can't be relied on (a stray quote in a field, or carriage
    returns), ``whole`` is returned.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    found = lines.agg(F.expr("coalesce(bool_or(contains(value, '\\r')), false) AS returns"),
                      F.expr(f"coalesce(bool_and(value RLIKE {sql.quote(CLOSED_LINE)} AND (value = '' OR trim(value) <> '')), true) AS closed")).first()
    if found["returns"]:
        return whole
    if found["closed"]:
        return spark.read.schema(whole.schema).options(**READ_OPTIONS, header=True, lineSep="\n").csv(path)
    placed = lines.selectExpr("value", "_metadata.file_path AS file", "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS line) AS place",
                              "CAST(length(value) - length(replace(value, '\"', '')) AS BIGINT) AS quotes")
    starts = (running_totals(placed, ["file"], "place", ["quotes"])
              .selectExpr("value", "file", "place", "CAST((quotes_upto - quotes) % 2 = 0 AS BIGINT) AS starts").where("starts = 0 OR value <> ''"))
    records = stored(running_totals(starts, ["file"], "place", ["starts"]).groupBy("file", "starts_upto")
                     .agg(F.expr("array_join(transform(array_sort(collect_list(struct(place, value))), x -> x.value), '\n') AS record")), "csv-records")
    if not records.where(f"NOT record RLIKE {sql.quote(REGULAR_RECORD)}").isEmpty():
        return whole
    fields = F.from_csv("record", ", ".join(f"{sql.ident(c)} string" for c in whole.columns),
                        {k: str(v).lower() for k, v in {**READ_OPTIONS, "multiLine": True}.items()})
    # The first record of each file is its header.
    return records.where("starts_upto > 1").select(fields.alias("fields")).select("fields.*")


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    tokens=MISSING_TOKENS,
    strict: bool = True,
    multi_line: bool = True,
    whole: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a headered CSV export, binding columns by header name.

    Every field is read as text (quotes doubled inside quoted fields), missing
    tokens become null, then each declared column is cast by name.  With
    ``strict`` a missing column or a non-null field that does not cast raises
    an error instead of silently turning into null.  Extra columns pass
    through as text after the declared ones.

    Quoted fields may hold line breaks.  Files up to ``whole`` bytes are read by
    one task each, larger ones by many; ``multi_line=False`` spares the look for
    line breaks in files that are known to have none.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    raw = spark.read.options(**READ_OPTIONS, header=True, multiLine=multi_line).csv(path)
    if multi_line and spark.read.format("binaryFile").load(path).where(F.col("length") > whole).count():
        raw = _read_in_parts(spark, path, raw)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    cols = []
    for f in schema.fields:
        text = null_missing(F.col(f"`{f.name}`"), tokens)
        type_name = f.dataType.simpleString()
        if type_name == "bigint":
            value = _decimal_to_long(text)
        elif type_name == "string":
            value = text
        elif type_name == "date":
            value = F.try_to_date(text, "yyyy-MM-dd")
        else:
            value = text.try_cast(type_name)
        if strict and type_name != "string":
            value = F.when(text.isNotNull() & value.isNull(),
                           F.raise_error(F.concat(F.lit(f"{path}: column {f.name} cannot read "), text))
                           .cast(type_name)).otherwise(value)
        cols.append(value.alias(f.name))
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in {f.name for f in schema.fields}]
    return raw.select(*cols, *extra)
