"""Column and shape profiles of raw tables.

One aggregation pass per table computes, for every column, the present and
null counts, the exact number of distinct values and a sample value; the
single result row is then turned into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from ledgerlens.functions import sql
from ledgerlens.functions.missing import null_missing_text

PROFILE_SCHEMA = ("table_name string, column_name string, dtype string, non_null_count bigint, "
                  "null_count bigint, null_pct double, unique_count bigint, sample_value string")


def profile_columns_of(name: str, df: DataFrame) -> DataFrame:
    """Profile every column of one table (missing tokens in text count as null).

    Present counts and sample values come from one plain aggregation.  Each
    column's exact distinct count is its own branch reading only that column,
    so no row is expanded once per column and the branches run side by side.
    """
    cleaned = null_missing_text(df)
    cols = [f"`{c}`" for c in cleaned.columns]
    base = cleaned.agg(
        F.expr("count(1) AS _rows"),
        *[F.expr(f"count({c}) AS _nn{i}") for i, c in enumerate(cols)],
        *[F.expr(f"CAST(first({c}, true) AS STRING) AS _s{i}") for i, c in enumerate(cols)])
    per_column = base.selectExpr("inline(array({}))".format(", ".join(
        f"named_struct('idx', {i}, 'column_name', {sql.quote(f.name)}, 'dtype', "
        f"{sql.quote(f.dataType.simpleString())}, 'rows', _rows, 'nn', _nn{i}, 'sample', _s{i})"
        for i, f in enumerate(cleaned.schema.fields))))
    distinct = None
    for i, c in enumerate(cols):
        one = (cleaned.selectExpr(f"{c} AS v").where("v IS NOT NULL").distinct()
               .agg(F.expr(f"{i} AS idx"), F.expr("count(1) AS unique_count")))
        distinct = one if distinct is None else distinct.unionByName(one)
    return per_column.join(distinct, "idx").selectExpr(
        f"{sql.quote(name)} AS table_name", "column_name", "dtype",
        "CAST(nn AS BIGINT) AS non_null_count",
        "CAST(rows - nn AS BIGINT) AS null_count",
        "CASE WHEN rows > 0 THEN bround((rows - nn) / rows * 100, 2) END AS null_pct",
        "CAST(unique_count AS BIGINT) AS unique_count",
        "sample AS sample_value")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column profiles of several named tables, in one result."""
    parts = [profile_columns_of(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def control_totals_of(name: str, df: DataFrame) -> DataFrame:
    """Per column of one table: rows, values, distinct values, characters of text and sum of amounts.

    They tell whether a table arrived complete and unchanged.  ``text_length``
    is null for columns that aren't text, ``number_total`` for all but doubles.
    """
    texts = {f.name: f"coalesce(sum(char_length({sql.ident(f.name)})), 0)" for f in df.schema.fields if f.dataType == StringType()}
    amounts = {f.name: sql.money_sum(sql.ident(f.name)) for f in df.schema.fields if f.dataType == DoubleType()}
    sums = df.agg(*[F.expr(rule).alias(c) for c, rule in {**texts, **amounts}.items()])
    rows = ", ".join(f"named_struct('column_name', {sql.quote(c)}, 'text_length', {sql.ident(c) if c in texts else 'CAST(NULL AS BIGINT)'}, "
                     f"'number_total', {sql.ident(c) if c in amounts else 'CAST(NULL AS DOUBLE)'})" for c in [*texts, *amounts])
    profile = profile_columns_of(name, df).selectExpr(
        "table_name", "column_name", "non_null_count + null_count AS row_count", "non_null_count", "unique_count AS distinct_count")
    return profile.join(sums.selectExpr(f"inline(array({rows}))"), "column_name", "left").select(
        "table_name", "column_name", "row_count", "non_null_count", "distinct_count", "text_length", "number_total")


def profile_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count (repeats included) and column count of each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
        F.lit(len(df.columns)).cast("int").alias("column_count")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
