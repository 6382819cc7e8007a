"""Validation of the raw tables before cleaning: which rows break which column's rule.

A rule is SQL that is true for a failing row.  Each table is read once for all
its rules; failing rows are set aside together with the columns they fail.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import sql
from ledgerlens.operators import cleaning, quality

# Largest list of failing ids sent to every task.
MAX_BROADCAST_IDS = 2_000_000


def flag_ids(rows: DataFrame, column: str, ids: DataFrame, flag: str, max_broadcast: int = MAX_BROADCAST_IDS) -> DataFrame:
    """``rows`` with the boolean ``flag``: whether ``column`` is one of ``ids`` (one column, no repeats)."""
    listed = ids.toDF("_id").withColumn(flag, F.lit(True))
    listed = F.broadcast(listed) if listed.count() <= max_broadcast else listed
    return rows.join(listed, F.col(column) == F.col("_id"), "left").drop("_id").withColumn(flag, F.coalesce(flag, F.lit(False)))


def unknown_ids(rows: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Distinct ids of ``rows`` that ``reference`` lacks."""
    return rows.where(F.col(column).isNotNull()).select(column).distinct().join(reference.select(column), column, "left_anti")


def failing_rows(rows: DataFrame, rules: Mapping[str, str], columns: list[str]) -> DataFrame:
    """The given ``columns`` of all rows that break a rule, and ``failed``: the names of the columns whose rule they break."""
    failed = ", ".join(f"CASE WHEN {rule} THEN {sql.quote(column)} END" for column, rule in rules.items())
    return rows.withColumn("failed", F.expr(f"array_compact(array({failed}))")).where("size(failed) > 0").select(*columns, "failed")


def _with_day(rows: DataFrame, column: str) -> DataFrame:
    return cleaning.parse_date_column(rows.withColumn("_day", F.col(column)), "_day")


def check_customers(customers: DataFrame) -> tuple[DataFrame, Mapping[str, str]]:
    """Raw customers with what their rules read, and the rules."""
    differing = quality.customer_id_conflicts(customers).where("distinct_rows > 1").select("customer_id")
    rows = flag_ids(_with_day(customers, "signup_date"), "customer_id", differing, "_differs")
    return rows, {"customer_id": "_differs", "signup_date": "_day IS NULL", **{c: f"{sql.missing(c)} IS NULL" for c in ("email", "country")}}


def check_products(products: DataFrame) -> tuple[DataFrame, Mapping[str, str]]:
    """Raw products with what their rules read, and the rules."""
    differing = quality.conflicting_product_rows(cleaning.clean_products(products)).select("product_id")
    return flag_ids(products, "product_id", differing, "_differs"), {
        "product_id": "product_id IS NULL OR _differs", "category": f"{sql.missing('category')} IS NULL", "cost_price": "cost_price IS NULL OR cost_price < 0"}


def check_transactions(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, Mapping[str, str]]:
    """Raw transactions with what their rules read, and the rules."""
    rows = flag_ids(_with_day(transactions, "transaction_date"), "customer_id", unknown_ids(transactions, customers, "customer_id"), "_no_customer")
    rows = flag_ids(rows, "product_id", unknown_ids(transactions, products, "product_id"), "_no_product")
    return rows, {
        "transaction_date": "_day IS NULL", "status": f"{sql.missing('status')} IS NULL",
        "quantity": "quantity IS NULL OR quantity < 0", "price": "price IS NULL OR price < 0",
        "customer_id": "customer_id IS NULL OR _no_customer", "product_id": "product_id IS NULL OR _no_product"}


def failure_counts(name: str, row_count: int, failing: DataFrame, columns: list[str]) -> DataFrame:
    """Rows (table_name, column_name, row_count, failed_count, failed_pct) for each column, also where nothing fails."""
    counted = failing.select(F.explode("failed").alias("column_name")).groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    names = failing.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counted, "column_name", "left").selectExpr(
        f"{sql.quote(name)} AS table_name", "column_name", f"{row_count}L AS row_count", "coalesce(n, 0) AS failed_count",
        f"CASE WHEN {row_count} > 0 THEN coalesce(n, 0) / {row_count} * 100 END AS failed_pct")
