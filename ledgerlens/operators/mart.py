"""Sales as one fact table with dimensions, and proof that written reports add up to the sale lines.

The reports join sale lines to the catalogue as it is, so an id that is listed
twice counts its lines twice.  A dimension has each id once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import sql

PRODUCT_DETAILS = ("product_name", "category", "cost_price")
CUSTOMER_DETAILS = ("country", "signup_date")

# The column of a sale line that decides whether a report counts it.
REPORT_KEYS = {"monthly_trends": "month", "monthly_aov": "month", "product_metrics": "product_id", "category_metrics": "category",
               "customer_behavior": "customer_id", "segment_summary": "customer_id"}


def sales_facts(clean_transactions: DataFrame) -> DataFrame:
    """One row per clean transaction line, with its amount."""
    return clean_transactions.selectExpr("transaction_id", "customer_id", "product_id", "transaction_date", "quantity", "price", "status",
                                         "price * quantity AS selling_amount")


def dimension(facts: DataFrame, source: DataFrame, key: str, details: Sequence[str]) -> DataFrame:
    """One row per id of either table, null counting as an id, with the details of one of its ``source`` rows.

    Of rows that differ, the one with the greatest details in column order is
    taken.  An id that ``source`` lacks has null details.
    """
    listed = source.select(key, F.struct(*details).alias("details"))
    seen = facts.select(key).distinct()
    return (listed.unionByName(seen, allowMissingColumns=True).groupBy(key).agg(F.max("details").alias("details"))
            .select(key, *[f"details.{c}" for c in details]))


def with_dimensions(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """``facts`` with the details of each dimension, by its id column; the number of rows stays the same."""
    for key, table in dimensions.items():
        facts = facts.join(table.withColumnRenamed(key, "_id"), F.expr(f"{sql.ident(key)} <=> _id"), "left").drop("_id")
    return facts


def reconcile_reports(reports: Mapping[str, DataFrame], clean_transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Per report with revenue: its sum, the revenue sold, and what the report repeats and leaves out.

    Up to rounding, ``report_revenue`` is ``sales_revenue`` plus
    ``repeated_revenue``, which comes from ids that the catalogue lists more than
    once, minus ``left_out_revenue``, which has no key that the report groups on.
    """
    amount = sql.money("selling_amount")
    sold = sales_facts(clean_transactions).agg(F.expr(f"coalesce(sum({amount}), 0) AS sold"))
    keys = sorted(set(REPORT_KEYS.values()))
    counted = lines.agg(F.expr(f"coalesce(sum({amount}), 0) AS counted"),
                        *[F.expr(f"coalesce(sum(CASE WHEN {k} IS NULL THEN {amount} END), 0) AS without_{k}") for k in keys])
    sums = None
    for name, key in REPORT_KEYS.items():
        one = reports[name].agg(F.expr(f"{sql.money_sum('total_revenue')} AS report_revenue")).selectExpr(
            f"{sql.quote(name)} AS report_name", f"{sql.quote(key)} AS _key", "report_revenue")
        sums = one if sums is None else sums.unionByName(one)
    left_out = "CASE _key " + " ".join(f"WHEN {sql.quote(k)} THEN without_{k}" for k in keys) + " END"
    # Both tables joined here have one row.
    return sums.crossJoin(F.broadcast(sold)).crossJoin(F.broadcast(counted)).selectExpr(
        "report_name", "report_revenue", "CAST(sold AS DOUBLE) AS sales_revenue", "CAST(counted - sold AS DOUBLE) AS repeated_revenue",
        f"CAST({left_out} AS DOUBLE) AS left_out_revenue")
