"""Approximate aggregates for very large inputs.

They trade a bounded error for constant memory per group: quantiles come
from Spark's mergeable quantile sketch (``percentile_approx``, relative rank
error 1/accuracy), distinct counts from HyperLogLog++
(``approx_count_distinct``).  Partial sketches are combined map-side, so a
hot group never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.customers import SEGMENTS

# Quantile sketch accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_median_price_by_product(transactions: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per non-null product: a price whose rank is within n/accuracy of the median, and the price count."""
    return (transactions.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.percentile_approx("price", 0.5, accuracy).alias("approx_median"),
                 F.count("price").alias("price_count")))


def approx_distinct_customers_monthly(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: estimated distinct buying customers and the exact line count."""
    return (lines.where(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
                 F.count(F.lit(1)).alias("line_count")))


def approx_value_segments(totals: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Low/Medium/High by revenue, with tercile edges from the quantile sketch."""
    edges = totals.agg(F.percentile_approx("total_revenue", [1 / 3, 2 / 3], accuracy).alias("e"))
    v = F.col("total_revenue")
    seg = (F.when(v <= F.col("e")[0], SEGMENTS[0]).when(v <= F.col("e")[1], SEGMENTS[1])
           .otherwise(SEGMENTS[2]))
    return (totals.crossJoin(F.broadcast(edges))
            .select("customer_id", "total_revenue", seg.alias("value_segment")))


def top_products_by_units(clean_transactions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products selling the most units.

    Unit totals per product are exact: partial sums are combined map-side, so
    the shuffle carries one row per product and partition however skewed the
    popularity, and the top ``n`` are then taken without a global sort.
    """
    totals = (clean_transactions.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
              .groupBy("product_id").agg(F.sum("quantity").alias("est_quantity")))
    return totals.orderBy(F.desc("est_quantity"), F.asc("product_id")).limit(n)


def approx_line_value_quantiles(lines: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per month: count of line values and their approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx("selling_amount", [0.5, 0.9, 0.99], accuracy)
    return (lines.where(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.count("selling_amount").alias("n"), q.alias("_q"))
            .select("month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))

