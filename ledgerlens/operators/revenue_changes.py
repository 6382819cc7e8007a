"""Why revenue figures move: late lines within a month, and products between months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import sql
from ledgerlens.operators.order_stats import median_from_counts
from ledgerlens.session import stored, tasks_for

NOW = 1_000_000


def _month_number(date: str) -> str:
    return f"year({date}) * 12 + month({date})"


def medians_as_of(prices: DataFrame, wanted: DataFrame) -> DataFrame:
    """Median price per wanted (product_id, as_of): over the prices whose ``arrived`` is no later.

    Prices are first counted per product, price and arrival month, so what is
    added up for each date is those counts and not the lines.  Each count is added
    up for many dates, so a task gets few of them.
    """
    counts = stored(prices.where("product_id IS NOT NULL AND price IS NOT NULL")
                    .groupBy("product_id", "price", "arrived").agg(F.count(F.lit(1)).alias("n")), "price-counts")
    tasks = tasks_for(counts.sparkSession, counts.count(), 200_000)
    known = (wanted.repartition(tasks, "product_id").join(counts.repartition(tasks, "product_id"), "product_id").where("arrived <= as_of")
             .groupBy("product_id", "as_of", "price").agg(F.sum("n").alias("n")))
    return median_from_counts(known, ["product_id", "as_of"], "price", "n", out="median")


def monthly_revenue_restatement(clean_lines: DataFrame, clean_products: DataFrame, close_days: int = 5) -> DataFrame:
    """Per sale month: revenue as first reported, revenue now, and the lines that arrived in between.

    ``clean_lines`` are clean transactions whose missing prices are still null.
    A month closes ``close_days`` days after its end.  Its first report knows
    only the lines that had arrived by then, and fills their missing prices with
    the medians of those lines; today's figure uses all of them.
    """
    # A line is known to every month that closes after it arrived.
    arrival = f"loaded_at - INTERVAL '{int(close_days)}' DAY"
    rows = clean_lines.selectExpr("product_id", "quantity", "price", f"{_month_number(arrival)} AS arrived",
                                  f"{_month_number('transaction_date')} AS sold", "date_format(transaction_date, 'yyyy-MM') AS month")
    amount = sql.money("price * quantity")
    # Lines without a price stay apart by quantity, so that each is rounded as in the reports.
    parts = (rows.where("sold IS NOT NULL")
             .selectExpr("*", "price IS NULL AS unpriced", "CASE WHEN price IS NULL THEN quantity END AS units")
             .groupBy("month", "sold", "product_id", "unpriced", "units")
             .agg(F.count(F.lit(1)).alias("lines_now"), F.expr("count_if(arrived <= sold) AS lines_then"),
                  F.expr(f"sum({amount}) AS known_now"), F.expr(f"sum(CASE WHEN arrived <= sold THEN {amount} END) AS known_then")))
    parts = stored(parts, "month-parts")
    wanted = (parts.where("unpriced AND product_id IS NOT NULL")
              .selectExpr("product_id", f"explode(array(sold, {NOW})) AS as_of").distinct())
    medians = medians_as_of(rows, wanted)
    then = medians.where(f"as_of < {NOW}").selectExpr("product_id", "as_of AS sold", "true AS unpriced", "median AS median_then")
    now = medians.where(f"as_of = {NOW}").selectExpr("product_id", "true AS unpriced", "median AS median_now")
    # An id that the catalogue lists twice doubles its lines, as in the reports.
    listed = clean_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("listed")).withColumnRenamed("product_id", "_pid")
    filled = (parts.join(then, ["product_id", "sold", "unpriced"], "left").join(now, ["product_id", "unpriced"], "left")
              .join(listed, F.expr("product_id <=> _pid"), "left").withColumn("listed", F.expr("coalesce(listed, 1)")))

    def revenue(when: str) -> str:
        imputed = f"CAST({sql.money(f'median_{when} * units')} * lines_{when} AS {sql.MONEY})"
        return f"CAST(coalesce(sum(CAST((coalesce(known_{when}, 0) + coalesce({imputed}, 0)) * listed AS {sql.MONEY})), 0) AS DOUBLE)"

    return (filled.groupBy("month")
            .agg(F.expr(f"{revenue('then')} AS reported_revenue"), F.expr(f"{revenue('now')} AS current_revenue"))
            .join(parts.groupBy("month").agg(F.expr("sum(lines_now - lines_then) AS late_rows")), "month")
            .selectExpr("*", f"{sql.pct('current_revenue', 'reported_revenue')} AS restated_pct"))


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Per month but the first: its revenue change over the month before, split into four effects that add up to it.

    Products sold in both months change revenue through volume (at the old mean
    price) and price; all others are new or lost.  A null product counts as one
    product, and the month before is the latest earlier one with sales.
    """
    per_product = (lines.where("month IS NOT NULL").groupBy("month", "product_id")
                   .agg(F.expr("coalesce(sum(CASE WHEN selling_amount IS NOT NULL THEN quantity END), 0) AS units"),
                        F.expr(f"coalesce(sum({sql.money('selling_amount')}), 0) AS amount")))
    # One row per month.
    months = per_product.groupBy("month").agg(F.sum("amount").alias("revenue")).selectExpr(
        "month", "revenue", "lead(month) OVER (ORDER BY month) AS next_month")
    before = per_product.join(months.where("next_month IS NOT NULL"), "month").selectExpr(
        "next_month AS month", "product_id", "units AS q0", "amount AS r0", "0L AS q1", "0 AS r1")
    after = per_product.selectExpr("month", "product_id", "0L AS q0", "0 AS r0", "units AS q1", "amount AS r1")
    sides = (before.unionByName(after).groupBy("month", "product_id")
             .agg(*[F.expr(f"CAST(sum({c}) AS DOUBLE) AS {c}") for c in ("q0", "r0", "q1", "r1")]))
    both = "q0 <> 0 AND q1 <> 0"
    effects = sides.groupBy("month").agg(
        F.expr(f"sum(CASE WHEN {both} THEN (q1 - q0) * r0 / q0 ELSE 0 END) AS volume_effect"),
        F.expr(f"sum(CASE WHEN {both} THEN r1 - q1 * r0 / q0 ELSE 0 END) AS price_effect"),
        F.expr(f"sum(CASE WHEN {both} THEN 0 ELSE r1 END) AS new_products"),
        F.expr(f"0 - sum(CASE WHEN {both} THEN 0 ELSE r0 END) AS lost_products"))
    changes = months.selectExpr("month", "CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DOUBLE) AS revenue_change")
    return changes.where("revenue_change IS NOT NULL").join(effects, "month").select(
        "month", "revenue_change", "volume_effect", "price_effect", "new_products", "lost_products")
