"""Financial reports over sale lines.

Every report drops rows whose grouping key is null, sums money exactly (skip
nulls, 0 when empty), and computes markups and growth with the guarded ratio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import sql
from ledgerlens.functions.arith import money_sum
from ledgerlens.operators.order_stats import running_totals
from ledgerlens.session import stored

MONEY_COLS = ("cost_amount", "selling_amount", "profit")


def _totals():
    return [F.expr(f"{sql.money_sum('cost_amount')} AS total_cost"),
            F.expr(f"{sql.money_sum('selling_amount')} AS total_revenue"),
            F.expr(f"{sql.money_sum('profit')} AS total_profit")]


def totals_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Sums of cost, revenue and profit, and markup, per non-null key combination."""
    kept = lines.where(" AND ".join(f"{sql.ident(k)} IS NOT NULL" for k in keys))
    return kept.groupBy(*keys).agg(*_totals()).selectExpr(
        "*", f"{sql.pct('total_profit', 'total_cost')} AS profit_pct")


def partial_sums(lines: DataFrame, *keys: str) -> DataFrame:
    """Exact cost, revenue and profit per combination of ``keys``, nulls included.

    Reports by some of the keys give the same totals from these few rows as from the lines.
    """
    return lines.groupBy(*keys).agg(*[F.expr(f"sum({sql.money(c)}) AS {c}") for c in MONEY_COLS])


def growth(df: DataFrame, value: str, order: str, partition: list[str] | None = None,
           out: str = "revenue_growth_pct") -> DataFrame:
    """Percent change of ``value`` from the previous row in ``order`` (null for the first)."""
    over = (f"PARTITION BY {', '.join(sql.ident(p) for p in partition)} " if partition else "") + \
        f"ORDER BY {sql.ident(order)}"
    prev = f"lag({sql.ident(value)}) OVER ({over})"
    return df.selectExpr("*", f"{sql.pct(f'{sql.ident(value)} - {prev}', prev)} AS {sql.ident(out)}")


def monthly_trends(lines: DataFrame) -> DataFrame:
    """Per month: cost, revenue, profit, markup and revenue growth over the previous month present."""
    monthly = totals_by(lines, "month")
    # One row per month: the ordered window sees a handful of rows.
    return growth(monthly, "total_revenue", "month").select(
        "month", "total_cost", "total_revenue", "total_profit", "profit_pct", "revenue_growth_pct")


def product_metrics(lines: DataFrame) -> DataFrame:
    """Per sold product (catalogue orphans included): cost, revenue, profit, markup."""
    return totals_by(lines, "product_id")


def category_metrics(lines: DataFrame) -> DataFrame:
    """Per category as written in the catalogue: cost, revenue, profit, markup."""
    return totals_by(lines, "category")


def monthly_aov(lines: DataFrame) -> DataFrame:
    """Per month: revenue, distinct orders and revenue per order.

    Lines are first combined per (month, order), so the distinct count needs
    no row expansion and the month-level shuffle carries one row per order.
    """
    per_order = (lines.where("month IS NOT NULL")
                 .groupBy("month", "transaction_id")
                 .agg(F.expr(f"sum({sql.money('selling_amount')}) AS _rev")))
    return (per_order.groupBy("month")
            .agg(F.expr("CAST(COALESCE(sum(_rev), 0) AS DOUBLE) AS total_revenue"),
                 F.expr("count(transaction_id) AS total_transactions"))
            .selectExpr("*", f"{sql.ratio('total_revenue', 'total_transactions')} AS aov"))


def top_products(product_metrics_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue (ties: smaller id), with position."""
    top = product_metrics_df.orderBy(F.desc("total_revenue"), F.asc("product_id")).limit(n)
    # At most n rows reach the ranking window.
    return top.selectExpr(
        "CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS INT) AS position",
        "product_id", "total_revenue", "profit_pct")


def product_classes(product_metrics_df: DataFrame, a_limit: float = 80, b_limit: float = 95) -> DataFrame:
    """Products in class A, B or C by the share of revenue that better-selling products bring.

    The product that crosses a limit belongs to the class before it, and products
    with equal revenue share a class.  Without any revenue all are in C.
    """
    products = stored(product_metrics_df.select("product_id", "total_revenue"), "product-revenue")
    sums = products.groupBy("total_revenue").agg(F.expr(f"sum({sql.money('total_revenue')}) AS amount"))
    above = running_totals(sums, [], "total_revenue", ["amount"]).selectExpr(
        "total_revenue", f"{sql.pct('amount_all - amount_upto', 'amount_all')} AS revenue_above_pct")
    abc = f"CASE WHEN revenue_above_pct < {a_limit} THEN 'A' WHEN revenue_above_pct < {b_limit} THEN 'B' ELSE 'C' END AS abc_class"
    return products.join(above, "total_revenue").selectExpr("product_id", "total_revenue", "revenue_above_pct", abc)


def monthly_category_trends(lines: DataFrame) -> DataFrame:
    """Per (month, category): totals, markup, and growth over the category's previous month."""
    t = totals_by(lines, "month", "category")
    return growth(t, "total_revenue", "month", ["category"]).select(
        "month", "category", "total_cost", "total_revenue", "total_profit", "profit_pct",
        "revenue_growth_pct")


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Totals by month, by (year, quarter), by year and overall, in one grouping-sets pass."""
    dated = (lines.where(F.col("month").isNotNull())
             .withColumns({"year": F.year("transaction_date").cast("int"),
                           "quarter": F.quarter("transaction_date").cast("int")}))
    rolled = dated.rollup("year", "quarter", "month").agg(
        *_totals(), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter")
             .when(F.col("_gid") == 3, "year").otherwise("total"))
    keys, sums = ["level", "year", "quarter", "month"], ["total_cost", "total_revenue", "total_profit"]
    # Without dated lines there are no groups; the zeros added here keep the grand total.
    zeros = lines.sparkSession.range(1).selectExpr("'total' AS level", "CAST(NULL AS INT) AS year", "CAST(NULL AS INT) AS quarter",
                                                   "CAST(NULL AS STRING) AS month", *[f"0D AS {c}" for c in sums])
    return (rolled.withColumn("level", level).select(*keys, *sums).unionByName(zeros)
            .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]))


def top_products_per_category(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue products within each category (ties: smaller id)."""
    per = (lines.where(F.col("category").isNotNull() & F.col("product_id").isNotNull())
           .groupBy("category", "product_id").agg(money_sum("selling_amount").alias("total_revenue")))
    w = Window.partitionBy("category").orderBy(F.desc("total_revenue"), F.asc("product_id"))
    return (per.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= n)
            .select("category", "position", "product_id", "total_revenue"))


def status_revenue_summary(lines: DataFrame) -> DataFrame:
    """Lines and revenue per (month, cleaned status)."""
    return (lines.where(F.col("month").isNotNull())
            .groupBy("month", "status")
            .agg(F.count(F.lit(1)).alias("line_count"), money_sum("selling_amount").alias("total_revenue")))


def return_rate_by_category(lines: DataFrame) -> DataFrame:
    """Per category: lines, and the share of lines and revenue cancelled or refunded.

    Status text is compared after trimming and lower-casing, so 'Refunded',
    ' refunded' and 'REFUNDED' count alike; lines without a status count as
    neither.  The revenue reports include every status, so this shows how much
    of a category's revenue did not stick.
    """
    status = "lower(regexp_replace(status, '(?U)^\\\\s+|\\\\s+$', ''))"
    lost = f"{status} IN ('cancelled', 'refunded')"
    return (lines.where("category IS NOT NULL")
            .groupBy("category")
            .agg(F.expr("count(1) AS line_count"),
                 F.expr(f"count_if({lost}) AS lost_lines"),
                 F.expr(f"{sql.money_sum('selling_amount')} AS total_revenue"),
                 F.expr(f"CAST(COALESCE(sum(CASE WHEN {lost} THEN {sql.money('selling_amount')} END), 0) AS DOUBLE)"
                        " AS lost_revenue"))
            .selectExpr("category", "line_count", "lost_lines", "total_revenue", "lost_revenue",
                        f"{sql.pct('lost_lines', 'line_count')} AS lost_line_pct",
                        f"{sql.pct('lost_revenue', 'total_revenue')} AS lost_revenue_pct"))
