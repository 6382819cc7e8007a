"""Customer reports over sale lines.

Per-customer measures are built in two aggregation steps: lines are first
combined per (customer, order), then per customer.  Map-side partial
aggregation keeps a hot customer (such as a guest-checkout account holding a
large share of all lines) from landing in one task as raw rows.

Value segments use exact terciles of customer revenue: the values at
zero-based ranks floor((n-1)/3) and floor(2(n-1)/3).  They are found with
distributed running counts, never a sort of all customers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import sql
from ledgerlens.functions.arith import money, money_sum, pct, ratio
from ledgerlens.operators.order_stats import group_values_at_ranks, values_at_ranks
from ledgerlens.session import cut_lineage, stored

SEGMENTS = ("Low", "Medium", "High")
PERIODS = (15, 12, 9, 6, 3)

BEHAVIOR_COLUMNS = [
    "customer_id", "total_transactions", "total_quantity", "total_revenue", "avg_order_value",
    "first_purchase", "last_purchase", "value_segment",
]


def reference_date(lines: DataFrame) -> DataFrame:
    """One row: the latest non-null transaction date (null when none)."""
    return lines.agg(F.max("transaction_date").alias("ref_date"))


def _window_start(n_months: int) -> str:
    """SQL aggregate: the first day of the window of ``n_months`` before the latest sale date."""
    return f"add_months(max(transaction_date), -{int(n_months)})"


def trailing_months(lines: DataFrame, n_months: int, ref_date=None) -> DataFrame:
    """Lines dated on or after ``ref_date`` minus ``n_months`` calendar months (no upper bound).

    The cutoff day is clamped to the month's end (2024-05-31 minus 3 months is
    2024-02-29).  Without ``ref_date`` the latest sale date anchors the window;
    it reaches the lines through a broadcast of its one-row table.
    """
    if ref_date is not None:
        cutoff = F.add_months(F.lit(ref_date).cast("date"), -int(n_months))
        return lines.where(F.col("transaction_date") >= cutoff)
    ref = lines.agg(F.expr(f"{_window_start(n_months)} AS _cutoff"))
    return lines.crossJoin(F.broadcast(ref)).where("transaction_date >= _cutoff").drop("_cutoff")


def customer_totals(lines: DataFrame) -> DataFrame:
    """Per non-null customer: orders, units, revenue, mean line value, first and last purchase."""
    per_order = (lines.where("customer_id IS NOT NULL")
                 .groupBy("customer_id", "transaction_id")
                 .agg(F.expr("sum(quantity) AS _qty"),
                      F.expr(f"sum({sql.money('selling_amount')}) AS _rev"),
                      F.expr("count(selling_amount) AS _priced"),
                      F.expr("min(transaction_date) AS _first"),
                      F.expr("max(transaction_date) AS _last")))
    return per_order.groupBy("customer_id").agg(
        F.expr("count(transaction_id) AS total_transactions"),
        F.expr("CAST(COALESCE(sum(_qty), 0) AS BIGINT) AS total_quantity"),
        F.expr("CAST(COALESCE(sum(_rev), 0) AS DOUBLE) AS total_revenue"),
        F.expr(f"{sql.ratio('CAST(sum(_rev) AS DOUBLE)', 'sum(_priced)')} AS avg_order_value"),
        F.expr("min(_first) AS first_purchase"),
        F.expr("max(_last) AS last_purchase"),
    )


def first_purchases(lines: DataFrame) -> DataFrame:
    """Per non-null customer: the day of the first purchase (null when no line is dated)."""
    return lines.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.expr("min(transaction_date) AS first_purchase"))


def tercile_edges(customers: DataFrame, value: str = "total_revenue") -> tuple:
    """Exact tercile edges (e1, e2) of ``value`` over all rows, or (None, None) when empty."""
    edges = values_at_ranks(customers, {value: lambda n: [(n - 1) // 3, 2 * (n - 1) // 3] if n else []})
    got = edges[value]
    return (got[0], got[1]) if got else (None, None)


def label_segments(customers: DataFrame, e1, e2, value: str = "total_revenue",
                   labels: Sequence[str] = SEGMENTS) -> DataFrame:
    """Low when value <= e1, Medium when <= e2, else High; equal values share a label."""
    v = sql.ident(value)
    lit = lambda x: "CAST(NULL AS DOUBLE)" if x is None else f"CAST({float(x)!r} AS DOUBLE)"
    seg = (f"CASE WHEN {v} IS NULL THEN CAST(NULL AS STRING) WHEN {v} <= {lit(e1)} THEN {sql.quote(labels[0])} "
           f"WHEN {v} <= {lit(e2)} THEN {sql.quote(labels[1])} ELSE {sql.quote(labels[2])} END")
    return customers.selectExpr("*", f"{seg} AS value_segment")


def customer_behavior(lines: DataFrame) -> DataFrame:
    """Per-customer behaviour with a Low/Medium/High segment from revenue terciles."""
    totals = cut_lineage(customer_totals(lines))
    e1, e2 = tercile_edges(totals)
    return label_segments(totals, e1, e2).select(*BEHAVIOR_COLUMNS)


def segment_migration(lines: DataFrame, labels: Sequence[str] = SEGMENTS) -> DataFrame:
    """Customers and revenue moving between value segments from one calendar year to the next.

    Segments are revenue terciles within each year.  A customer without a line
    in one of the two years is in segment ``None`` there.  Only years whose
    preceding year has customers too are listed.
    """
    spent = stored(lines.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
                   .groupBy(F.year("transaction_date").alias("year"), "customer_id")
                   .agg(F.expr(f"{sql.money_sum('selling_amount')} AS revenue")), "yearly-revenue")
    edges = group_values_at_ranks(spent, ["year"], "revenue", {"e1": "floor((n - 1) / 3)", "e2": "floor(2 * (n - 1) / 3)"})
    low, medium, high = map(sql.quote, labels)
    # One row per year.
    years = edges.selectExpr("*", "lag(year) OVER (ORDER BY year) = year - 1 AS follows", "lead(year) OVER (ORDER BY year) = year + 1 AS continues")
    placed = spent.join(F.broadcast(years), "year").selectExpr(
        "*", f"CASE WHEN revenue <= e1 THEN {low} WHEN revenue <= e2 THEN {medium} ELSE {high} END AS segment")
    sides = placed.where("follows").selectExpr("year", "customer_id", "segment AS after", "revenue AS revenue_after").unionByName(
        placed.where("continues").selectExpr("year + 1 AS year", "customer_id", "segment AS before", "revenue AS revenue_before"), allowMissingColumns=True)
    moves = sides.groupBy("year", "customer_id").agg(*[F.max(c).alias(c) for c in ("before", "after", "revenue_before", "revenue_after")])
    return (moves.groupBy("year", F.expr("coalesce(before, 'None') AS from_segment"), F.expr("coalesce(after, 'None') AS to_segment"))
            .agg(F.count(F.lit(1)).alias("customers"), *[F.expr(f"{sql.money_sum(c)} AS {c}") for c in ("revenue_before", "revenue_after")]))


def top_customers(behavior: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue (ties: smaller id), with position."""
    top = behavior.orderBy(F.desc("total_revenue"), F.asc("customer_id")).limit(n)
    # At most n rows reach the ranking window.
    return top.selectExpr(
        "CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INT) AS position",
        *BEHAVIOR_COLUMNS)


def segment_summary(behavior: DataFrame, labels: Sequence[str] = SEGMENTS) -> DataFrame:
    """Customers, revenue, mean revenue and revenue share per segment present."""
    seg = (behavior.where(F.col("value_segment").isNotNull())
           .groupBy("value_segment")
           .agg(F.count(F.lit(1)).alias("num_customers"),
                money_sum("total_revenue").alias("total_revenue")))
    # At most three rows: the whole-table window is tiny.
    everything = Window.partitionBy()
    order = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("value_segment"))
    return (seg.withColumn("avg_revenue_per_customer", ratio("total_revenue", "num_customers"))
            .withColumn("revenue_pct", pct("total_revenue", F.sum("total_revenue").over(everything)))
            .orderBy(order)
            .select("value_segment", "num_customers", "total_revenue",
                    "avg_revenue_per_customer", "revenue_pct"))


def customer_windows(lines: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Per customer: last dated purchase and distinct orders on or after each cutoff.

    The cutoff of period n is the reference date minus n calendar months
    (clamped to month end).  The one-row cutoff table is joined to every
    customer row by a broadcast nested-loop join.
    """
    cutoffs = lines.agg(*[F.expr(f"{_window_start(n)} AS _c{n}") for n in periods])
    per_order = (lines.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
                 .groupBy("customer_id", "transaction_id")
                 .agg(F.expr("max(transaction_date) AS _d")))
    joined = per_order.crossJoin(F.broadcast(cutoffs))
    return joined.groupBy("customer_id").agg(
        F.expr("max(_d) AS last_date"),
        *[F.expr(f"count_if(transaction_id IS NOT NULL AND _d >= _c{n}) AS _o{n}") for n in periods],
        *[F.expr(f"first(_c{n}) AS _c{n}") for n in periods],
    )


def _per_period(summary_row: DataFrame, periods: Sequence[int], value_expr, out: str, out_type: str):
    parts = ", ".join(f"{n}, {value_expr.format(n=n)}" for n in periods)
    return summary_row.selectExpr(f"stack({len(periods)}, {parts}) as (period_months, {out})").selectExpr(
        "CAST(period_months AS INT) AS period_months", f"CAST({out} AS {out_type}) AS {out}")


def active_customers_summary(lines: DataFrame, periods: Sequence[int] = PERIODS, windows: DataFrame | None = None) -> DataFrame:
    """Distinct customers with a line on or after each trailing-window cutoff (always one row per period).

    ``windows`` are the lines' ``customer_windows``, if they are at hand.
    """
    w = customer_windows(lines, periods) if windows is None else windows
    counts = w.agg(*[F.expr(f"count_if(last_date >= _c{n}) AS a{n}") for n in periods])
    return _per_period(counts, periods, "a{n}", "active_customers", "bigint")


def repeat_customer_summary(lines: DataFrame, periods: Sequence[int] = PERIODS, windows: DataFrame | None = None) -> DataFrame:
    """Share of each window's active customers with more than one distinct order in it.

    ``windows`` are the lines' ``customer_windows``, if they are at hand.
    """
    w = customer_windows(lines, periods) if windows is None else windows
    counts = w.agg(*[F.expr(f"count_if(last_date >= _c{n}) AS a{n}") for n in periods],
                   *[F.expr(f"count_if(_o{n} > 1) AS r{n}") for n in periods])
    rates = counts.selectExpr(*[f"CASE WHEN a{n} > 0 THEN r{n} / a{n} * 100 END AS p{n}" for n in periods])
    return _per_period(rates, periods, "p{n}", "repeat_customer_rate_pct", "double")


def customer_country_summary(clean_customers_df: DataFrame) -> DataFrame:
    """Customer rows (non-null id, repeats counted) per standardized country."""
    return (clean_customers_df.where(F.col("country").isNotNull())
            .groupBy("country").agg(F.count("customer_id").alias("customer_count")))


def quantile_scores(df: DataFrame, specs: Sequence[tuple[str, str, bool]], parts: int = 5) -> DataFrame:
    """Add a 1..parts score per (value column, output column, reverse) spec.

    The raw score is 1 + the number of quantile edges strictly below the
    value, edge k being the value at zero-based rank floor(k(m-1)/parts) of
    the column's m non-null values; ``reverse`` gives parts + 1 - raw score.
    A null value gets a null score; equal values share a score.  The edges of
    all columns are found together.
    """
    edges = values_at_ranks(df, {v: (lambda m: [k * (m - 1) // parts for k in range(1, parts)] if m else [])
                                 for v, _, _ in specs})
    out = df
    for value, name, reverse in specs:
        raw = F.lit(1)
        for e in edges[value]:
            raw = raw + F.when(F.lit(e) < F.col(value), 1).otherwise(0)
        score = (F.lit(parts + 1) - raw) if reverse else raw
        out = out.withColumn(name, F.when(F.col(value).isNotNull(), score.cast("int")))
    return out


def customer_rfm_scores(behavior: DataFrame, ref: DataFrame) -> DataFrame:
    """Recency (days from last purchase to the reference date), frequency and monetary value, scored 1-5."""
    base = (behavior.crossJoin(F.broadcast(ref))
            .select("customer_id",
                    F.datediff("ref_date", "last_purchase").cast("int").alias("recency_days"),
                    F.col("total_transactions").alias("frequency"),
                    F.col("total_revenue").alias("monetary")))
    base = cut_lineage(base)
    scored = quantile_scores(base, [("recency_days", "r_score", True),
                                    ("frequency", "f_score", False),
                                    ("monetary", "m_score", False)])
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def _month_index(month_col) -> F.Column:
    d = F.to_date(F.concat(month_col, F.lit("-01")), "yyyy-MM-dd")
    return F.year(d) * 12 + F.month(d)


def cohort_retention(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort buying again n calendar months later."""
    cohorts = (firsts.where(F.col("first_purchase").isNotNull())
               .select("customer_id", F.date_format("first_purchase", "yyyy-MM").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (lines.where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
              .select("customer_id", "month").distinct())
    joined = active.join(cohorts, "customer_id").withColumn(
        "months_since", (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int"))
    return (joined.groupBy("cohort_month", "months_since")
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size") * 100).alias("retention_pct")))


def cohort_revenue_retention(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Revenue of each first-purchase-month cohort n calendar months later, and its share of the first month's."""
    cohorts = firsts.where("first_purchase IS NOT NULL").selectExpr(
        "customer_id", "date_format(first_purchase, 'yyyy-MM') AS cohort_month")
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    monthly = (lines.where("customer_id IS NOT NULL AND month IS NOT NULL").groupBy("customer_id", "month")
               .agg(F.expr(f"sum({sql.money('selling_amount')}) AS _rev")))
    revenue = (monthly.join(cohorts, "customer_id")
               .withColumn("months_since", (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int"))
               .groupBy("cohort_month", "months_since")
               .agg(F.expr("CAST(COALESCE(sum(_rev), 0) AS DOUBLE) AS total_revenue")))
    # One row per cohort and month: the window is small.
    first_month = "max(CASE WHEN months_since = 0 THEN total_revenue END) OVER (PARTITION BY cohort_month)"
    return (revenue.selectExpr("*", f"{first_month} AS _start").join(sizes, "cohort_month")
            .selectExpr("cohort_month", "months_since", "cohort_size", "total_revenue",
                        f"{sql.pct('total_revenue', '_start')} AS revenue_retention_pct"))


def signup_to_first_purchase(clean_customers_df: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per customer of the customer table: earliest signup, first purchase and the days between."""
    signups = (clean_customers_df.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.min("signup_date").alias("signup_date")))
    return (signups.join(firsts.select("customer_id", "first_purchase"), "customer_id", "left")
            .select("customer_id", "signup_date", "first_purchase",
                    F.datediff("first_purchase", "signup_date").cast("int").alias("days_to_first_purchase")))


def country_revenue(lines: DataFrame, clean_customers_df: DataFrame) -> DataFrame:
    """Buying customers and revenue per standardized country.

    Revenue is summed per customer before the join, so the join carries one
    row per buying customer instead of one per line.
    """
    per_customer = (lines.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.sum(money("selling_amount")).alias("_rev")))
    pairs = (clean_customers_df.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
             .select("customer_id", "country").distinct())
    return (per_customer.join(pairs, "customer_id")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("_rev"), F.lit(0)).cast("double").alias("total_revenue")))


def repeat_rate_by_segment(behavior: DataFrame) -> DataFrame:
    """Customers with more than one order, per value segment."""
    return (behavior.where(F.col("value_segment").isNotNull())
            .groupBy("value_segment")
            .agg(F.count(F.lit(1)).alias("num_customers"),
                 F.count_if(F.col("total_transactions") > 1).alias("repeat_customers"))
            .withColumn("repeat_rate_pct", F.col("repeat_customers") / F.col("num_customers") * 100))


def monthly_active_customers(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per month with lines: distinct buying customers, those buying for the first time, and the rest."""
    active = lines.where("month IS NOT NULL").select("month", "customer_id").distinct()
    months = firsts.select("customer_id", F.date_format("first_purchase", "yyyy-MM").alias("_first"))
    return (active.join(months, "customer_id", "left")
            .groupBy("month")
            .agg(F.count("customer_id").alias("active_customers"),
                 F.count_if(F.col("_first") == F.col("month")).alias("new_customers"))
            .withColumn("returning_customers", F.col("active_customers") - F.col("new_customers")))
