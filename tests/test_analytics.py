"""Approximations, clusters, baskets and models: brute-force checks and their laws."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from ledgerlens.operators import identity
from ledgerlens.plans import analytics, reports


def test_basket_pairs_brute_force(spark, tiny):
    orders = defaultdict(set)
    for r in reports.clean_transactions(spark, tiny).collect():
        if r.transaction_id is not None and r.product_id is not None:
            orders[r.transaction_id].add(r.product_id)
    counts = Counter(p for items in orders.values() for p in combinations(sorted(items), 2))
    expected = {k: v for k, v in counts.items() if v >= 2}
    got = {(r.product_a, r.product_b): r.orders for r in analytics.basket_pairs(spark, tiny, 2).collect()}
    assert got == expected


def test_identity_clusters_union_find(spark):
    # Made-up customers: 1-2 share an email (case and padding differ), 2-3 share another, 4 alone.
    rows = [(1, "a@x.test"), (2, " A@X.test "), (2, "b@x.test"), (3, "B@x.test"), (4, "N/A"), (4, None),
            (5, "c@x.test"), (6, "d@x.test")]
    df = spark.createDataFrame(rows, "customer_id bigint, email string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_identity_clusters_sample(spark, tiny):
    got = analytics.customer_identity_clusters(spark, tiny)
    assert got.count() == got.select("customer_id").distinct().count()
    assert got.where(F.col("cluster_id") > F.col("customer_id")).count() == 0


def test_approximations_within_bounds(spark, tiny):
    lines = reports.line_financials(spark, tiny)
    exact = {r.month: r.n for r in lines.where(F.col("month").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("month").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in analytics.approx_distinct_customers_monthly(spark, tiny).collect():
        assert abs(r.approx_customers - exact.get(r.month, 0)) <= 0.05 * exact.get(r.month, 0) + 1
    prices = defaultdict(list)
    for r in reports.clean_transactions(spark, tiny).collect():
        pass
    for r in spark.read.parquet(f"{tiny}/shop_transactions.parquet").collect():
        if r.product_id is not None and r.price is not None:
            prices[r.product_id].append(r.price)
    for r in analytics.approx_median_price_by_product(spark, tiny).collect():
        vs = sorted(prices.get(r.product_id, []))
        assert r.price_count == len(vs)
        if vs:
            target = math.ceil(len(vs) / 2)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r.approx_median]
            assert any(abs(k - target) <= 0.01 * len(vs) + 1 for k in ranks)


def test_top_products_by_units(spark, tiny):
    totals = Counter()
    for r in reports.clean_transactions(spark, tiny).collect():
        if r.product_id is not None and r.quantity is not None:
            totals[r.product_id] += r.quantity
    got = analytics.approx_top_products(spark, tiny).collect()
    assert [r.est_quantity for r in got] == sorted(totals.values(), reverse=True)[:10]


def test_kmeans_law(spark, small):
    got = analytics.rfm_kmeans_segments(spark, small)
    assert got.select("cluster").distinct().count() == 4


def test_category_model_holdout_accuracy(spark, data_root):
    from ledgerlens.operators import models
    acc = models.category_holdout_accuracy(reports.clean_products(spark, f"{data_root}/sf0.1")).first()
    assert acc.held_out >= 100 and acc.accuracy >= 0.6


def test_forecast_shape(spark, small):
    rows = analytics.revenue_forecast(spark, small).collect()
    assert [r.month for r in rows] == ["2025-01", "2025-02", "2025-03"]
    assert all(r.forecast_revenue >= 0 for r in rows)


def test_basket_pairs_large_orders_split_in_chunks(spark):
    from ledgerlens.operators.baskets import basket_pairs
    # Made-up orders: order 1 holds 40 products, orders 2 and 3 repeat some of them.
    rows = [(1, p) for p in range(40)] + [(2, p) for p in range(0, 40, 3)] + [(3, p) for p in range(0, 40, 2)]
    df = spark.createDataFrame(rows + rows[:5], "transaction_id bigint, product_id bigint")
    orders = defaultdict(set)
    for o, p in rows:
        orders[o].add(p)
    counts = Counter(pr for items in orders.values() for pr in combinations(sorted(items), 2))
    expected = {k: v for k, v in counts.items() if v >= 2}
    got = {(r.product_a, r.product_b): r.orders for r in basket_pairs(df, 2, chunk=4).collect()}
    assert got == expected


def test_forecast_backtest_error(spark, data_root):
    from ledgerlens.operators import models, sales
    monthly = sales.monthly_trends(reports.line_financials(spark, f"{data_root}/sf0.1"))
    months = sorted(r.month for r in monthly.select("month").collect())
    train, held = months[:-3], months[-3:]
    forecast = {r.month: r.forecast_revenue for r in
                models.revenue_forecast(monthly.where(F.col("month").isin(train))).collect()}
    actual = {r.month: r.total_revenue for r in monthly.where(F.col("month").isin(held)).collect()}
    assert sorted(forecast) == held
    mape = sum(abs(forecast[m] - actual[m]) / actual[m] for m in held) / 3
    assert mape <= 0.25


def test_kmeans_members_nearest_own_mean(spark, small):
    from ledgerlens.operators import customers, models
    lf = reports.line_financials(spark, small)
    measures = models.rfm_measures(customers.customer_totals(lf), customers.reference_date(lf))
    clusters = models.rfm_kmeans(measures)
    feats = ["recency_days", "frequency", "monetary"]
    rows = measures.join(clusters, "customer_id").collect()
    n = len(rows)
    mean = {c: sum(r[c] for r in rows) / n for c in feats}
    sd = {c: math.sqrt(sum((r[c] - mean[c]) ** 2 for r in rows) / n) or 1.0 for c in feats}
    z = [([(r[c] - mean[c]) / sd[c] for c in feats], r.cluster) for r in rows]
    centers = {}
    for k in {c for _, c in z}:
        members = [v for v, c in z if c == k]
        centers[k] = [sum(v[j] for v in members) / len(members) for j in range(3)]
    assert len(centers) == 4
    dist = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assert all(dist(v, centers[k]) <= min(dist(v, c) for c in centers.values()) + 1e-9 for v, k in z)


def test_return_rates_and_feed_summary(spark, tiny):
    from ledgerlens.plans import feed as feed_plans
    lines = reports.line_financials(spark, tiny).collect()
    per = defaultdict(lambda: [0, 0])
    for r in lines:
        if r.category is not None:
            per[r.category][0] += 1
            if r.status.strip().lower() in ("cancelled", "refunded"):
                per[r.category][1] += 1
    got = {r.category: [r.line_count, r.lost_lines] for r in reports.return_rate_by_category(spark, tiny).collect()}
    assert got == dict(per)
    summary = feed_plans.feed_file_summary(spark, tiny).collect()
    accepted = feed_plans.ingest_transaction_feed(spark, tiny).count()
    refused = feed_plans.feed_quarantine(spark, tiny).count()
    assert sum(r.accepted_lines for r in summary) == accepted
    assert sum(r.field_count_lines + r.bad_number_lines for r in summary) == refused
    assert all(r.data_lines == r.accepted_lines + r.field_count_lines + r.bad_number_lines for r in summary)
