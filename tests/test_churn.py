"""Customer models: who is held out, how well churn is ranked, and what lifetime value lists."""

from __future__ import annotations

import random

import pytest

from ledgerlens.operators import models
from ledgerlens.plans import analytics, reports


def _auc(pairs):
    gone, stayed = [s for c, s in pairs if c], [s for c, s in pairs if not c]
    return sum((g > s) + (g == s) / 2 for g in gone for s in stayed) / (len(gone) * len(stayed)) if gone and stayed else None


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_area_equals_all_pairs(spark, share):
    rng = random.Random(6)
    rows = [(k, rng.random() < share, rng.randrange(20) / 20) for k in range(3000)]
    held = [(c, s) for k, c, s in rows if k // 10 % 5 == 0]
    got = models.holdout_auc(spark.createDataFrame(rows, "customer_id long, churned boolean, churn_probability double")).first()
    assert (got.held_out, got.held_out_churned) == (len(held), sum(c for c, _ in held)) and got.auc == pytest.approx(_auc(held))


def test_model_ranks_held_out_customers_well(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = analytics.churn_holdout_auc(spark, folder).first()
    assert got.held_out >= 1000
    lines = reports.dated_lines(spark, folder)
    lines.createOrReplaceTempView("churn_lines")
    simple = spark.sql("""
        WITH cut AS (SELECT add_months(max(transaction_date), -3) AS cut FROM churn_lines)
        SELECT customer_id, max(transaction_date) < max(cut) AS churned,
               CAST(-count(DISTINCT CASE WHEN transaction_date < cut THEN transaction_id END) AS DOUBLE) AS churn_probability
        FROM churn_lines CROSS JOIN cut WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY customer_id HAVING min(transaction_date) < max(cut)""")
    by_orders = models.holdout_auc(simple).first()
    assert (by_orders.held_out, by_orders.held_out_churned) == (got.held_out, got.held_out_churned)
    assert got.auc >= min(0.65, by_orders.auc - 0.03)


def test_nothing_to_learn_from(spark):
    schema = "customer_id long, transaction_id long, selling_amount double, transaction_date date"
    rows = spark.createDataFrame([(1, 1, 1.0, None), (2, 2, 2.0, None)], schema)
    assert models.holdout_auc(models.churn_scores(rows)).first().auc is None
    held = rows.selectExpr("customer_id", "transaction_id", "selling_amount", "DATE'2024-01-01' + CAST(200 * customer_id AS INT) AS transaction_date")
    assert [tuple(r) for r in models.churn_scores(held).collect()] == [(1, True, 0.5)]
    products = "product_id long, product_name string, category string, cost_price double"
    assert tuple(models.category_holdout_accuracy(spark.createDataFrame([(5, "Mug", "Home", 1.0)], products)).first()) == (1, None)
    assert tuple(models.category_holdout_accuracy(spark.createDataFrame([], products)).first()) == (0, None)
    one = spark.createDataFrame([(5, "Mug", "Home", 1.0), (6, "Pot", "home ", 1.0)], products)
    assert tuple(models.category_holdout_accuracy(one).first()) == (1, 1.0)


def test_lifetime_value_lists_every_dated_buyer(spark, tiny):
    got = {r.customer_id: r for r in analytics.customer_lifetime_value(spark, tiny).collect()}
    spent = {}
    for r in reports.line_financials(spark, tiny).where("customer_id IS NOT NULL AND transaction_date IS NOT NULL").collect():
        spent[r.customer_id] = spent.get(r.customer_id, 0) + (r.selling_amount or 0)
    assert set(got) == set(spent)
    assert all(r.predicted_revenue_6m >= 0 and (r.historical_revenue or 0) == pytest.approx(spent[k], abs=0.01) for k, r in got.items())
