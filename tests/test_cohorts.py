"""Cohort reports on hand-made sale lines."""

from __future__ import annotations

import datetime as dt

from ledgerlens.operators import customers

LINES = [
    (1, 10, dt.date(2024, 1, 5), "2024-01", 100.0),
    (1, 11, dt.date(2024, 3, 1), "2024-03", 30.0),
    (2, 12, dt.date(2024, 1, 31), "2024-01", None),
    (2, 13, dt.date(2024, 3, 9), "2024-03", 20.0),
    (3, 14, dt.date(2024, 2, 2), "2024-02", 0.0),
    (3, 15, dt.date(2024, 3, 2), "2024-03", 5.0),
    (4, 16, None, None, 70.0),
    (None, 17, dt.date(2024, 1, 1), "2024-01", 9.0),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "customer_id long, transaction_id long, transaction_date date, month string, selling_amount double")


def test_cohort_revenue(spark):
    lines = _lines(spark)
    got = {tuple(r) for r in customers.cohort_revenue_retention(lines, customers.first_purchases(lines)).collect()}
    assert got == {
        ("2024-01", 0, 2, 100.0, 100.0),
        ("2024-01", 2, 2, 50.0, 50.0),
        ("2024-02", 0, 1, 0.0, None),
        ("2024-02", 1, 1, 5.0, float("inf")),
    }


def test_cohort_retention(spark):
    lines = _lines(spark)
    got = {tuple(r) for r in customers.cohort_retention(lines, customers.first_purchases(lines)).collect()}
    assert got == {("2024-01", 0, 2, 2, 100.0), ("2024-01", 2, 2, 2, 100.0),
                   ("2024-02", 0, 1, 1, 100.0), ("2024-02", 1, 1, 1, 100.0)}


def test_monthly_active_customers(spark):
    lines = _lines(spark)
    got = {tuple(r) for r in customers.monthly_active_customers(lines, customers.first_purchases(lines)).collect()}
    assert got == {("2024-01", 2, 2, 0), ("2024-02", 1, 1, 0), ("2024-03", 3, 0, 3)}
