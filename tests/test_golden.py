"""Reports on the hand-made dataset match the values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, customers, lines, sales
from tests import golden
from tests.helpers import expect, rows_of, sorted_rows


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "customers": spark.createDataFrame(golden.CUSTOMERS, golden.CUSTOMERS_SCHEMA),
        "products": spark.createDataFrame(golden.PRODUCTS, golden.PRODUCTS_SCHEMA),
        "transactions": spark.createDataFrame(golden.TRANSACTIONS, golden.TRANSACTIONS_SCHEMA),
    }


@pytest.fixture(scope="module")
def clean(raw):
    return {
        "customers": cleaning.clean_customers(raw["customers"]),
        "products": cleaning.clean_products(raw["products"]),
        "transactions": cleaning.clean_transactions(raw["transactions"]),
    }


@pytest.fixture(scope="module")
def line_rows(clean):
    return lines.line_financials(clean["transactions"], clean["products"]).cache()


def test_clean_counts_and_fills(clean):
    assert clean["customers"].count() == 7
    assert clean["products"].count() == 4
    t = {r.transaction_id: r for r in clean["transactions"].collect()}
    assert len(clean["transactions"].collect()) == 11
    assert t["tx3"].price == 13 and t["tx3"].status == "Unknown" and t["tx3"].status_missing
    assert t["tx7"].price is None
    assert t["tx9"].transaction_date is None
    c = {r.customer_id: r for r in clean["customers"].collect()}
    assert c["cu2"].email_missing and c["cu4"].email_missing and c["cu4"].email == "unknown"
    assert c["cu4"].signup_date is None
    assert c["cu2"].country == "United States" and c["cu7"].country is None


def test_monthly_trends(line_rows):
    got = rows_of(sales.monthly_trends(line_rows).orderBy("month"))
    assert got == expect(golden.MONTHLY_TRENDS)


def test_product_and_category_metrics(line_rows):
    assert rows_of(sales.product_metrics(line_rows).orderBy("product_id")) == expect(golden.PRODUCT_METRICS)
    assert rows_of(sales.category_metrics(line_rows).orderBy("category")) == expect(golden.CATEGORY_METRICS)


def test_monthly_aov(line_rows):
    assert rows_of(sales.monthly_aov(line_rows).orderBy("month")) == expect(golden.MONTHLY_AOV)


def test_customer_reports(line_rows):
    behavior = customers.customer_behavior(line_rows)
    got = rows_of(behavior.orderBy(F.desc("total_revenue"), "customer_id"))
    assert got == expect(golden.CUSTOMER_BEHAVIOR)
    top = customers.top_customers(behavior, 10)
    assert [r.customer_id for r in top.orderBy("position").collect()] == [r[0] for r in golden.CUSTOMER_BEHAVIOR]
    assert rows_of(customers.segment_summary(behavior)) == expect(golden.SEGMENT_SUMMARY)


def test_trailing_windows(line_rows):
    assert rows_of(customers.active_customers_summary(line_rows)) == expect(golden.ACTIVE_CUSTOMERS)
    assert rows_of(customers.repeat_customer_summary(line_rows)) == expect(golden.REPEAT_RATE)
    assert rows_of(customers.reference_date(line_rows)) == [("2024-05-31",)]


def test_country_summary(clean):
    got = customers.customer_country_summary(clean["customers"])
    assert sorted_rows(rows_of(got)) == sorted_rows(expect(golden.COUNTRIES))


def test_date_range_bounds_before_imputation(raw):
    t = cleaning.clean_transactions(raw["transactions"], end="2023-12-31")
    c = cleaning.clean_customers(raw["customers"], end="2023-12-31")
    rows = {r.transaction_id: r for r in t.collect()}
    assert sorted(rows) == ["tx1", "tx2", "tx3"]
    assert rows["tx3"].price == 10
    assert c.count() == 3


def test_empty_sales_give_five_window_rows(spark):
    empty = spark.createDataFrame([], "transaction_id string, customer_id string, transaction_date date")
    assert rows_of(customers.active_customers_summary(empty)) == expect([(n, 0) for n in (15, 12, 9, 6, 3)])
    assert rows_of(customers.repeat_customer_summary(empty)) == expect([(n, None) for n in (15, 12, 9, 6, 3)])


def test_trailing_months_clamps_to_month_end(line_rows):
    kept = customers.trailing_months(line_rows, 3)
    assert min(r.transaction_date for r in kept.collect()).isoformat() == "2024-02-29"
    assert customers.trailing_months(line_rows, 3, "2024-05-31").count() == kept.count()
    # Active customers of the 3-month window are the distinct customers of these lines.
    assert kept.where("customer_id IS NOT NULL").select("customer_id").distinct().count() == 3
