"""Physical plans: built-in expressions only, pruned scans, no Cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlens.plans import analytics, checks, feed, reports

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "PythonUDF", "CartesianProduct")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", [
    reports.clean_transactions, reports.monthly_trends, reports.customer_behavior, reports.segment_summary,
    reports.active_customers_summary, reports.repeat_customer_summary, reports.customer_country_summary,
    checks.profile_columns, feed.ingest_transaction_feed,
])
def test_no_python_operators(spark, tiny, query):
    plan = _plan(query(spark, tiny))
    assert not [op for op in PYTHON_OPERATORS if op in plan]


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(reports.monthly_trends(spark, tiny))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "transaction_date" in line]
    assert schemas and all("loaded_at" not in s and "status" not in s and "customer_id" not in s for s in schemas)


def test_lines_are_not_shuffled_before_aggregation(spark, tiny):
    plan = _plan(reports.monthly_trends(spark, tiny))
    # Catalogue and medians reach the lines as broadcasts.
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [
    reports.reference_date, reports.active_customers_summary, reports.repeat_customer_summary,
    reports.monthly_active_customers, reports.cohort_retention, reports.signup_to_first_purchase,
    reports.customer_country_summary, checks.late_arriving_lines, analytics.basket_pairs,
    analytics.approx_top_products, analytics.approx_distinct_customers_monthly,
])
def test_reports_without_prices_need_no_medians(spark, tiny, query):
    plan = _plan(query(spark, tiny))
    assert "ExistingRDD" not in plan  # a materialized median or lookup would be scanned as one
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("price:" not in s.replace("cost_price:", "") for s in schemas)
