"""Spark queries agree with the DuckDB statements of what they return, on the sample tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerlens.plans import analytics, checks, duckdb_sql, reports
from tests.helpers import norm, sorted_rows

QUERIES = [
    "clean_transactions", "clean_customers", "clean_products", "line_financials", "monthly_trends",
    "product_metrics", "category_metrics", "monthly_aov", "top_products", "customer_behavior",
    "top_10_customers", "segment_summary", "reference_date", "active_customers_summary",
    "repeat_customer_summary", "customer_country_summary",
    "monthly_category_trends", "revenue_rollup", "top_products_per_category", "status_revenue_summary",
    "product_monthly_median_price", "median_price_by_product", "missing_status_rows", "standardize_dates",
    "standardize_country", "customer_rfm_scores", "cohort_retention", "signup_to_first_purchase",
    "country_revenue", "repeat_rate_by_segment", "monthly_active_customers",
    "duplicate_transaction_lines", "resent_transaction_lines", "conflicting_product_rows",
    "orphan_transaction_lines", "invalid_date_rows", "shared_email_accounts", "customer_id_conflicts",
    "late_arriving_lines", "price_imputation_audit", "profile_shape", "basket_pairs",
    "return_rate_by_category", "monthly_revenue_restatement", "revenue_change_drivers", "segment_migration",
    "product_abc_classes",
]


def _duck(folder: str):
    con = duckdb.connect()
    for t in ("shop_customers", "shop_products", "shop_transactions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_duckdb_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    con = _duck(path)
    rel = con.sql(getattr(duckdb_sql, name.upper() + "_SQL"))
    expected = sorted_rows([tuple(norm(list(v) if isinstance(v, (list, tuple)) else v, 6) for v in r)
                            for r in rel.fetchall()])
    module = next(m for m in (reports, checks, analytics) if hasattr(m, name))
    df = getattr(module, name)(spark, path)
    assert df.columns == rel.columns
    got = sorted_rows([tuple(norm(list(v) if isinstance(v, list) else v, 6) for v in r) for r in df.collect()])
    assert got == expected
