"""The sales mart, report reconciliation and product classes."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from ledgerlens.operators import mart, sales
from ledgerlens.plans import jobs, reports
from ledgerlens.sources import layers
from tests.helpers import rows_of, sorted_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mart_keeps_every_line_and_one_set_of_details_per_id(spark, data_root, folder, out_dir):
    path = f"{data_root}/{folder}"
    got = jobs.build_sales_mart(spark, jobs.read_raw_tables(spark, path), out_dir).collect()
    clean = reports.clean_transactions(spark, path)
    kept = ["transaction_id", "customer_id", "product_id", "transaction_date", "quantity", "price", "status"]
    assert sorted_rows([tuple(r[c] for c in kept) for r in got]) == sorted_rows([tuple(r) for r in clean.select(*kept).collect()])
    for key, details, source in (("product_id", mart.PRODUCT_DETAILS, reports.clean_products(spark, path)),
                                 ("customer_id", mart.CUSTOMER_DETAILS, reports.clean_customers(spark, path))):
        listed = defaultdict(set)
        for r in source.select(key, *details).collect():
            listed[r[0]].add(tuple(r)[1:])
        shown = defaultdict(set)
        for r in got:
            shown[r[key]].add(tuple(r[c] for c in details))
        assert all(len(v) == 1 and v <= listed.get(k, {(None,) * len(details)}) for k, v in shown.items())
        table = layers.read_latest(spark, out_dir, key.replace("_id", "_dimension"))
        assert table.count() == table.select(key).distinct().count() == len(set(listed) | set(shown))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_add_up_to_the_sales_lines(spark, data_root, folder, out_dir):
    path = f"{data_root}/{folder}"
    rows = jobs.check_reports(spark, path, f"{out_dir}/c", f"{out_dir}/r").collect()
    assert {r.report_name for r in rows} == set(mart.REPORT_KEYS)
    copies = defaultdict(int)
    for r in reports.clean_products(spark, path).collect():
        copies[r.product_id] += 1
    lines = [(r.product_id, (r.price or 0) * (r.quantity or 0)) for r in reports.clean_transactions(spark, path).collect()]
    for r in rows:
        assert math.isclose(r.report_revenue, r.sales_revenue + r.repeated_revenue - r.left_out_revenue, abs_tol=0.01)
        assert math.isclose(r.sales_revenue, sum(a for _, a in lines), abs_tol=0.01)
        assert math.isclose(r.repeated_revenue, sum(a * (copies[p] - 1) for p, a in lines if copies[p] > 1), abs_tol=0.01)
    left = {r.report_name: r.left_out_revenue for r in rows}
    lf = reports.line_financials(spark, path)
    assert math.isclose(left["category_metrics"], lf.where("category IS NULL").selectExpr("sum(selling_amount)").first()[0], abs_tol=0.01)


def test_products_are_classed_by_revenue_above_them(spark):
    rows = [(1, 70.0), (2, 15.0), (3, 5.0), (4, 5.0), (5, 4.0), (6, 1.0), (None, 0.0)]
    df = spark.createDataFrame(rows, "product_id bigint, total_revenue double")
    assert sorted_rows(rows_of(sales.product_classes(df))) == sorted_rows(
        [(1.0, 70.0, 0.0, "A"), (2.0, 15.0, 70.0, "A"), (3.0, 5.0, 85.0, "B"), (4.0, 5.0, 85.0, "B"), (5.0, 4.0, 95.0, "C"), (6.0, 1.0, 99.0, "C"),
         (None, 0.0, 100.0, "C")])
    nothing = spark.createDataFrame([(1, 0.0), (2, 0.0)], "product_id bigint, total_revenue double")
    assert {tuple(r)[2:] for r in sales.product_classes(nothing).collect()} == {(None, "C")}
