"""Work per line and per task stays the same as tables grow."""

from __future__ import annotations

import datetime as dt

from ledgerlens.operators import cleaning, customers, models, sales
from ledgerlens.operators.cleaning import parse_date_column
from ledgerlens.plans import incremental
from ledgerlens.plans.jobs import build_reports
from ledgerlens.session import tasks_for
from ledgerlens.sources import layers, schemas
from ledgerlens.streaming import jobs, state


def test_each_date_is_read_once(spark):
    rows = parse_date_column(spark.createDataFrame([("2023/1/2",), ("NA",)], "day string"), "day")
    late = rows.where("day IS NOT NULL AND day > DATE'2022-01-01' AND date_format(day, 'yyyy') = '2023'")
    plan = late._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
    assert [str(r.day) for r in late.collect()] == ["2023-01-02"]


def test_tasks_follow_the_rows(spark):
    assert tasks_for(spark, 0) == spark.sparkContext.defaultParallelism
    assert tasks_for(spark, 1_000_000_000, 500_000) == 2000


def test_merging_arrivals_leaves_stored_lines_in_place(spark, out_dir, monkeypatch):
    columns = "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date string, quantity bigint, price double, status string, loaded_at timestamp_ntz"
    plans, write = [], layers.write_version

    def keep_plan(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *args, **kwargs)

    monkeypatch.setattr(layers, "write_version", keep_plan)
    for day, price in ((1, 4.0), (2, None), (3, 8.0)):
        at = dt.datetime(2023, 1, day)
        incremental.merge_batch(spark, out_dir, spark.createDataFrame([(day, 1, 7, "2023-01-01", 1, price, "Paid", at)], columns), at)
    assert len(plans) == 3 and not any("hashpartitioning" in p for p in plans)
    assert sorted(r.price for r in incremental.current_table(spark, out_dir).collect()) == [4.0, 6.0, 8.0]


def test_medians_of_all_rows_read_no_dates(spark, monkeypatch):
    plans, fill = [], cleaning.impute_group_median
    monkeypatch.setattr(cleaning, "impute_group_median", lambda df, *args: plans.append(df._jdf.queryExecution().analyzed().toString()) or fill(df, *args))
    rows = spark.createDataFrame([(7, "2023-01-01", 4.0, "Paid"), (7, "2024-01-01", None, None)], "product_id long, transaction_date string, price double, status string")
    assert [r.price for r in cleaning.clean_transactions(rows).collect()] == [4.0, 4.0]
    assert [r.price for r in cleaning.clean_transactions(rows, start="2024-01-01").collect()] == [None]
    assert ["Generate" in p for p in plans] == [False, True]


def test_dates_written_year_first_are_cast(spark):
    rows = spark.createDataFrame([("2023/1/2",), ("2023-02-30",), ("0000-01-01",), ("2023-13-01",)], "day string")
    read = parse_date_column(rows, "day")
    assert [r.day and str(r.day) for r in read.collect()] == ["2023-01-02", None, None, None]
    assert "yyyy-M-d," not in read._jdf.queryExecution().optimizedPlan().toString()


def test_reports_from_partial_sums_equal_those_from_lines(spark):
    rows = spark.createDataFrame([("2023-01", 1, "A", 0.1, 0.2, 0.1), ("2023-01", 1, "A", None, 0.7, None), ("2023-02", None, "B", 1.0, 3.0, 2.0), (None, 2, None, 1.0, None, None)],
                                 "month string, product_id long, category string, cost_amount double, selling_amount double, profit double")
    sums = sales.partial_sums(rows, "month", "product_id", "category")
    assert sums.count() == 3
    for report in (sales.monthly_trends, sales.product_metrics, sales.category_metrics):
        assert sorted(map(tuple, report(sums).collect())) == sorted(map(tuple, report(rows).collect()))


def test_forecast_reads_the_sale_lines_once(spark, out_dir):
    spark.createDataFrame([("2023-01", 5.0), ("2023-02", 7.0)], "month string, total_revenue double").write.parquet(f"{out_dir}/monthly")
    forecast = models.revenue_forecast(spark.read.parquet(f"{out_dir}/monthly"))
    assert not forecast.inputFiles() and [r.forecast_revenue for r in forecast.orderBy("month").collect()] == [6.0] * 3


def test_lifetime_value_reads_the_sale_lines_once(spark, out_dir):
    rows = [(c, 10 * c + m, dt.date(2023, m, 1 + c), 5.0 * c) for c in range(1, 9) for m in range(1, 13)]
    spark.createDataFrame(rows, "customer_id long, transaction_id long, transaction_date date, selling_amount double").write.parquet(f"{out_dir}/lines")
    values = models.lifetime_value(spark.read.parquet(f"{out_dir}/lines"))
    assert not any(f"{out_dir}/lines" in file for file in values.inputFiles()) and values.count() == 8


def test_streamed_price_counts_read_no_dates(spark, out_dir, monkeypatch):
    reads_dates, commit = {}, state.commit

    def note(df, root, name, batch_id):
        reads_dates[name] = "Generate" in df._jdf.queryExecution().analyzed().toString()
        commit(df, root, name, batch_id)

    monkeypatch.setattr(state, "commit", note)
    row = (1, 1, 7, "2023-01-01", 1, 4.0, "Paid", dt.datetime(2023, 1, 1))
    spark.createDataFrame([row], schemas.RAW_TRANSACTIONS).write.parquet(f"{out_dir}/landing")
    jobs.monthly_trends_stream(jobs.read_transaction_stream(spark, f"{out_dir}/landing"), f"{out_dir}/out", f"{out_dir}/checkpoint")
    assert reads_dates == {"price_counts": False, "month_parts": True}


def test_arrived_lines_are_written_once(spark, out_dir):
    row = (1, 1, 7, "2023-01-01", 1, 4.0, "Paid", dt.datetime(2023, 1, 1))
    spark.createDataFrame([row, row], schemas.RAW_TRANSACTIONS).write.parquet(f"{out_dir}/landing")
    folder = spark._jvm.java.io.File(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.list())
    jobs.dedup_lines(jobs.read_transaction_stream(spark, f"{out_dir}/landing"), f"{out_dir}/out", f"{out_dir}/checkpoint")
    assert set(folder.list()) == before and [r.copies for r in jobs.dedup_lines_result(spark, f"{out_dir}/out").collect()] == [2]


def test_trailing_summaries_share_one_pass_over_the_lines(spark, monkeypatch):
    calls, windows = [], customers.customer_windows
    monkeypatch.setattr(customers, "customer_windows", lambda *args: calls.append(args) or windows(*args))
    sold = spark.createDataFrame([(1, 1, 7, dt.date(2023, 1, 1), 1, 4.0, "Paid"), (2, 1, 7, dt.date(2023, 1, 2), 1, 4.0, "Paid")],
                                 "transaction_id long, customer_id long, product_id long, transaction_date date, quantity long, price double, status string")
    products = spark.createDataFrame([(7, "a", "A", 1.0)], schemas.CLEAN_PRODUCTS)
    reports = build_reports({"clean_transactions": sold, "clean_products": products, "clean_customers": spark.createDataFrame([], schemas.CLEAN_CUSTOMERS)})
    assert len(calls) == 1
    assert {r.active_customers for r in reports["active_customers_summary"].collect()} == {1}
    assert {r.repeat_customer_rate_pct for r in reports["repeat_customer_summary"].collect()} == {100.0}
