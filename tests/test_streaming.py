"""Streaming jobs resume from their checkpoint without loss or double counting."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_date_text
from ledgerlens.functions.missing import null_missing
from ledgerlens.plans import reports
from ledgerlens.sources import tables
from ledgerlens.streaming import jobs, state


def _land(raw, folder, lo, hi, n_files):
    """Write the raw lines with arrival rank in [lo, hi) as ``n_files`` files in arrival order."""
    bounds = raw.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    span = (bounds["hi"] - bounds["lo"]).total_seconds()
    ranked = raw.withColumn("_r", (F.unix_micros(F.col("loaded_at").cast("timestamp"))
                                   - F.unix_micros(F.lit(bounds["lo"]).cast("timestamp"))) / 1e6 / span)
    step = (hi - lo) / n_files
    for i in range(n_files):
        a, b = lo + step * i, lo + step * (i + 1)
        part = ranked.where((F.col("_r") >= a) & ((F.col("_r") < b) if b < 1 else F.lit(True))).drop("_r")
        part.coalesce(1).write.parquet(f"{folder}/part={lo:.2f}-{i}")


def _sorted(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_daily_revenue_resumes_after_stop(spark, tiny, out_dir):
    raw = tables.read_transactions(spark, tiny)
    landing, out = f"{out_dir}/landing", f"{out_dir}/out"
    _land(raw, landing, 0.0, 0.5, 2)
    jobs.daily_revenue(jobs.read_transaction_stream(spark, landing), out, f"{out}/_ckpt")
    _land(raw, landing, 0.5, 1.0, 2)
    jobs.daily_revenue(jobs.read_transaction_stream(spark, landing), out, f"{out}/_ckpt")
    day = parse_date_text(null_missing(F.col("transaction_date")))
    expected = (raw.withColumn("day", day).where("day IS NOT NULL").groupBy("day")
                .agg(F.count(F.lit(1)).alias("line_count"),
                     F.expr("CAST(COALESCE(SUM(CAST(price * quantity AS DECIMAL(38,6))), 0) AS DOUBLE)")
                     .alias("priced_revenue")))
    assert _sorted(jobs.daily_revenue_result(spark, out)) == _sorted(expected)


def test_monthly_trends_stream_with_restart_equals_batch(spark, tiny, out_dir):
    raw = tables.read_transactions(spark, tiny)
    landing, out = f"{out_dir}/landing", f"{out_dir}/out"
    _land(raw, landing, 0.0, 0.6, 2)
    jobs.monthly_trends_stream(jobs.read_transaction_stream(spark, landing), out, f"{out}/_ckpt")
    _land(raw, landing, 0.6, 1.0, 1)
    jobs.monthly_trends_stream(jobs.read_transaction_stream(spark, landing), out, f"{out}/_ckpt")
    got = jobs.monthly_trends_result(spark, out, reports.clean_products(spark, tiny))
    assert _sorted(got) == _sorted(reports.monthly_trends(spark, tiny))


def test_replayed_batch_is_not_applied_twice(spark, out_dir):
    schema = "k string, n bigint"
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    old = state.read_before(spark, out_dir, "t", 0, schema)
    state.commit(state.merge_add(old, first, ["k"], ["n"]), out_dir, "t", 0)
    second = spark.createDataFrame([("a", 5)], schema)
    for _ in range(2):  # the same batch delivered twice after a failure
        if not state.is_committed(spark, out_dir, "t", 1):
            old = state.read_before(spark, out_dir, "t", 1, schema)
            state.commit(state.merge_add(old, second, ["k"], ["n"]), out_dir, "t", 1)
    assert sorted(map(tuple, state.read_current(spark, out_dir, "t", schema).collect())) == [("a", 6), ("b", 2)]


def test_dedup_emits_each_line_once(spark, tiny, out_dir):
    raw = tables.read_transactions(spark, tiny)
    landing, out = f"{out_dir}/landing", f"{out_dir}/out"
    _land(raw, landing, 0.0, 1.0, 3)
    jobs.dedup_lines(jobs.read_transaction_stream(spark, landing), out, f"{out}/_ckpt")
    emitted = jobs.first_arrivals_result(spark, out)
    groups = raw.groupBy(*jobs.LINE_FIELDS).agg(F.min("loaded_at").alias("loaded_at"))
    assert emitted.count() == groups.count()
    assert _sorted(emitted) == _sorted(groups.select(*emitted.columns))


def test_streams_keep_no_lines_in_memory_between_batches(spark, tiny, out_dir):
    raw = tables.read_transactions(spark, tiny)
    landing = f"{out_dir}/landing"
    _land(raw, landing, 0.0, 1.0, 3)
    for job in (jobs.active_customers_daily, jobs.dedup_lines, jobs.daily_revenue):
        out = f"{out_dir}/{job.__name__}"
        job(jobs.read_transaction_stream(spark, landing), out, f"{out}/_ckpt")
        assert not os.path.exists(f"{out}/_ckpt/state")


def test_pairs_are_added_once(spark, out_dir):
    schema = "a bigint, b bigint"
    for batch_id, rows in enumerate([[(1, 1), (1, 1), (1, None)], [(1, None), (2, 1)], [(2, 1)]]):
        for _ in range(2):  # a replayed batch adds nothing
            state.add_new(spark.createDataFrame(rows, schema), out_dir, "pairs", batch_id, schema)
    assert _sorted(state.read_added(spark, out_dir, "pairs", schema)) == [(1, 1), (1, None), (2, 1)]
