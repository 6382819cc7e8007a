"""Merging arrival batches equals cleaning everything at once, and resumes after a stop."""

from __future__ import annotations

from ledgerlens.plans import incremental, reports
from ledgerlens.sources import tables


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_batches_equal_full_clean_and_resume(spark, tiny, out_dir):
    raw = tables.read_transactions(spark, tiny)
    cutoffs = incremental.arrival_cutoffs(raw, 3)
    # Stop after the first batch, then start again with all cut-offs.
    incremental.merge_arrivals(spark, raw, out_dir, cutoffs[:1])
    result = incremental.merge_arrivals(spark, raw, out_dir, cutoffs)
    assert _rows(result) == _rows(reports.clean_transactions(spark, tiny))
    assert not incremental.merge_batch(spark, out_dir, raw, cutoffs[-1])


def test_later_run_with_new_arrivals_adds_each_line_once(spark, tiny, out_dir):
    raw = tables.read_transactions(spark, tiny)
    first = incremental.arrival_cutoffs(raw, 2)[0]
    early = raw.where(raw.loaded_at <= first)
    incremental.merge_arrivals(spark, early, out_dir, incremental.arrival_cutoffs(early, 2))
    # All lines come again with new ones, under cut-offs of their own.
    result = incremental.merge_arrivals(spark, raw, out_dir, incremental.arrival_cutoffs(raw, 3)[-1:])
    assert _rows(result) == _rows(reports.clean_transactions(spark, tiny))
