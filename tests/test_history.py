"""Loading delivered files into the sales history: once each, across runs, stops and re-deliveries."""

from __future__ import annotations

import pytest

from ledgerlens.plans import jobs
from ledgerlens.sources import feed, history, layers, schemas
from tests.helpers import rows_of, sorted_rows
from tests.test_feed import LINES, brute_force

HEADER = "transaction_id,customer_id,product_id,transaction_date,quantity,price,status"
# Made-up re-deliveries: other column order and spelling, new lines, copies, and files without an original.
RESENT = [
    ("a_resend.csv", 1, "status,price,quantity,transaction_date,product_id,customer_id,transaction_id"),
    ("a_resend.csv", 2, "Completed,12.5,2,2024-10-01,100,10,1"),
    ("a_resend.csv", 3, "Completed,12.5,2.00,2024-10-01,100,10,+1"),
    ("a_resend.csv", 4, "4,10,100,2024-10-01,1"),
    ("a_resend.csv", 5, "completed,12.5,2,2024-10-01,100,10,1"),
    ("a_resend.csv", 6, "2,10,100,2024-10-01,two,3.5,Completed"),
    ("a_resend_resend.csv", 1, HEADER),
    ("a_resend_resend.csv", 2, "1,10,100,2024-10-01,2,12.5,completed"),
    ("c_resend.csv", 1, HEADER),
    ("c_resend.csv", 2, "1,10,100,2024-10-01,2,12.5,Completed"),
    ("empty.csv", 1, HEADER),
]
FEED = "file_name string, line_number bigint, line string"


def repeated(rows):
    accepted, refused = brute_force(rows)
    text = {(f, n): line for f, n, line in rows}
    known = {k: (True, tuple(v.items())) for k, v in accepted.items()} | {k: (False, text[k]) for k in refused}
    out = []
    for (f, n), value in known.items():
        if f.endswith("_resend.csv"):
            original = f.removesuffix("_resend.csv") + ".csv"
            equal = [m for (g, m), other in known.items() if g == original and other == value]
            if equal:
                out.append((f, n, original, min(equal), value[0]))
    return sorted(out)


def test_repeated_lines(spark):
    # both files hold their fields in the order of brute_force, so column order doesn't matter
    expected = repeated(LINES + RESENT)
    assert len(expected) == 5
    got = feed.feed_resend_duplicates(spark.createDataFrame(LINES + RESENT, FEED))
    assert sorted(map(tuple, got.collect())) == expected


def test_repeated_lines_of_sample_feed(spark, small):
    df = spark.read.parquet(f"{small}/transaction_feed.parquet")
    assert sorted(map(tuple, feed.feed_resend_duplicates(df).collect())) == repeated([tuple(r) for r in df.select("file_name", "line_number", "line").collect()])


def _loaded(spark, root):
    return {name: sorted_rows(rows_of(history.read_loaded(spark, root, name).drop("loaded_at"))) for name in ("lines", "refused", "files")}


def test_files_load_once_whatever_the_runs(spark, out_dir):
    everything = spark.createDataFrame(LINES + RESENT, FEED)
    assert history.load_files(everything, f"{out_dir}/once")
    at_once = _loaded(spark, f"{out_dir}/once")
    assert [f for f, in at_once["files"]] == sorted({f for f, _, _ in LINES + RESENT})
    assert not history.load_files(everything, f"{out_dir}/once") and _loaded(spark, f"{out_dir}/once") == at_once

    steps = f"{out_dir}/steps"
    assert _loaded(spark, steps)["lines"] == []
    history.load_files(spark.createDataFrame(LINES, FEED), steps)
    history.load_files(everything.where("file_name <> 'a_resend_resend.csv'"), steps)
    history.load_files(everything, steps)
    assert _loaded(spark, steps) == at_once


def test_a_stopped_load_counts_for_nothing(spark, out_dir, monkeypatch):
    feed_lines = spark.createDataFrame(LINES, FEED)
    with monkeypatch.context() as patch:
        patch.setattr(layers, "write_record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            history.load_files(feed_lines, out_dir)
    assert _loaded(spark, out_dir) == {"lines": [], "refused": [], "files": []}
    assert history.load_files(feed_lines, out_dir)
    accepted, refused = brute_force(LINES)
    assert {k: len(v) for k, v in _loaded(spark, out_dir).items()} == {"lines": len(accepted), "refused": len(refused), "files": 2}


def test_withdrawn_files_leave_no_trace(spark, out_dir):
    everything = spark.createDataFrame(LINES + RESENT, FEED)
    names = lambda *files: spark.createDataFrame([(f,) for f in files], "file_name string")
    history.load_files(everything, f"{out_dir}/all")
    assert not history.withdraw_files(names("unknown.csv"), f"{out_dir}/all")
    gone = []
    for file in ("a.csv", "a_resend.csv", "b.csv"):
        gone.append(file)
        assert history.withdraw_files(names(file), f"{out_dir}/all") and not history.withdraw_files(names(*gone), f"{out_dir}/all")
        history.load_files(everything.where(~everything.file_name.isin(gone)), f"{out_dir}/without_{file}")
        assert _loaded(spark, f"{out_dir}/all") == _loaded(spark, f"{out_dir}/without_{file}")
    assert not history.load_files(everything, f"{out_dir}/all")


def test_refresh_equals_a_run_over_all_lines(spark, tiny, out_dir):
    raw = jobs.read_raw_tables(spark, tiny)
    files = spark.read.parquet(f"{tiny}/transaction_feed.parquet")
    roots = [f"{out_dir}/{name}" for name in ("history", "clean", "reports")]
    first = sorted(map(tuple, jobs.refresh_sales(spark, raw, files.where("file_name NOT LIKE '%resend%'"), *roots).collect()))
    again = sorted(map(tuple, jobs.refresh_sales(spark, raw, files, *roots).collect()))
    assert again == sorted(map(tuple, jobs.refresh_sales(spark, raw, files, *roots).collect())) and again >= first

    skipped = feed.feed_resend_duplicates(files).where("accepted").select("file_name", "line_number")
    new = feed.ingest_feed(files).join(skipped, ["file_name", "line_number"], "left_anti").selectExpr("*", "localtimestamp() AS loaded_at")
    lines = raw[schemas.TRANSACTIONS].select(*history.HISTORY_COLUMNS).unionByName(new.select(*history.HISTORY_COLUMNS))
    jobs.clean_tables(spark, {**raw, schemas.TRANSACTIONS: lines}, f"{out_dir}/c")
    jobs.analysis_job(spark, f"{out_dir}/c", f"{out_dir}/r")
    for report in jobs.REPORTS:
        got, expected = (sorted_rows(rows_of(layers.read_latest(spark, root, report))) for root in (roots[2], f"{out_dir}/r"))
        assert got == expected
