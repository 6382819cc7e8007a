"""Jobs write complete versioned tables; reruns and interrupted writes never leave partial tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.plans import jobs, reports
from ledgerlens.sources import layers


def test_layer_reads_only_committed_versions(spark, out_dir):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    layers.write_version(df, out_dir, "t")
    # A write that stopped before its commit record leaves a version folder nobody reads.
    df.limit(2).write.parquet(f"{out_dir}/t/99999999999999999999-partial")
    assert layers.read_latest(spark, out_dir, "t").count() == 5
    layers.write_version(df.limit(3), out_dir, "t")
    assert layers.read_latest(spark, out_dir, "t").count() == 3


def test_csv_layer_round_trip_keeps_text(spark, out_dir):
    # Made-up values with padding, quotes and commas; an empty field reads back as missing.
    rows = [(1, ' Japan', 'Last, "First"'), (2, None, "")]
    df = spark.createDataFrame(rows, "id bigint, country string, name string")
    layers.write_version(df, out_dir, "c", "csv")
    back = layers.read_latest(spark, out_dir, "c", "id bigint, country string, name string", strict=True)
    assert sorted(tuple(r) for r in back.collect()) == [(1, " Japan", 'Last, "First"'), (2, None, None)]


def test_end_to_end_twice_gives_same_outputs(spark, tiny, out_dir):
    clean_root, reports_root = f"{out_dir}/clean", f"{out_dir}/reports"
    first = {r.output_name: r.row_count for r in jobs.end_to_end_job(spark, tiny, clean_root, reports_root).collect()}
    second = {r.output_name: r.row_count for r in jobs.end_to_end_job(spark, tiny, clean_root, reports_root).collect()}
    assert first == second and len(first) == 13
    assert first["clean_transactions"] == reports.clean_transactions(spark, tiny).count()
    trends = layers.read_latest(spark, reports_root, "monthly_trends")
    expected = reports.monthly_trends(spark, tiny)
    assert sorted(map(tuple, trends.collect())) == sorted(map(tuple, expected.collect()))


def test_date_range_job(spark, tiny, out_dir):
    got = {r.output_name: r.row_count for r in
           jobs.end_to_end_job(spark, tiny, f"{out_dir}/c", f"{out_dir}/r", "2023-01-01", "2023-12-31").collect()}
    t = layers.read_latest(spark, f"{out_dir}/c", "clean_transactions")
    assert t.where((F.col("transaction_date") < "2023-01-01") | (F.col("transaction_date") > "2023-12-31")
                   | F.col("transaction_date").isNull()).count() == 0
    assert got["clean_transactions"] == reports.clean_transactions(spark, tiny, "2023-01-01", "2023-12-31").count()
    months = [r.month for r in layers.read_latest(spark, f"{out_dir}/r", "monthly_trends").collect()]
    assert months and all(m.startswith("2023") for m in months)


def test_csv_clean_layer_fails_on_unreadable_dates(spark, out_dir):
    rows = [("1", "2", "3", "2024-01-05", "1", "2.5", "Completed", "2024-01-05 10:00:00", "false"),
            ("1", "2", "3", "junk", "1", "2.5", "Completed", "2024-01-05 10:00:00", "false")]
    cols = ["transaction_id", "customer_id", "product_id", "transaction_date", "quantity", "price", "status",
            "loaded_at", "status_missing"]
    spark.createDataFrame(rows, cols).write.mode("overwrite").options(header=True).csv(f"{out_dir}/raw.csv")
    from ledgerlens.sources.tables import read_csv_table
    df = read_csv_table(spark, f"{out_dir}/raw.csv", jobs.CLEAN_SCHEMAS["clean_transactions"])
    import pytest
    with pytest.raises(Exception):
        df.collect()


def test_written_reports_keep_their_order(spark, tiny, out_dir):
    jobs.end_to_end_job(spark, tiny, f"{out_dir}/c", f"{out_dir}/r", fmt="csv")
    import glob
    import csv as pycsv
    parts = sorted(glob.glob(f"{out_dir}/r/monthly_trends/*/part-*.csv"))
    months = [row["month"] for p in parts for row in pycsv.DictReader(open(p))]
    assert months and months == sorted(months)
    parts = sorted(glob.glob(f"{out_dir}/r/customer_country_summary/*/part-*.csv"))
    counts = [int(row["customer_count"]) for p in parts for row in pycsv.DictReader(open(p))]
    assert counts == sorted(counts, reverse=True)
