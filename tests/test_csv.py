"""CSV fields with line breaks, quotes and commas, and very long quoted fields."""

from __future__ import annotations

import pytest

from ledgerlens.sources import feed, layers, tables


def test_fields_with_line_breaks_survive_write_and_read(spark, out_dir):
    rows = [(1, 'Smith,\n"Ann"'), (2, " padded "), (3, "a\nb\nc")]
    layers.write_version(spark.createDataFrame(rows, "id long, name string"), out_dir, "names", fmt="csv")
    got = layers.read_latest(spark, out_dir, "names", "id long, name string")
    assert sorted(map(tuple, got.collect())) == rows


def test_declared_types_allow_fractional_quantities(spark, tmp_path):
    (tmp_path / "t.csv").write_text("quantity,id\n2.5,1\n3,2\n")
    got = tables.read_csv_table(spark, str(tmp_path / "t.csv"), "id long, quantity double")
    assert sorted(map(tuple, got.collect())) == [(1, 2.5), (2, 3.0)]


def test_very_long_quoted_field(spark):
    status = 'x""y,' * 20_000
    lines = [("f", 1, "transaction_id,status"), ("f", 2, f'7,"{status}"')]
    row = feed.ingest_feed(spark.createDataFrame(lines, "file_name string, line_number long, line string")).first()
    assert (row.transaction_id, row.status) == (7, status.replace('""', '"'))


# Made-up names, with line breaks and quotes or with stray quotes.
@pytest.mark.parametrize(("name", "parts"), [("plain", True), ('"a ""b"", c"', True), ('"a\n\n""b"",\nc"', True), ('5" x,"y\nz"', False), ('"a\r\nb"', False)])
def test_large_files_are_read_by_many_tasks(spark, tmp_path, name, parts):
    for part in (1, 2):
        (tmp_path / f"{part}.csv").write_text("id,name,more\n" + "".join(f"{part}{i},{name},\n" for i in range(100)), newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        small, large = (tables.read_csv_table(spark, str(tmp_path), "id long, name string, more string", whole=size) for size in (10**6, 0))
        rows = [sorted(map(tuple, df.collect())) for df in (small, large)]
        assert len(rows[0]) == 200 and rows[0] == rows[1]
        assert (large.rdd.getNumPartitions() > 2) == parts
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
