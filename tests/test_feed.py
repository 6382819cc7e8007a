"""Feed ingestion against a brute-force reading with Python's csv module."""

from __future__ import annotations

import csv
import os
import re

import pyarrow.parquet as pq

from ledgerlens.functions.missing import MISSING_TOKENS
from ledgerlens.sources import feed


def brute_force(rows):
    headers = {f: next(csv.reader([line])) for f, n, line in rows if n == 1}
    accepted, refused = {}, {}
    for f, n, line in rows:
        if n == 1 or line == "":
            continue
        fields = next(csv.reader([line]))
        header = headers.get(f)
        if header is None or len(fields) != len(header):
            refused[(f, n)] = "field_count"
            continue
        rec = {k: (None if v in MISSING_TOKENS else v) for k, v in zip(header, fields)}
        out, ok = {}, True
        for k in ("transaction_id", "customer_id", "product_id", "quantity"):
            v = rec.get(k)
            if v is not None and not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", v):
                ok = False
            out[k] = None if v is None or not ok else int(v.split(".")[0])
        v = rec.get("price")
        if v is not None and not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", v):
            ok = False
        if not ok:
            refused[(f, n)] = "bad_number"
            continue
        out["price"] = None if v is None else float(v)
        for k in ("transaction_date", "status", "channel"):
            out[k] = rec.get(k)
        accepted[(f, n)] = out
    return accepted, refused


# Made-up delivered files exercising quoting, reordered headers and defects.
LINES = [
    ("a.csv", 1, "transaction_id,customer_id,product_id,transaction_date,quantity,price,status"),
    ("a.csv", 2, '1,10,100,2024-10-01,2.0,"12.50",Completed'),
    ("a.csv", 3, '2,10,100,2024-10-01,two,3.5,Completed'),
    ("a.csv", 4, '3,10,100,2024-10-01,1,"12,50",Completed'),
    ("a.csv", 5, "4,10,100,2024-10-01,1"),
    ("a.csv", 6, ""),
    ("a.csv", 7, '5,N/A,100,2024-10-01,1,$5,Completed'),
    ("a.csv", 8, '6,11,101,2024-10-02,1,1e2,Completed'),
    ("a.csv", 9, '7,11,101,2024-10-02,1,7.,"partner ""B"""'),
    ("b.csv", 1, "price,quantity,status,transaction_date,product_id,customer_id,transaction_id,channel"),
    ("b.csv", 2, '9.99,3,Pending,2024/10/03,102,12,8,"phone, callback"'),
    ("b.csv", 3, '9.99,3,Pending,2024/10/03,102,12,8,web,extra'),
    ("b.csv", 4, '-1.5,-3,,NA,102,+12,9,'),
]


def test_made_up_files(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_number bigint, line string")
    acc, ref = brute_force(LINES)
    got = {(r.file_name, r.line_number): r.asDict() for r in feed.ingest_feed(df).collect()}
    assert set(got) == set(acc)
    for k, v in acc.items():
        assert {c: got[k][c] for c in v} == v
    q = {(r.file_name, r.line_number): r.reason for r in feed.quarantine_feed(df).collect()}
    assert q == ref


def test_sample_feed(spark, tiny):
    path = os.path.join(tiny, "transaction_feed.parquet")
    rows = [tuple(r.values()) for r in pq.read_table(path).to_pylist()]
    acc, ref = brute_force(rows)
    df = spark.read.parquet(path)
    got = {(r.file_name, r.line_number): r.asDict() for r in feed.ingest_feed(df).collect()}
    assert len(got) == len(acc) and all({c: got[k][c] for c in v} == v for k, v in acc.items())
    q = {(r.file_name, r.line_number): r.reason for r in feed.quarantine_feed(df).collect()}
    assert q == ref
