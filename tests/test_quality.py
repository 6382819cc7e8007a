"""Data-quality checks and profiles against brute-force pandas versions."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd

from ledgerlens.functions.missing import MISSING_TOKENS
from ledgerlens.plans import checks, reports


def _pdf(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _key(row):
    return tuple(None if (isinstance(v, float) and pd.isna(v)) or v is None or v is pd.NaT else
                 (v.isoformat() if hasattr(v, "isoformat") else v) for v in row)


def test_duplicate_and_resent_lines(spark, tiny):
    t = _pdf(tiny, "shop_transactions")
    counts = Counter(_key(r) for r in t.itertuples(index=False))
    expected = {k: n for k, n in counts.items() if n > 1}
    got = {_key(tuple(r)[:-1]): r.copies for r in checks.duplicate_transaction_lines(spark, tiny).collect()}
    assert got == expected
    groups = {}
    for r in t.itertuples(index=False):
        groups.setdefault(_key(r[:7]), []).append(r[7])
    resent = {k: len(v) for k, v in groups.items() if len(set(v)) > 1}
    got = {_key(tuple(r)[:7]): r.copies for r in checks.resent_transaction_lines(spark, tiny).collect()}
    assert got == resent


def test_orphans(spark, tiny):
    t, p, c = (_pdf(tiny, n) for n in ("shop_transactions", "shop_products", "shop_customers"))
    pids, cids = set(p.product_id.dropna()), set(c.customer_id.dropna())
    expected = sorted(
        (int(r.transaction_id), bool(pd.notna(r.product_id) and r.product_id not in pids),
         bool(pd.notna(r.customer_id) and r.customer_id not in cids))
        for r in t.itertuples(index=False)
        if (pd.notna(r.product_id) and r.product_id not in pids) or (pd.notna(r.customer_id) and r.customer_id not in cids))
    got = sorted((r.transaction_id, r.missing_product, r.missing_customer)
                 for r in checks.orphan_transaction_lines(spark, tiny).collect())
    assert got == expected


def test_shared_emails_and_id_conflicts(spark, tiny):
    c = _pdf(tiny, "shop_customers")
    owners = {}
    for r in c.itertuples(index=False):
        if r.email is None or r.email in MISSING_TOKENS:
            continue
        owners.setdefault(r.email.strip().lower(), set()).add(int(r.customer_id))
    expected = {e: sorted(ids) for e, ids in owners.items() if len(ids) > 1}
    got = {r.email: list(r.customer_ids) for r in checks.shared_email_accounts(spark, tiny).collect()}
    assert got == expected
    rows = Counter(int(r.customer_id) for r in c.itertuples(index=False))
    versions = Counter(int(k[0]) for k in {_key(r) for r in c.itertuples(index=False)})
    expected = {k: (n, versions[k]) for k, n in rows.items() if n > 1}
    got = {r.customer_id: (r.row_count, r.distinct_rows) for r in checks.customer_id_conflicts(spark, tiny).collect()}
    assert got == expected


def test_profiles(spark, tiny):
    prof = {(r.table_name, r.column_name): r for r in checks.profile_columns(spark, tiny).collect()}
    for name in ("shop_customers", "shop_products", "shop_transactions"):
        df = _pdf(tiny, name)
        for col in df.columns:
            s = df[col]
            if s.dtype == object:
                s = s.where(~s.isin(MISSING_TOKENS))
            r = prof[(name, col)]
            assert r.non_null_count == int(s.notna().sum())
            assert r.null_count == int(s.isna().sum())
            assert r.unique_count == int(s.nunique())
            assert (r.sample_value is None) == (r.non_null_count == 0)
    shape = {r.table_name: (r.row_count, r.column_count) for r in checks.profile_shape(spark, tiny).collect()}
    assert shape["shop_transactions"] == (len(_pdf(tiny, "shop_transactions")), 8)


def test_price_audit_and_medians(spark, tiny):
    t = _pdf(tiny, "shop_transactions")
    med = t.dropna(subset=["product_id"]).groupby("product_id")["price"].agg(["median", "count"])
    got = {r.product_id: (r.median_price, r.price_count) for r in reports.median_price_by_product(spark, tiny).collect()}
    assert set(got) == set(int(x) for x in med.index)
    for pid, row in med.iterrows():
        m, n = got[int(pid)]
        assert n == row["count"] and (m is None if pd.isna(row["median"]) else abs(m - row["median"]) < 1e-9)
    audit = checks.price_imputation_audit(spark, tiny).collect()
    assert len(audit) == int(t.price.isna().sum())


def test_late_lines_and_invalid_dates(spark, tiny):
    clean = {(r.transaction_id, r.loaded_at): r.transaction_date for r in reports.clean_transactions(spark, tiny).collect()}
    late = checks.late_arriving_lines(spark, tiny, 7).collect()
    for r in late:
        assert r.delay_days >= 7 and clean[(r.transaction_id, r.loaded_at)] == r.transaction_date
    import datetime as dt
    expected = sum(1 for (tid, la), d in clean.items() if d is not None
                   and la > dt.datetime.combine(d, dt.time()) + dt.timedelta(days=7))
    assert len({(r.transaction_id, r.loaded_at) for r in late}) == expected
    bad = checks.invalid_date_rows(spark, tiny).collect()
    assert all(r.raw_text not in MISSING_TOKENS for r in bad)
