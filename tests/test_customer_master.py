"""The customer master table against a plain-Python merge of the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ledgerlens.operators import cleaning, identity
from ledgerlens.operators.quality import normalized_email
from ledgerlens.plans import jobs, reports
from ledgerlens.sources import layers, tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_plain_merge(spark, data_root, folder, out_dir):
    path = f"{data_root}/{folder}"
    got = {r.customer_id: r for r in jobs.build_customer_master(spark, jobs.read_raw_tables(spark, path), out_dir).collect()}
    person = {r.customer_id: r.cluster_id for r in identity.identity_clusters(tables.read_customers(spark, path)).collect()}
    assert {r.customer_id: r.cluster_id for r in layers.read_latest(spark, out_dir, "customer_crosswalk").collect()} == person

    accounts, rows, orders, spent, last = (defaultdict(x) for x in (list, list, set, float, list))
    for account, p in sorted(person.items()):
        accounts[p].append(account)
    clean = cleaning.clean_customers(tables.read_customers(spark, path)).drop("email")
    for r in clean.collect():
        rows[person[r.customer_id]].append(r)
    emails = defaultdict(set)
    for r in tables.read_customers(spark, path).select("customer_id", normalized_email("email").alias("email")).collect():
        emails[person[r.customer_id]].add(r.email)
    for r in reports.line_financials(spark, path).where("customer_id IS NOT NULL").collect():
        p = person.get(r.customer_id)
        orders[p] |= {r.transaction_id}
        spent[p] += r.selling_amount or 0
        last[p] += [r.transaction_date] if r.transaction_date else []
    assert set(got) == set(accounts)
    for p, r in got.items():
        assert r.account_ids == accounts[p] and r.total_transactions == len(orders[p]) and abs(r.total_revenue - spent[p]) < 0.01
        assert r.last_purchase == max(last[p], default=None)
        assert r.signup_date == min((x.signup_date for x in rows[p] if x.signup_date), default=None)
        assert r.email == min((e for e in emails[p] if e is not None), default=None)
        for column in ("name", "country"):
            values = {x[column] for x in rows[p]} - {None}
            assert r[column] in values if values else r[column] is None


def test_latest_details_win_and_shared_orders_count_once(spark):
    # made-up people
    customers = [(5, "Old Name", "a@x.com", "2020-01-01", "US"), (3, "New Name", " A@X.com", "2021-01-01", None),
                 (3, None, "z@x.com", "bad", None), (8, None, "N/A", None, None)]
    raw = spark.createDataFrame(customers, "customer_id bigint, name string, email string, signup_date string, country string")
    lines = spark.createDataFrame([(5, 1, 1, 2.0, None), (3, 1, 1, 3.0, None), (5, None, 1, None, None), (9, 2, 1, 5.0, None), (None, 3, 1, 5.0, None)],
                                  "customer_id bigint, transaction_id bigint, quantity bigint, selling_amount double, transaction_date date")
    for limit in (identity.MAX_BROADCAST_ACCOUNTS, 0):
        master = identity.customer_master(cleaning.clean_customers(raw), identity.identity_clusters(raw), lines, max_broadcast=limit)
        rows = {r.customer_id: r for r in master.collect()}
        assert set(rows) == {3, 8}
        one = rows[3]
        assert (one.account_ids, one["name"], one.email, one.country, str(one.signup_date)) == ([3, 5], "New Name", "a@x.com", "United States", "2020-01-01")
        assert (one.total_transactions, one.total_revenue) == (1, 5.0)
        assert (rows[8]["name"], rows[8].email, rows[8].total_transactions, rows[8].total_revenue) == (None, None, 0, 0.0)
