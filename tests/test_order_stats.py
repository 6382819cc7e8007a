"""Exact medians and rank selection against plain Python on generated data."""

from __future__ import annotations

import random
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators.customers import label_segments, tercile_edges
from ledgerlens.operators.order_stats import group_median, group_values_at_ranks, running_totals, values_at_ranks

values = st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-50, 50).map(lambda x: x / 4))),
                  min_size=0, max_size=60)


@settings(max_examples=15, deadline=None)
@given(values)
def test_group_median_matches_statistics(spark, rows):
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r["k"]: (r["median_value"], r["n"]) for r in group_median(df, "k", "v", count_out="n").collect()}
    for k in {r[0] for r in rows}:
        vs = [v for kk, v in rows if kk == k and v is not None]
        assert got[k] == ((statistics.median(vs) if vs else None), len(vs))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=300))
def test_values_at_ranks_matches_sorting(spark, xs):
    df = spark.createDataFrame([(float(x),) for x in xs], "v double")
    ranks = sorted({0, len(xs) - 1, len(xs) // 3, (2 * len(xs)) // 3})
    got = values_at_ranks(df, {"v": lambda n: ranks})["v"]
    assert got == [float(sorted(xs)[r]) for r in ranks]


def test_running_totals_and_group_ranks_over_several_tasks(spark):
    rng = random.Random(4)
    groups = {g: [rng.randrange(200) / 4 for _ in range(n)] for g, n in (("a", 900), ("b", 40), ("c", 1))}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = df.where("v IS NOT NULL").groupBy("g", "v").agg(F.count("v").alias("n"))
        for r in running_totals(counts, ["g"], "v", ["n"]).collect():
            assert (r.n_upto, r.n_all) == (sum(v <= r.v for v in groups[r.g]), len(groups[r.g]))
        edges = group_values_at_ranks(df, ["g"], "v", {"lo": "floor((n - 1) / 3)", "top": "n - 1"}).collect()
        assert {r.g: (r.lo, r.top) for r in edges} == {g: (sorted(v)[(len(v) - 1) // 3], max(v)) for g, v in groups.items()}
        whole = sorted(v for vs in groups.values() for v in vs)
        assert values_at_ranks(df, {"v": lambda n: [0, n // 2, n - 1, n]}) == {"v": [whole[0], whole[len(whole) // 2], whole[-1], None]}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_segments_split_by_value(spark):
    for revenues, labels in [([1, 2, 2, 2, 5, 6], ["Low"] * 4 + ["High"] * 2),
                             ([10, 20, 30, 40], ["Low", "Low", "Medium", "High"]),
                             ([7], ["Low"]), ([3, 3, 3], ["Low"] * 3)]:
        df = spark.createDataFrame([(i, float(r)) for i, r in enumerate(revenues)], "customer_id int, total_revenue double")
        e1, e2 = tercile_edges(df)
        got = [r["value_segment"] for r in label_segments(df, e1, e2).orderBy("customer_id").collect()]
        assert got == labels
