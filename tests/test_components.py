import random

from ledgerlens.operators.components import connected_components
from ledgerlens.operators.identity import identity_clusters


def _union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in list(parent)}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    want = {k: v for k, v in _union_find(edges).items() if any(k in e and e[0] != e[1] for e in edges)}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_no_links_and_null_links(spark):
    edges = spark.createDataFrame([(1, None), (2, 2), (None, None)], "a long, b long")
    assert connected_components(edges, "a", "b").count() == 0


def test_chain_of_a_thousand_ids_is_one_cluster(spark):
    rows = [(i, f"p{j}@x.org") for i in range(1000) for j in (i, i + 1)]
    rng = random.Random(1)
    rng.shuffle(rows)
    got = identity_clusters(spark.createDataFrame(rows, "customer_id long, email string")).collect()
    assert {(r.cluster_id, r.cluster_size) for r in got} == {(0, 1000)} and len(got) == 1000
