"""Groups of near fingerprints against a comparison of all pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm import simhash
from ledgerlens.llm.simhash import simhash_components


def _print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, radius):
    group = {k: k for k in prints}
    links = [(a, b) for a, b in combinations(sorted(prints), 2) if (prints[a] ^ prints[b]).bit_count() <= radius]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_texts_equal_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    texts = [None, "", " \n", "One", "one  TWO", "one two", "a b c", "straße É x y"]
    for k in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 400))]
        for _ in range(6):
            texts.append(rng.choice([" ", "\t\r\n "]).join(words))
            words[rng.randrange(len(words))] = "Changed"
    docs = spark.createDataFrame([(k * 3, t, "n") for k, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = {k * 3: _print(t) for k, t in enumerate(texts)}
    expected = {k: (f"{prints[k]:016x}", g) for k, g in _groups(prints, 3).items()}
    for run_bytes in (simhash.RUN_BYTES, 40):
        monkeypatch.setattr(simhash, "RUN_BYTES", run_bytes)
        assert all(simhash.fingerprint((t or "").encode()) == prints[k * 3] for k, t in enumerate(texts))
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(docs).collect()} == expected


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_every_link_within_the_radius_is_found(spark, monkeypatch, radius):
    rng = random.Random(radius)
    prints = {}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            prints[len(prints)] = value
            for bit in rng.sample(range(64), rng.randrange(6)):
                value ^= 1 << bit
    signed = [(k, str(v - (v >> 63 << 64))) for k, v in prints.items()]
    docs = spark.createDataFrame(signed, "doc_id long, text string")
    monkeypatch.setattr(simhash, "fingerprints", lambda d: d.select("doc_id", F.col("text").cast("long").alias("fingerprint")))
    assert {r.doc_id: r.component_id for r in simhash_components(docs, radius).collect()} == _groups(prints, radius)


def test_odd_and_empty_tables(docs, no_docs):
    rows = {r.doc_id: r for r in simhash_components(docs).collect()}
    assert len(rows) == docs.count() and {rows[k].component_id for k in (0, 1, 2)} == {0} and rows[5].component_id == 4
    assert rows[0].fingerprint == "0" * 16 and rows[None].component_id is None
    assert simhash_components(no_docs).count() == 0
