"""Similarity join and decontamination against brute force."""

import random
from collections import Counter
from itertools import combinations

from ledgerlens.llm.decontamination import benchmark_passages
from ledgerlens.llm.jaccard_join import jaccard_components


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _groups(texts):
    sets, group = {k: _set(t) for k, t in texts.items()}, {k: k for k in texts}
    links = [(a, b) for a, b in combinations(sorted(texts), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k]) for k in texts}


def test_join_equals_brute_force_also_in_small_tiles(spark):
    rng = random.Random(3)
    passage = [f"p{k}" for k in range(40)]
    texts = {0: None, 1: "", 2: "one two", 3: "ONE  two", 4: " \n"}
    for k in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 200))] + passage * (k % 2)
        for _ in range(6):
            texts[len(texts)] = " ".join(base)
            base = [w if rng.random() > 0.03 else "changed" for w in base]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for tile_rows in (1000, 3):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, tile_rows=tile_rows).collect()}
        assert got == _groups(texts)


def test_join_of_odd_and_empty_tables(docs, no_docs):
    rows = jaccard_components(docs).collect()
    assert len(rows) == docs.count() and {r.component_id for r in rows if r.doc_id in (4, 5)} == {4}
    assert jaccard_components(no_docs).count() == 0


def test_passages_are_found_wherever_they_lie(spark, docs, no_docs):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate((1, 4, 14, 30, 59, 150))] + [(9, None), (10, "")]
    rows = [(k, " ".join([word() for _ in range(k * 7)] + [text.upper() + "!!"] + [word() for _ in range(50)]), "n")
            for k, text in items if text] + [(100, " ".join(word() for _ in range(500)), "n"), (101, None, "n")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    for per_pass in (1000, 3):
        got = benchmark_passages(texts, benchmark, items_per_pass=per_pass).collect()
        assert {(r.doc_id, r.item_id, r.first_word) for r in got} == {(k, k, k * 7) for k, text in items if text}
    assert benchmark_passages(docs, benchmark).count() == 0 and benchmark_passages(no_docs, benchmark).count() == 0


def _best_passage(words, item):
    shingles = lambda text: Counter(tuple(text[k:k + 5]) for k in range(max(1, len(text) - 4)))
    wanted, best = shingles(item), (0, 0)
    for start in range(len(words)):
        here = shingles(words[start:start + len(item)])
        best = max(best, ((here & wanted).total() / (here | wanted).total(), -start))
    return best[0], -best[1]


def test_edited_passages_equal_brute_force(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = {k: [word() for _ in range(n)] for k, n in enumerate((3, 15, 30, 55, 59, 59, 100, 150))}
    items[8] = ["again", "and"] * 12 + items[3][:20]
    texts = {}
    for item in items.values():
        for edits in range(20):
            passage = list(item)
            for _ in range(edits % 4):
                at = rng.randrange(len(passage))
                passage[at:at + rng.randrange(3)] = [word() for _ in range(rng.randrange(3))]
            texts[len(texts)] = [word() for _ in range(rng.randrange(40))] + passage + [word() for _ in range(rng.choice((0, 40)))]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id long, text string")
    best = {(d, k): _best_passage(text, item) for d, text in texts.items() for k, item in items.items()}
    for similarity in (0.8, 0.5):
        got = {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in benchmark_passages(docs, benchmark, similarity).collect()}
        assert got == {pair: found for pair, found in best.items() if found[0] >= similarity}
