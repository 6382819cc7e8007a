"""Collocations against counts of every phrase by brute force."""

import random
import re
from collections import Counter

from ledgerlens.llm import collocations as module
from ledgerlens.llm.collocations import collocations


def _expected(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        scored = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(len(p) > len(phrase) and phrase in (p[:2], p[1:]) and b >= least and 100 * b >= 50 * a for p, b in f.items()):
                continue
            cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, b" ".join(phrase), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_equals_brute_force_also_over_many_automata(spark, monkeypatch):
    rng = random.Random(11)
    words = ["New", "york", "city", "the", "of", "état", "x y", "ß", "a", "b", "日本"]
    weights = [9, 9, 6, 20, 15, 3, 2, 2, 4, 4, 1]
    rows = []
    for k in range(300):
        text = "".join(w + rng.choice([" "] * 12 + ["  ", "\t", ", ", "!\n", "\x0b"]) for w in rng.choices(words, weights, k=rng.randrange(40)))
        rows.append((["en", "fr", None][k % 7 % 3], text + " new york city" * (k % 3)))
    rows += [("en", None), ("en", ""), ("en", " \n.;"), ("de", "one two"), rows[5], rows[5]]
    docs = spark.createDataFrame([(*r, "n") for r in rows], "lang string, text string, phrase string")
    assert sorted(map(tuple, collocations(docs, top=25).collect())) == _expected(rows, 10, 25)
    monkeypatch.setattr(module, "RANGE_BYTES", 500)
    assert sorted(map(tuple, collocations(docs.repartition(7), least=3).collect())) == _expected(rows, 3, 2000)


def test_long_texts_are_cut_between_pieces():
    text = b"\n" + b"a b c\n" * 50 + b"d" * 40 + b"\n"
    parts = list(module._cut(text, 30))
    assert len(parts) > 10 and b"".join(p[1:] for p in parts) == text[1:] and all(p[:1] == p[-1:] == b"\n" for p in parts)


def test_odd_and_empty_tables(docs, no_docs):
    assert collocations(no_docs).count() == 0
    rows = collocations(docs).collect()
    assert rows and {r.lang for r in rows} <= {"en", "und"}
