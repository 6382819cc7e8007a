"""Rules, classifiers, language identification and language models."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np

from ledgerlens.llm import ppm
from ledgerlens.llm.language_id import codewords, identify_language, train_languages
from ledgerlens.llm.quality_classifier import score_quality
from ledgerlens.llm.quality_rules import COMMON_WORDS, judge_quality


def _text(rng, lang, n=150):
    return " ".join(rng.choice(COMMON_WORDS[lang].split()) if rng.random() < 0.5 else "".join(rng.choice("aeiourstln") for _ in range(6)) for _ in range(n))


def _corpus(spark, odd=10):
    rng = random.Random(8)
    rows = [(k, _text(rng, lang), lang) for k, lang in enumerate(["de", "en", "es", "fr"] * 15)]
    rows += [(1000 + k, " ".join(w.upper() + "$%&" for w in _text(rng, "en").split()), "en") for k in range(odd)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_rules_reject_odd_texts_only(spark, docs, no_docs):
    verdicts = {r.doc_id: r.kept for r in judge_quality(_corpus(spark)).collect()}
    assert all(kept == (k < 1000) for k, kept in verdicts.items()) and len(verdicts) == 70
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(rows) == docs.count() and rows[0].base_failed and rows[1].n_words == 0
    assert (rows[7].n_words, rows[7].n_dup_lines, rows[7].n_repeat_words) == (56, 1, 54)
    assert judge_quality(no_docs).count() == 0


def test_rules_keep_clean_texts_of_other_languages(spark):
    rng = random.Random(9)
    word = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    rows = [(2000 + k, " ".join(word("aeiouklmnstv", 6) for _ in range(200)), "fi") for k in range(10)]
    rows += [(3000 + k, " ".join(word("あいうえおかきくけこ", 40) for _ in range(20)), "ja") for k in range(10)]
    others = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    verdicts = {r.doc_id: r.kept for r in judge_quality(_corpus(spark).unionByName(others)).collect()}
    assert len(verdicts) == 90 and all(kept == (not 1000 <= k < 2000) for k, kept in verdicts.items())


def test_classifier_ranks_odd_texts_lowest(spark, docs, no_docs):
    corpus = _corpus(spark, 20)
    labels = corpus.where("doc_id % 2 = 0").selectExpr("doc_id", "CAST(doc_id < 1000 AS INT) AS quality")
    scores = {r.doc_id: r.score for r in score_quality(corpus, labels).collect()}
    assert min(s for k, s in scores.items() if k < 1000) > 0.5 > max(s for k, s in scores.items() if k >= 1000)
    assert all(0 <= r.score <= 1 for r in score_quality(docs, labels).collect())
    assert score_quality(no_docs, labels).count() == 0


def test_languages_of_held_out_texts(spark, docs, no_docs):
    corpus = _corpus(spark, 0)
    model = train_languages(corpus.where("doc_id % 3 > 0"))
    rows = identify_language(corpus.where("doc_id % 3 = 0"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in rows)
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, model).collect()}
    assert {k for k, lang in found.items() if lang == "und"} == {0, 1, 2, 3}
    assert {r.lang_pred for r in identify_language(docs, train_languages(no_docs)).collect()} == {"und"}


def test_codewords_differ():
    for n in (1, 2, 4, 6, 7, 40):
        words = codewords(n)
        assert words.shape[0] == n and len(np.unique(words, axis=0)) == n


def test_scores_match_brute_force(docs, no_docs):
    rows = docs.collect()
    texts = {r.doc_id: (r.text or "").encode() for r in rows}
    counts = Counter(w for t in texts.values() for w in [*t.lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for frequent in (0, 20, 10_000):
        for row in ppm.score_texts(docs, docs, frequent_words=frequent).collect():
            tokens = [*texts[row.doc_id].lower().split(), None]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), len(tokens), total)
            assert math.isclose(row.base_score, base, rel_tol=1e-9) and (row.score < 0) == bool(texts[row.doc_id])
    assert ppm.score_texts(no_docs, docs).count() == 0
    untrained = {r.doc_id: r.score for r in ppm.score_texts(docs, no_docs).collect()}
    assert math.isclose(untrained[3], 6 * math.log10(1 / 256), rel_tol=1e-5)


def _next_bytes(texts, order):
    """Probabilities of all next bytes after a context, by the definition."""
    counts = {}
    for text in texts:
        for k, byte in enumerate(padded := bytes(order) + text):
            for length in range(order + 1 if k >= order else 0):
                counts.setdefault(padded[k - length:k], Counter())[byte] += 1

    @cache
    def after(context):
        shorter = after(context[1:]) if context else np.full(256, 1 / 256)
        if context not in counts:
            return shorter
        seen = np.array([counts[context][b] for b in range(256)])
        left = np.where(seen, 0, shorter)
        escape = (seen > 0).sum() if left.any() else 0
        return (seen + left * escape / (left.sum() or 1)) / (seen.sum() + escape)

    return after


def test_byte_scores_match_brute_force_with_many_contexts(spark):
    rng = random.Random(4)
    texts = [bytes(range(256)) * 2] + [bytes(rng.choices(range(60), k=rng.randrange(3000))) for _ in range(30)] + [b"the cat sat on the mat " * 20]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    train = table.where("doc_id % 5 <> 1")
    after = _next_bytes([t for k, t in enumerate(texts) if k % 5 != 1], ppm.ORDER)
    want = [sum(math.log10(after((bytes(ppm.ORDER) + t)[k:k + ppm.ORDER])[b]) for k, b in enumerate(t)) for t in texts]
    for frequent in (0, 1000, 1_000_000):
        got = {r.doc_id: r.score for r in ppm.score_texts(table, train, frequent_grams=frequent).collect()}
        assert np.allclose([got[k] for k in range(len(texts))], want, rtol=1e-9)


def test_byte_probabilities_sum_to_one(spark, docs):
    starts = [b"", b"T", b"The c", b"tail\nt", b"qqqqqq", "日".encode()]
    rows = [(1000 * k + b, start + bytes([b])) for k, start in enumerate(starts) for b in range(256)] + [(1000 * k + 999, s) for k, s in enumerate(starts)]
    table = spark.createDataFrame(rows, "doc_id long, text binary")
    for frequent in (300, 1_000_000):
        got = {r.doc_id: r.score for r in ppm.score_texts(table, docs, frequent_grams=frequent).collect()}
        for k in range(len(starts)):
            assert math.isclose(sum(10 ** (got[1000 * k + b] - got[1000 * k + 999]) for b in range(256)), 1, rel_tol=1e-9)
