"""Language identification with error-correcting output codes.

Every language has a codeword, one bit per binary classifier.  A classifier
separates the languages whose codeword has its bit set from the others, by the
log-odds of hashed byte trigrams.  A text's language is the one whose codeword
costs least when each bit is charged the logistic loss of its classifier, so
that unsure classifiers count little.  Few languages use every possible split
(seven for four languages); more use a fixed set of balanced ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_bytes import byte_slices
from ledgerlens.session import stored

BUCKETS = 1 << 16
#: Neighbouring trigrams overlap, so each counts as a part of an independent one.
TRIGRAM_WEIGHT = 0.25
AMBIGUOUS_BELOW = 0.6
UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language; no two rows and no two columns are equal or opposite."""
    if languages <= 6:
        splits = np.arange(1, max(1, 2 ** (languages - 1)))
        return np.where((splits[None] >> np.arange(languages)[:, None]) & 1, 1, -1)
    rng = np.random.default_rng(languages)
    width = 10 * int(np.ceil(np.log2(languages)))
    half = np.arange(languages) % 2 * 2 - 1
    while True:
        words = np.stack([rng.permutation(half) for _ in range(width)], axis=1)
        if len(np.unique(words, axis=0)) == languages:
            return words


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts, and where those of each text begin; texts below three bytes have none."""
    wide = data.astype(np.uint32)
    codes = (wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(2654435761) >> np.uint32(16)
    inside = np.ones(len(codes), bool)
    for back in (1, 2):
        cut = offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(codes))]] = False
    return codes[inside], np.concatenate([[0], np.cumsum(np.maximum(0, np.diff(offsets) - 2))])


def trigram_counts(docs: DataFrame) -> DataFrame:
    """Rows (lang, bucket, n) over all texts that have a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, total in totals.items():
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                                                 ["lang", "bucket", "n"])

        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, data, offsets in byte_slices(batch.column("text")):
                if len(data) < 3:
                    continue
                codes, begin = _trigrams(data, offsets)
                own = np.array(langs[first:first + len(offsets) - 1], object)
                for lang in set(own):
                    doc = np.repeat(own == lang, np.diff(begin))
                    totals[lang] = totals.get(lang, 0) + np.bincount(codes[doc], minlength=BUCKETS)
            if len(totals) > 50:
                yield from rows()
                totals.clear()
        yield from rows()

    return (docs.where("lang IS NOT NULL AND text IS NOT NULL").selectExpr("lang", "lower(text) AS text")
            .mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


@dataclass
class LanguageModel:
    """Learned languages, their codewords and the trigram log-odds of each classifier."""

    languages: list[str]
    words: np.ndarray
    odds: np.ndarray

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-odds of every classifier for every text; 0 where a text has no trigram."""
        result = np.zeros((len(offsets) - 1, self.words.shape[1]))
        if len(data) >= 3:
            codes, begin = _trigrams(data, offsets)
            some = np.diff(begin) > 0
            if some.any():
                for bit in range(result.shape[1]):
                    result[some, bit] = np.add.reduceat(self.odds[bit][codes], begin[:-1][some], dtype=np.float64)
        return result * TRIGRAM_WEIGHT

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the cheapest codeword and its share of all codewords' likelihood."""
        loss = np.logaddexp(0, -margins[:, None] * self.words[None]).sum(-1)
        best = loss.argmin(1)
        share = np.exp(loss.min(1, keepdims=True) - loss)
        return best, 1 / share.sum(1)


def train_languages(docs: DataFrame) -> LanguageModel:
    """Learn from every text with a language; the model's size follows the number of languages only."""
    found = stored(trigram_counts(docs), "trigrams").toArrow()
    langs = np.array(found.column("lang").to_pylist(), object)
    languages = sorted(set(langs))
    counts = np.full((len(languages), BUCKETS), 0.5)
    if languages:
        np.add.at(counts, (np.searchsorted(languages, langs), found.column("bucket").to_numpy()), found.column("n").to_numpy())
    shares = counts / counts.sum(1, keepdims=True)
    words = codewords(len(languages))
    odds = [np.log(shares[bits > 0].mean(0) / shares[bits < 0].mean(0)) for bits in words.T]
    return LanguageModel(languages, words, np.array(odds, np.float32).reshape(-1, BUCKETS))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to ``docs``, replacing columns of those names.

    A null text or one without letters is ``und`` with score 0.  Texts too
    short for a trigram get the first language and are flagged ambiguous, as
    are all whose best codeword is not clearly ahead.  Without any learned
    language every text is ``und``.
    """
    rest = docs.drop("lang_pred", "score", "ambiguous")
    names = rest.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column("_letters").to_numpy(zero_copy_only=False)
            for first, data, offsets in byte_slices(batch.column("_lower")):
                n = len(offsets) - 1
                known = lettered[first:first + n].astype(bool) & bool(model.languages)
                langs, score = np.full(n, UNKNOWN, object), np.zeros(n)
                if known.any():
                    best, share = model.decode(model.margins(data, offsets))
                    langs[known] = np.array(model.languages, object)[best[known]]
                    score[known] = share[known]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, n) for c in names), pa.array(langs, pa.string()), pa.array(score),
                     pa.array(score < AMBIGUOUS_BELOW)], [*names, "lang_pred", "score", "ambiguous"])

    schema = rest.selectExpr("*", "'' AS lang_pred", "CAST(0 AS DOUBLE) AS score", "false AS ambiguous").schema
    for field in schema.fields:
        field.nullable = True
    return (rest.selectExpr("*", "coalesce(text RLIKE '\\\\p{L}', false) AS _letters", "lower(text) AS _lower")
            .mapInArrow(run, schema))
