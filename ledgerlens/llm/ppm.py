"""Language-model scores: prediction by partial matching over bytes.

The model counts which byte follows each context of up to five bytes.  In each
context the escape estimate gives as much weight to "a new byte" as there are
different bytes seen there; a byte not seen in the context is predicted by the
next shorter one, where the bytes already seen are excluded and the rest scaled
up to one.  Below the empty context all bytes are equally likely.

Every count stays in a table that grows with the corpus.  Probabilities of the
most frequent grams (a context and its next byte) travel to the tasks; all
others are worked out once for each different gram and joined.

Beside it stands a smoothed unigram model over words, for comparison.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_bytes import PLAIN, as_list, byte_slices, split_words
from ledgerlens.session import stored

ORDER = 5
FREQUENT_GRAMS = 500_000
FREQUENT_WORDS = 250_000
SMOOTHING = 0.1
#: Counted like a word after the last one of each document; no word has a space in it.
END = b" "
BLOCK = 500_000
_FLUSH_WORDS, _FLUSH_GRAMS = 500_000, 2_000_000
_PER_CONTEXT = "OVER (PARTITION BY shiftright(gram, 8))"


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte of each text with the ``ORDER`` bytes before it, as one number; zero bytes stand before a text."""
    places = np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)) * ORDER, np.diff(offsets))
    padded = np.zeros(len(data) + ORDER * (len(offsets) - 1), np.int64)
    padded[places] = data
    grams = padded.copy()
    for k in range(1, ORDER + 1):
        grams[k:] |= padded[:-k] << (8 * k)
    return grams[places]


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Rows (gram, word, n): grams (as numbers) and words of all texts with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        grams, times = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            n = len(grams)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(grams), pa.nulls(len(words), pa.int64())]),
                 pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array(list(words), pa.binary())]), pa.array(np.r_[times, np.fromiter(words.values(), np.int64, len(words))])],
                ["gram", "word", "n"])

        for batch in batches:
            for _, data, offsets in byte_slices(batch.column("text")):
                found, n = np.unique(_grams(data, offsets), return_counts=True)
                every, place = np.unique(np.r_[grams, found], return_inverse=True)
                times = np.bincount(place, np.r_[times, n], len(every)).astype(np.int64)
                grams = every
                text = data.tobytes()
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    words.update(text[a:b].lower().split())
                words[END] += len(offsets) - 1
                if len(words) > _FLUSH_WORDS or len(grams) > _FLUSH_GRAMS:
                    yield rows()
                    words.clear()
                    grams, times = grams[:0], times[:0]
        yield rows()

    return docs.select("text").mapInArrow(run, "gram long, word binary, n long").groupBy("gram", "word").agg(F.sum("n").alias("n"))


def gram_logs(grams: DataFrame) -> DataFrame:
    """Rows (gram, log): log10 probability of each gram's last byte after the others.

    ``grams`` has gram and n; a gram with n = 0 is asked for, but was not seen.
    """
    levels = stored(grams.selectExpr("gram", "n", f"explode(sequence(0, {ORDER})) AS length")
                    .selectExpr("length", "gram & (shiftleft(1L, 8 * (length + 1)) - 1) AS gram", "n")
                    .groupBy("length", "gram").agg(F.sum("n").alias("n")), "gram-counts")
    result = None
    for length in range(ORDER + 1):
        level = levels.where(f"length = {length}").selectExpr("gram", "n", f"gram & {256 ** length - 1}L AS rest")
        if result is None:
            level = level.selectExpr("*", "1L AS rest_n", "256L AS rest_total", "-log10(256) AS rest_log")
        else:
            level = level.join(result.selectExpr("gram AS rest", "n AS rest_n", "total AS rest_total", "log AS rest_log"), "rest")
        # a context has at most 256 rows here
        result = (level.selectExpr("*", f"sum(n) {_PER_CONTEXT} AS seen", f"count_if(n > 0) {_PER_CONTEXT} % 256 AS escape",
                                   f"sum(IF(n > 0, rest_n, 0)) {_PER_CONTEXT} AS excluded")
                  .selectExpr("*", "seen + escape AS total")
                  .selectExpr("gram", "n", "total", """CASE WHEN n > 0 THEN log10(n / total) WHEN total = 0 THEN rest_log
                              ELSE rest_log + log10(escape / total * rest_total / (rest_total - excluded)) END AS log"""))
    return result.select("gram", "log")


def _least(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` counts reach."""
    sizes = {r.bits: r.rows for r in counts.selectExpr("length(bin(n)) AS bits").groupBy("bits").agg(F.count("bits").alias("rows")).collect()}
    least = max(sizes, default=0) + 1
    while least > 1 and sum(n for b, n in sizes.items() if b >= least - 1) <= most:
        least -= 1
    return 2 ** (least - 1)


class FrequentGrams:
    """Log10 probabilities of the most frequent grams, in two hash tables.

    A gram whose place is taken in the first table goes to the second, and one
    without a place there is treated like the grams that aren't frequent.
    """

    def __init__(self, grams: DataFrame, most: int):
        found = (grams.selectExpr("gram", "n", f"n / (sum(n) {_PER_CONTEXT} + count(n) {_PER_CONTEXT} % 256) AS share")
                 .where(f"n >= {_least(grams, most)}").selectExpr("gram", "log10(share) AS log").orderBy("gram").toArrow())
        self.grams, self.logs = found.column("gram").to_numpy(), found.column("log").to_numpy()
        self.tables: list[tuple[int, np.ndarray]] = []

    @staticmethod
    def _places(grams: np.ndarray, bits: int) -> np.ndarray:
        return ((grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)

    def build_tables(self) -> None:
        """Fill the tables; tasks do this themselves, so that only the grams travel."""
        rows = np.arange(len(self.grams))
        for bits in (len(rows).bit_length() + 2, len(rows).bit_length()):
            table, at = np.zeros(1 << bits, np.int32), self._places(self.grams[rows], bits)
            table[at] = rows
            self.tables.append((bits, table))
            rows = rows[table[at] != rows]

    def _look_up(self, grams: np.ndarray, result: np.ndarray) -> np.ndarray:
        """Fill in the log10 probability of each gram that has a place; return where the others are."""
        other = np.arange(len(grams))
        for bits, table in self.tables if len(self.grams) else []:
            row = table[self._places(grams[other], bits)]
            known = self.grams[row] == grams[other]
            result[other[known]] = self.logs[row[known]]
            other = other[~known]
        return other

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.MapArray]:
        """Log10 probability of the frequent grams of each text, and how often each other gram stands in it."""
        grams = _grams(data, offsets)
        logs = np.zeros(len(grams))
        other = np.concatenate([np.zeros(0, np.int64), *(at + self._look_up(grams[at:at + BLOCK], logs[at:at + BLOCK]) for at in range(0, len(grams), BLOCK))])
        upto = np.concatenate([[0.0], np.cumsum(logs)])
        text, other = np.searchsorted(offsets, other, "right") - 1, grams[other]
        order = np.lexsort((other, text))
        text, other = text[order], other[order]
        first = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(other) != 0)][:len(text)])
        lists = np.searchsorted(text[first], np.arange(len(offsets))).astype(np.int32)
        times = np.diff(np.append(first, len(text)))
        return upto[offsets[1:]] - upto[offsets[:-1]], pa.MapArray.from_arrays(pa.array(lists), pa.array(other[first]), pa.array(times))


def score_texts(docs: DataFrame, train: DataFrame, frequent_grams: int = FREQUENT_GRAMS, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Score the whole text of each document with models learned from all texts of ``train``.

    Adds to doc_id: n_tokens (words and one end), n_known (tokens that occur in
    ``train``), train_tokens, base_score (smoothed unigram log10 probability of
    the tokens) and score (log10 probability of the text's bytes).  A null text
    counts as empty: one token, score 0.  With an empty ``train`` all bytes are
    equally likely.  Repeated rows are scored alike; other columns are ignored.

    At most ``frequent_grams`` grams and ``frequent_words`` words, the most
    frequent ones, travel to the tasks; all others are joined.
    """
    counts = stored(corpus_counts(train), "corpus-counts")
    words = counts.where("word IS NOT NULL").select("word", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    grams = counts.where("gram IS NOT NULL").select("gram", "n")
    model = FrequentGrams(grams, frequent_grams)
    least = _least(words, frequent_words)
    frequent = words.where(f"n >= {least} OR word = CAST(' ' AS BINARY)").toArrow()
    logs = dict(zip(frequent.column("word").to_pylist(), np.log10(frequent.column("n").to_numpy() + SMOOTHING).tolist(), strict=True))
    end_log, end_known = logs.get(END, float(np.log10(SMOOTHING))), int(END in logs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.build_tables()
        for batch in batches:
            ids = batch.column("doc_id")
            for first, data, offsets in byte_slices(batch.column("text")):
                text, n = data.tobytes(), len(offsets) - 1
                parts = (text[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
                found, starts = split_words(np.frombuffer(b"\n" + b"\n".join(p.translate(PLAIN) for p in parts) + b"\n", np.uint8))
                # each distinct word is looked up once
                coded = found.dictionary_encode()
                log = np.array([logs.get(w, np.nan) for w in as_list(coded.dictionary)], float)[coded.indices.to_numpy()]
                row = np.searchsorted(offsets + np.arange(n + 1), starts, "left") - 1
                rare = np.isnan(log)
                size, unknown = np.bincount(row, minlength=n), np.bincount(row[rare], minlength=n)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(unknown)]), pa.int32()),
                                                 found.take(pa.array(np.flatnonzero(rare))).cast(pa.binary()))
                score, other = model.scores(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, n), pa.array(size + 1), pa.array(size - unknown + end_known),
                     pa.array(np.bincount(row, np.where(rare, 0.0, log), n) + end_log), pa.array(score), lists, other],
                    ["doc_id", "n_tokens", "known", "base", "score", "rare", "grams"])

    scored = stored(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, known long, base double, score double, rare array<binary>, grams map<long,long>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.selectExpr("row", "explode(rare) AS word")
            .join(words.where(f"n < {least}"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.expr(f"log10(coalesce(n, 0) + {SMOOTHING})")).alias("rest")))
    other = scored.selectExpr("row", "explode(grams) AS (gram, times)")
    unseen = other.select("gram").distinct().selectExpr("gram", "0L AS n")
    spelled = other.join(gram_logs(grams.unionByName(unseen)), "gram").groupBy("row").agg(F.sum(F.expr("times * log")).alias("spelled"))
    size = f"log10({total} + {SMOOTHING} * ({distinct} + 1))"
    return scored.join(rare, "row", "left").join(spelled, "row", "left").selectExpr(
        "doc_id", "n_tokens", "known + coalesce(more, 0) AS n_known", f"CAST({total} AS BIGINT) AS train_tokens",
        f"base + coalesce(rest, 0) - n_tokens * {size} AS base_score", "score + coalesce(spelled, 0) AS score")
