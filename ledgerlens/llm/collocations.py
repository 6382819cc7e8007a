"""Collocations: phrases of two or three words that occur together more often than their parts suggest.

Phrase counts are kept in weighted acyclic automata: a path of one to three
words from the start leads to the count of that phrase, and states with the
same single continuation are stored once.

1. Each task builds automata from the sorted phrases of its texts, a few
   megabytes at a time, one per language and range of prefix hashes (the first
   two words decide, so a frequent first word is spread over many ranges).
2. Automata of the same range are united and their weights added up.  The count
   of a word pair is the sum over its range of continuations.  Phrases that are
   frequent enough stay, again as an automaton per range.
3. The parts of every candidate are looked up by sending them to the automaton
   of their range and following all of them through it at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_bytes import as_list, mix, split_words, word_hashes
from ledgerlens.session import stored

CHUNK_BYTES = 8_000_000
RANGE_BYTES = 12_000_000
SALTS = 32
PIECE_ENDS = b".,;:!?\n\v\f\r"

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(PIECE_ENDS))
_AUTOMATON = "words binary, first binary, second binary, target binary, arcs binary, label binary, weight binary"


def _numbered(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in order, and each word's place among them counted from 1."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.zeros(len(order), np.int64)
    place[order] = np.arange(1, len(order) + 1)
    return coded.dictionary.take(pa.array(order)), place[coded.indices.to_numpy()]


def _joined(words: pa.Array) -> bytes:
    return b"\n" + b"\n".join(as_list(words)) + b"\n"


@dataclass
class Phrases:
    """Sorted phrases as word numbers (0: none) with their weights; ``words`` holds word number 1 first."""

    words: pa.Array
    first: np.ndarray
    second: np.ndarray
    third: np.ndarray
    weight: np.ndarray

    def summed(self) -> Phrases:
        """The same phrases in order, equal ones united and their weights added."""
        base = len(self.words) + 1
        pairs, at = np.unique(self.first * base + self.second, return_inverse=True)
        keys, at = np.unique(at * base + self.third, return_inverse=True)
        weight = np.zeros(len(keys), np.int64)
        np.add.at(weight, at, self.weight)
        pair = pairs[keys // base]
        return Phrases(self.words, pair // base, pair % base, keys % base, weight)

    def chosen(self, rows: np.ndarray | slice) -> Phrases:
        return Phrases(self.words, self.first[rows], self.second[rows], self.third[rows], self.weight[rows])

    def pair_starts(self) -> np.ndarray:
        """Where the phrases of each two-word prefix start."""
        new = (self.first[1:] != self.first[:-1]) | (self.second[1:] != self.second[:-1])
        return np.concatenate([[0], np.flatnonzero(new) + 1]) if len(self.first) else np.zeros(0, np.int64)

    def ranges(self, count: int) -> np.ndarray:
        """The range, of ``count``, that each phrase's first two words belong to."""
        text = np.frombuffer(_joined(self.words), np.uint8)
        hashes = np.concatenate([np.zeros(1, np.uint64), word_hashes(text, np.array([0, len(text)]))[0]])
        code = mix(hashes[self.first] * np.uint64(3) + hashes[self.second])
        return ((code >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)

    def automaton(self) -> dict[str, bytes]:
        """Arcs for the first two words, then one state per distinct continuation: its arcs hold third words and weights."""
        used, numbers = np.unique(np.concatenate([self.first, self.second, self.third, [0]]), return_inverse=True)
        first, second, third = np.split(numbers[:-1], 3)
        starts = self.pair_starts()
        size = np.diff(np.append(starts, len(first)))
        alone = starts[size == 1]
        # A state with one arc is known by that arc, so equal ones are shared.
        above = int(self.weight.max(initial=0)) + 1
        states, target = np.unique(third[alone] * above + self.weight[alone], return_inverse=True)
        targets = np.zeros(len(starts), np.int64)
        targets[size == 1] = target
        targets[size > 1] = len(states) + np.arange((size > 1).sum())
        long = np.repeat(size > 1, size)
        arcs = np.concatenate([np.ones(len(states), np.int64), size[size > 1]])
        small = lambda values: values.astype(np.int32).tobytes()
        return {"words": _joined(self.words.take(pa.array(used[1:] - 1))), "first": small(first[starts]), "second": small(second[starts]),
                "target": small(targets), "arcs": small(arcs), "label": small(np.concatenate([states // above, third[long]])),
                "weight": np.concatenate([states % above, self.weight[long]]).tobytes()}


def _expanded(row: dict[str, bytes]) -> Phrases:
    """All phrases of an automaton."""
    first, second, target, arcs, label = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("first", "second", "target", "arcs", "label"))
    size = arcs[target]
    start = (np.cumsum(arcs) - arcs)[target]
    arc = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
    return Phrases(split_words(np.frombuffer(row["words"], np.uint8))[0], np.repeat(first, size), np.repeat(second, size), label[arc],
                   np.frombuffer(row["weight"], np.int64)[arc])


def _united(rows: list[dict[str, bytes]]) -> Phrases:
    """Union of automata; weights of equal phrases are added."""
    parts = [_expanded(row) for row in rows]
    words, number = _numbered(pa.concat_arrays([p.words for p in parts]))
    shift = np.cumsum([0, *(len(p.words) for p in parts)])
    number = np.concatenate([[0], number])
    columns = [np.concatenate([number[np.where(column > 0, column + s, 0)] for column, s in zip(three, shift, strict=False)])
               for three in zip(*((p.first, p.second, p.third) for p in parts), strict=True)]
    return Phrases(words, *columns, np.concatenate([p.weight for p in parts])).summed()


def _text_phrases(text: bytes) -> Phrases:
    """Each word with its count, and each run of two or three words within a piece with the count of its start."""
    data = np.frombuffer(text, np.uint8)
    found, starts = split_words(data)
    words, number = _numbered(found)
    piece = np.cumsum(data == 10)[starts]
    after = [np.where(np.append(piece[k:], np.zeros(k, piece.dtype))[:len(piece)] == piece, np.append(number[k:], np.zeros(k, np.int64))[:len(piece)], 0)
             for k in (1, 2)]
    inside = after[0] > 0
    one, none = np.arange(1, len(words) + 1), np.zeros(len(words), np.int64)
    return Phrases(words, np.concatenate([one, number[inside]]), np.concatenate([none, after[0][inside]]), np.concatenate([none, after[1][inside]]),
                   np.concatenate([np.bincount(number, minlength=len(words) + 1)[1:], np.ones(inside.sum(), np.int64)])).summed()


def _cut(text: bytes, size: int) -> Iterator[bytes]:
    """Parts of about ``size`` bytes, cut at line feeds; both sides keep theirs."""
    start = 0
    while len(text) - start > size:
        end = text.rfind(b"\n", start + 1, start + size)
        end = end if end > 0 else text.find(b"\n", start + size)
        if end in (-1, len(text) - 1):
            break
        yield text[start:end + 1]
        start = end
    yield text[start:]


def _batch(rows: list[dict], columns: list[str]) -> pa.RecordBatch:
    types = {"lang": pa.string(), "part": pa.int32(), "total": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], types.get(c, pa.binary())) for c in columns], columns)


def count_automata(docs: DataFrame, ranges: int) -> DataFrame:
    """Rows (lang, part, automaton) with the phrase counts of a few megabytes of text each."""
    names = ["lang", "part", *(c.split()[0] for c in _AUTOMATON.split(", "))]

    def built(held: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            for text in _cut(b"\n" + b"\n".join(texts) + b"\n", CHUNK_BYTES):
                phrases = _text_phrases(text)
                part = phrases.ranges(ranges)
                order = np.argsort(part, kind="stable")
                phrases, part = phrases.chosen(order), part[order]
                cuts = np.flatnonzero(np.diff(part, prepend=-1, append=ranges))
                rows = [{"lang": lang, "part": part[a], **phrases.chosen(slice(a, b)).automaton()} for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                if rows:
                    yield _batch(rows, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                held[lang].append(text.as_buffer().to_pybytes().translate(_LOWER))
                size += len(held[lang][-1])
                if size >= CHUNK_BYTES:
                    yield from built(held)
                    held, size = defaultdict(list), 0
        yield from built(held)

    return docs.mapInArrow(run, f"lang string, part int, {_AUTOMATON}")


def frequent_phrases(automata: DataFrame, least: int) -> DataFrame:
    """Rows (lang, part, total, automaton): one per range, with all phrases found ``least`` times or more.

    ``total`` counts the word occurrences that the range's single words stand for.
    """
    names = ["lang", "part", "total", *(c.split()[0] for c in _AUTOMATON.split(", "))]

    def unite(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        all_phrases = _united(table.to_pylist())
        starts = all_phrases.pair_starts()
        pairs = all_phrases.chosen(starts)
        pairs.third = np.zeros(len(starts), np.int64)
        pairs.weight = np.add.reduceat(all_phrases.weight, starts)
        total = int(pairs.weight[pairs.second == 0].sum())
        pairs = pairs.chosen(pairs.weight >= least)
        threes = all_phrases.chosen((all_phrases.third > 0) & (all_phrases.weight >= least))
        often = Phrases(pairs.words, *(np.concatenate([getattr(pairs, c), getattr(threes, c)]) for c in ("first", "second", "third", "weight"))).summed()
        row = {"lang": key[0].as_py(), "part": key[1].as_py(), "total": total, **often.automaton()}
        return pa.Table.from_batches([_batch([row], names)])

    return automata.groupBy("lang", "part").applyInArrow(unite, f"lang string, part int, total long, {_AUTOMATON}")


def _cuts(frequent: DataFrame, ranges: int) -> DataFrame:
    """One row per candidate phrase, cut and side: the part to look up and the range that holds it."""
    schema = "lang string, phrase string, size int, a long, k int, side int, piece string, part int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            p = _expanded(row)
            p = p.chosen(p.second > 0)
            words = np.array([b"", *as_list(p.words)], object)
            texts = [b" ".join(filter(None, w)).decode() for w in zip(words[p.first], words[p.second], words[p.third], strict=True)]
            two, three, none = p.third == 0, p.third > 0, np.zeros(len(p.first), np.int64)
            for k, side, rows, piece in ((1, 0, two | three, (p.first, none, none)), (1, 1, two | three, (p.second, p.third, none)),
                                         (2, 0, three, (p.first, p.second, none)), (2, 1, three, (p.third, none, none))):
                at = np.flatnonzero(rows)
                part = Phrases(p.words, *(c[at] for c in piece), p.weight[at])
                pieces = [b" ".join(filter(None, w)).decode() for w in zip(words[part.first], words[part.second], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([row["lang"]] * len(at), pa.string()), "phrase": pa.array([texts[i] for i in at], pa.string()),
                    "size": pa.array(2 + three[at], pa.int32()), "a": pa.array(p.weight[at]), "k": pa.array([k] * len(at), pa.int32()),
                    "side": pa.array([side] * len(at), pa.int32()), "piece": pa.array(pieces, pa.string()),
                    "part": pa.array(part.ranges(ranges), pa.int32())})

    return frequent.mapInArrow(run, schema)


def _looked_up(wanted: DataFrame, frequent: DataFrame) -> DataFrame:
    """Counts of the wanted pieces (lang, part, piece, salt), found by following them through the automaton of their range."""

    def follow(asked: pa.Table, automata: pa.Table) -> pa.Table:
        if not len(asked) or not len(automata):
            return asked.select(["lang", "piece", "salt"]).slice(0, 0).append_column("f", pa.array([], pa.int64()))
        known = _expanded(automata.to_pylist()[0])
        known = known.chosen(known.third == 0)
        number = {word: k for k, word in enumerate(as_list(known.words), 1)}
        base = len(number) + 1
        steps = [(text.encode().split(b" ") + [None])[:2] for text in asked.column("piece").to_pylist()]
        path = np.array([number.get(x, 0) * base + number.get(y, 0) for x, y in steps], np.int64)
        found = np.searchsorted(known.first * base + known.second, path)
        return asked.select(["lang", "piece", "salt"]).append_column("f", pa.array(known.weight[found]))

    key = ["lang", "part"]
    return wanted.groupBy(*key).cogroup(frequent.groupBy(*key)).applyInArrow(follow, "lang string, piece string, salt int, f long")


def collocations(docs: DataFrame, least: int = 10, cover: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n and score.

    A-Z are lower-cased.  Phrases are two or three words in a row within a piece
    of text between punctuation marks or line ends, found ``least`` times or
    more (``a``).  Cut in two, a phrase scores floor(1,000,000 a a / (l r)), with
    ``l`` and ``r`` the counts of its parts; the lowest cut counts.  A phrase is
    left out if a longer candidate around it has ``cover`` percent of its count.
    Ties go to the higher count, then to the first in byte order.

    ``n`` counts the language's words.  Documents without a language count as
    ``und``.  Null and empty texts hold no phrases, repeated rows count each time,
    and other columns are ignored.
    """
    texts = docs.where("text IS NOT NULL").selectExpr("coalesce(CAST(lang AS STRING), 'und') AS lang", "text")
    size = texts.agg(F.expr("sum(CAST(octet_length(text) AS BIGINT))")).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    frequent = stored(frequent_phrases(count_automata(texts, ranges), least), "frequent-phrases")
    cuts = stored(_cuts(frequent, ranges).withColumn("salt", F.expr(f"CAST(pmod(xxhash64(phrase), {SALTS}) AS INT)")), "phrase-cuts")

    # Parts of many phrases are asked for once per salt, which splits the join below.
    counts = _looked_up(cuts.select("lang", "part", "piece", "salt").distinct(), frequent)
    scored = (cuts.join(counts, ["lang", "piece", "salt"]).groupBy("lang", "phrase", "size", "a", "k")
              .agg(F.expr("max(CASE WHEN side = 0 THEN f END) AS l"), F.expr("max(CASE WHEN side = 1 THEN f END) AS r"))
              .selectExpr("*", "(1000000 * CAST(a AS DECIMAL(16,0)) * CAST(a AS DECIMAL(16,0))) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0))) AS score")
              .groupBy("lang", "phrase", "size", "a").agg(F.expr("min(struct(score, k, l, r)) AS best")))
    around = (cuts.where("size = 3 AND k + side = 2").groupBy("lang", "piece").agg(F.max("a").alias("longer")))
    kept = (scored.join(around.withColumnRenamed("piece", "phrase"), ["lang", "phrase"], "left")
            .where(f"size = 3 OR longer IS NULL OR 100 * longer < {cover} * a")
            .selectExpr("lang", "phrase", "a", "best.l AS l", "best.r AS r", "best.score AS score"))
    order = "ORDER BY score DESC, a DESC, phrase"
    # The first rank, within a share of each language, leaves few rows for the second.
    first = (kept.selectExpr("*", f"row_number() OVER (PARTITION BY lang, pmod(xxhash64(phrase), {SALTS}) {order}) AS rank")
             .where(f"rank <= {top}").drop("rank").selectExpr("*", f"CAST(row_number() OVER (PARTITION BY lang {order}) AS BIGINT) AS rank").where(f"rank <= {top}"))
    totals = frequent.groupBy("lang").agg(F.sum("total").alias("n"))
    return first.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
