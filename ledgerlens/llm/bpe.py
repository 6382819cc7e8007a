"""BPE encoding and decoding of whole texts.

Words are merged in batches: the symbols of many words lie in one flat array,
and each round finds the rank of every neighbouring pair by binary search in
the sorted pair keys, takes the lowest rank of each word and merges its
occurrences from left to right.  Rounds end when no word has a pair left.

Very long words, such as encoded images, would keep a round going for each of
their many merges; their pairs wait in a heap instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.word_tokens import TextEncoder, WordPieces

_NONE = np.iinfo(np.int64).max
LONG_PIECE = 1000


class MergeRounds:
    """Merge table of a vocabulary and the batched merge rounds."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.size = len(self.vocab)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([self.vocab[a] * self.size + self.vocab[b] for a, b in pairs], np.int64)
        merged = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = merged

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of each symbol with its right neighbour in the same word."""
        keys = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (word[:-1] == word[1:]), self.ranks[at], _NONE)

    def _merge_long(self, piece: str) -> bytes:
        """Ids of one long piece, lowest-ranked pairs first and from left to right."""
        symbols = [self.vocab[c] for c in (*piece[:-1], piece[-1] + self.suffix)]
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        table = self.table
        waiting = [(table[pair], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in table]
        heapify(waiting)
        while waiting:
            rank, at, pair = heappop(waiting)
            right = after[at]
            if right == len(symbols) or (symbols[at], symbols[right]) != pair:
                continue
            symbols[at], symbols[right] = int(self.merged[rank]), -1
            after[at] = following = after[right]
            if following < len(symbols):
                before[following] = at
            for x, y in ((before[at], at), (at, following)):
                if x >= 0 and y < len(symbols) and (symbols[x], symbols[y]) in table:
                    heappush(waiting, (table[symbols[x], symbols[y]], x, (symbols[x], symbols[y])))
        return np.array([s for s in symbols if s >= 0], np.int32).tobytes()

    @cached_property
    def table(self) -> dict[tuple[int, int], int]:
        """Rank of each pair."""
        return {(key // self.size, key % self.size): rank for key, rank in zip(self.keys.tolist(), self.ranks.tolist(), strict=True)}

    def __call__(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as 32-bit integers; pieces are written in byte stand-in characters."""
        long = {k: self._merge_long(p) for k, p in enumerate(pieces) if len(p) > LONG_PIECE}
        rest = iter(self._merge_rounds([p for p in pieces if len(p) <= LONG_PIECE]))
        return [long[k] if k in long else next(rest) for k in range(len(pieces))]

    def _merge_rounds(self, pieces: list[str]) -> list[bytes]:
        if not pieces:
            return []
        symbols = np.array([self.vocab[c] for p in pieces for c in (*p[:-1], p[-1] + self.suffix)], np.int64)
        word = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks = np.append(self._pair_ranks(symbols, word), _NONE)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(np.append(starts, len(word)))
            open_ = np.repeat(lowest < _NONE, lengths)
            if not open_.all():
                done.append((word[~open_], symbols[~open_]))
            hit = open_ & (ranks == np.repeat(lowest, lengths))
            at = np.flatnonzero(hit)
            if len(at):
                # of overlapping pairs, as in "aaa", every other one counts from the left
                run = np.flatnonzero(np.append(True, np.diff(at) != 1))
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
                symbols[at] = self.merged[ranks[at]]
                open_[at + 1] = False
            symbols, word = symbols[open_], word[open_]
        words, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(words, kind="stable")
        flat = ids[order].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(words, minlength=len(pieces)))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path, MergeRounds(WordPieces(path).spec), keep=350_000)


@lru_cache(maxsize=2)
def _tokens(path: str) -> list[str]:
    spec = WordPieces(path).spec
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [names.get(i, "") for i in range(max(names) + 1)]


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array column (replacing a column of that name).

    ``tokenizer`` is the path of a lower-casing word BPE vocabulary file on every
    executor.  A null or empty text has an empty array.  Strings of special
    tokens inside a text become those tokens, as in the tokenizer's own encoding.
    """
    rest = docs.drop(ids)
    schema = T.StructType([*rest.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                flat, counts = encode(part.column(text).cast(pa.binary()).to_pylist())
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, ids])

    return rest.mapInArrow(run, schema)


def decode_ids(rows: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each id array (replacing a column of that name).

    The vocabulary file names no decoder, so tokens are joined by one space and
    keep their end-of-word mark, special tokens included.  Null and empty
    arrays decode to the empty text; ids outside the vocabulary are left out.
    """
    rest = rows.drop(text)
    schema = T.StructType([*rest.schema.fields, T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(_tokens(tokenizer), object)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = []
                for row in part.column(ids):
                    known = np.asarray(row.values, np.int64) if row.is_valid and len(row.values) else np.zeros(0, int)
                    known = known[(known >= 0) & (known < len(names))]
                    texts.append(" ".join(names[known].tolist()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text])

    return rest.mapInArrow(run, schema)
