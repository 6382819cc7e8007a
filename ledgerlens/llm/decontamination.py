"""Find passages of benchmark items inside documents.

A passage is as long as the item, or ends with its document.  It is compared by
the weighted Jaccard similarity of the five-word shingles (weights are their
counts), in lower case and without punctuation.

A passage of similarity s holds at least the share s of the item's shingles.
So of any ``(1 - s) * n + 1`` of an item's n shingles, at least one stands in
the passage unedited: that many are listed for each item, those that the fewest
items share, and looked up at every word of the documents.  Around each place
found, the similarity of all passages that hold it is computed from the words
themselves.  No passage is missed, wherever and however it was edited.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.text_bytes import LOWER, byte_slices, word_hashes

SHINGLE = 5
ITEMS_PER_PASS = 20_000

# letters, digits and bytes beyond ASCII count; all other characters separate words
_PLAIN = np.array([b if chr(b).isalnum() or b >= 128 else 32 for b in LOWER], np.uint8)
_U64 = np.uint64
_FACTOR = _U64(0x9FB21C651E98DF25)


def _run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, from the hashes of the words."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total *= _FACTOR
        total += hashes[k:k + n]
    return total


class ItemIndex:
    """Items, and the places to look for: for each shingle width, sorted hashes and the item of each."""

    def __init__(self, items: list[tuple[object, str]], similarity: float):
        self.items: list[tuple[object, list[bytes]]] = []
        self._counts: dict[int, Counter] = {}
        by_width: dict[int, list[tuple[int, np.ndarray]]] = {}
        for key, text in items:
            plain = _PLAIN[np.frombuffer((text or "").encode(), np.uint8)]
            words = plain.tobytes().split()
            if words:
                width = min(SHINGLE, len(words))
                hashes, _, _ = word_hashes(plain, np.array([0, len(plain)]))
                by_width.setdefault(width, []).append((len(self.items), _run_hashes(hashes, width)))
                self.items.append((key, words))
        self.listed = []
        for width, found in by_width.items():
            _, kind, times = np.unique(np.concatenate([h for _, h in found]), return_inverse=True, return_counts=True)
            shared, at, hashes, owners = times[kind], 0, [], []
            for item, own in found:
                rarest = np.argsort(shared[at:at + len(own)], kind="stable")
                at += len(own)
                # the small term keeps rounding from listing one too few
                listed = np.unique(own[rarest[:int((1 - similarity) * len(own) + 1e-6) + 1]])
                hashes.append(listed)
                owners.append(np.full(len(listed), item))
            hashes, owners = np.concatenate(hashes), np.concatenate(owners)
            order = np.argsort(hashes, kind="stable")
            self.listed.append((width, hashes[order], owners[order]))
        self._filters: list[tuple[np.uint64, np.ndarray]] = []

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_filters": [], "_counts": {}}

    def places(self, hashes: np.ndarray, upto: np.ndarray) -> dict[tuple[int, int], list[int]]:
        """Words at which a listed shingle begins, in ascending order, by document and item."""
        if not self._filters:
            for _, listed, _ in self.listed:
                bits = len(listed).bit_length() + 4
                table = np.zeros(1 << bits, bool)
                table[listed >> _U64(64 - bits)] = True
                self._filters.append((_U64(64 - bits), table))
        result = defaultdict(list)
        for (width, listed, owners), (shift, table) in zip(self.listed, self._filters, strict=True):
            runs = _run_hashes(hashes, width)
            at = np.flatnonzero(table[runs >> shift])
            low, high = np.searchsorted(listed, runs[at]), np.searchsorted(listed, runs[at], "right")
            doc = np.searchsorted(upto, at, "right") - 1
            real = (high > low) & (at + width <= upto[doc + 1])
            for d, word, a, b in zip(doc[real].tolist(), (at - upto[doc])[real].tolist(), low[real].tolist(), high[real].tolist(), strict=True):
                for item in owners[a:b].tolist():
                    result[d, item].append(word)
        return result

    def best_passage(self, words: list[bytes], item: int, places: list[int]) -> tuple[float, int]:
        """Similarity and first word of the passage most like the item, the first of equals, among those that hold one of the places."""
        text = self.items[item][1]
        width = min(SHINGLE, len(text))
        size, there = len(text) - width + 1, len(words) - width + 1
        if item not in self._counts:
            self._counts[item] = Counter(tuple(text[k:k + width]) for k in range(size))
        counts, best = self._counts[item], (0.0, 0)
        breaks = [k for k in range(1, len(places)) if places[k] - places[k - 1] > size]
        for a, b in zip([0, *breaks], [*breaks, len(places)], strict=True):
            low, high = max(0, places[a] - size + 1), places[b - 1]
            change, seen = [0] * (high - low + 2), defaultdict(list)
            for k in range(low, min(there, high + size)):
                shingle = tuple(words[k:k + width])
                if most := counts.get(shingle):
                    # shared with passages that begin here or before, but after the last one to hold enough of it already
                    before = seen[shingle]
                    first = max(low, k - size + 1, before[-most] + 1 if len(before) >= most else 0)
                    before.append(k)
                    if first <= high:
                        change[first - low] += 1
                        change[min(k, high) + 1 - low] -= 1
            for start, shared in enumerate(accumulate(change[:-1]), low):
                share = shared / (size + min(size, there - start) - shared)
                if share > best[0]:
                    best = share, start
        return best


def _search(index: ItemIndex, similarity: float, item_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = []
            for first, data, offsets in byte_slices(batch.column("text")):
                data = _PLAIN[data]
                hashes, _, upto = word_hashes(data, offsets)
                last, words = -1, []
                for (doc, item), places in sorted(index.places(hashes, upto).items()):
                    if doc != last:
                        last, words = doc, data[offsets[doc]:offsets[doc + 1]].tobytes().split()
                    share, start = index.best_passage(words, item, places)
                    if share >= similarity:
                        key, text = index.items[item]
                        rows.append((ids[first + doc], key, share, start, len(text)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), item_type, pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                       items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """One row per document and item found in it: the best passage, by first word and length in words.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Null and empty texts match nothing, equal items are each
    reported, repeated documents each give their rows.  Items travel to the
    tasks in passes of at most about ``items_per_pass``; larger benchmarks mean
    more passes over the documents.  An item shorter than five words is
    compared as one shingle.
    """
    items = benchmark.selectExpr("item_id", "lower(text) AS text").where("text IS NOT NULL")
    item_type = T.StructField("item_id", benchmark.schema["item_id"].dataType)
    schema = T.StructType([T.StructField("doc_id", T.LongType()), item_type, T.StructField("similarity", T.DoubleType()),
                           T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())])
    passes = 1 + items.count() // items_per_pass
    result = None
    for k in range(passes):
        part = items.where(F.expr(f"pmod(xxhash64(item_id, text), {passes}) = {k}")).toArrow()
        index = ItemIndex(list(zip(part.column("item_id").to_pylist(), part.column("text").to_pylist(), strict=True)), similarity)
        found = docs.selectExpr("doc_id", "lower(text) AS text").mapInArrow(_search(index, similarity, part.schema.field("item_id").type), schema)
        result = found if result is None else result.unionByName(found)
    return result
