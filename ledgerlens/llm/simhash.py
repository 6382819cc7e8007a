"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint holds, per bit, what most of a text's three-word shingles have
there in their hash.  Fingerprints within ``radius`` bits are found through
deletion variants: cut into ``radius // 2 + 1`` segments, two of them differ by
at most one bit in some segment, so they agree on that segment with one bit
left out.  Every distinct fingerprint is listed under each of its segments with
each bit left out in turn, and only rows listed under the same key are compared:

1. with one fingerprint per key, which joins large groups of near copies by one
   link per member instead of one per pair;
2. with each other, where a key still holds several groups.

The groups are the connected components of the links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.operators.components import connected_components
from ledgerlens.session import stored

RADIUS = 3
SHINGLE_WORDS = 3
SEED = 42
RUN_BYTES = 1_000_000
BROADCAST_ROWS = 100_000
_SPACE = re.compile(rb"[ \t-\r]")


def _word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text in runs; each run repeats the last words that a shingle needs."""
    start, words = 0, []
    while start < len(text):
        space = _SPACE.search(text, start + RUN_BYTES)
        end = space.start() if space else len(text)
        words = words[1 - SHINGLE_WORDS:] + text[start:end].lower().split()
        yield words
        start = end


def fingerprint(text: bytes) -> int:
    """SimHash of a text; a bit is set if it is set in more than half of the shingle hashes, repeats counted."""
    total, ones, words = 0, np.zeros(64, np.int64), []
    for words in _word_runs(text):
        shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS))))
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    if not total:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every document; 0 for null texts and those without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _variant_masks(radius: int) -> list[int]:
    """Per bit: its segment without that bit, as a signed 64-bit mask."""
    segments = radius // 2 + 1
    segment = [bit * segments // 64 for bit in range(64)]
    masks = [sum(1 << other for other in range(64) if segment[other] == segment[bit] and other != bit) for bit in range(64)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def shared_variants(distinct: DataFrame, radius: int) -> DataFrame:
    """Rows (key, id, fingerprint, centre) of all keys that several fingerprints hold; centre is the one with the smallest id."""
    masks = ", ".join(f"{mask}L" for mask in _variant_masks(radius))
    listed = (distinct.selectExpr("id", "fingerprint", f"posexplode(array({masks})) AS (bit, mask)")
              .selectExpr("xxhash64(bit, fingerprint & mask) AS key", "id", "fingerprint"))
    return listed.selectExpr("*", "count(1) OVER (PARTITION BY key) AS n",
                             "min(struct(id, fingerprint)) OVER (PARTITION BY key) AS centre").where("n > 1").drop("n")


def _open_pairs(shared: DataFrame, groups: DataFrame, radius: int) -> DataFrame:
    """Links between fingerprints that share a key but no group yet."""
    placed = shared.join(groups, shared.id == groups.node, "left").selectExpr(
        "key", "id", "fingerprint", "coalesce(component, id) AS component")
    several = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("key")
    rows = stored(placed.join(several, "key"), "simhash-open")
    left, right = rows.alias("x"), rows.alias("y")
    near = f"x.key = y.key AND x.component < y.component AND bit_count(x.fingerprint ^ y.fingerprint) <= {radius}"
    return left.join(right, F.expr(near)).selectExpr("x.id AS a", "y.id AS b").distinct()


def simhash_components(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id its links lead to.

    A text of one or two words has its whole word sequence as its only shingle;
    null texts and texts without words have fingerprint zero and are linked like
    any other.  Repeated rows are copies of each other.  A row without doc_id
    links nothing; it takes the component of its fingerprint, or null if no
    other row has that.  Other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs), "simhash-prints")
    distinct = stored(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count("doc_id").alias("n")),
                      "simhash-distinct")
    shared = stored(shared_variants(distinct, radius), "simhash-variants")
    links = stored(shared.where(f"id <> centre.id AND bit_count(fingerprint ^ centre.fingerprint) <= {radius}")
                   .selectExpr("id AS a", "centre.id AS b").distinct(), "simhash-links")
    groups = connected_components(links, "a", "b")
    more = stored(_open_pairs(shared, groups, radius), "simhash-links")
    groups = connected_components(links.unionByName(more), "a", "b")
    labels = stored(distinct.join(groups, distinct.id == groups.node, "left")
                    .selectExpr("fingerprint", "n", "coalesce(component, id) AS component_id"), "simhash-labels")
    return _labelled(prints, labels).selectExpr("doc_id", "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint", "component_id")


def _labelled(prints: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with the component of their fingerprint.

    A fingerprint that holds more than one in ``BROADCAST_ROWS`` of all documents
    is looked up in a broadcast table, which can't have more rows than that;
    the others are joined by fingerprint.
    """
    share = (labels.agg(F.sum("n")).first()[0] or 0) // BROADCAST_ROWS
    often = labels.where(f"n > {share}").drop("n")
    marked = prints.join(F.broadcast(often), "fingerprint", "left")
    rest = marked.where("component_id IS NULL").drop("component_id")
    return marked.where("component_id IS NOT NULL").unionByName(rest.join(labels.where(f"n <= {share}").drop("n"), "fingerprint", "left"))
