"""Exact similarity join of documents on their sets of five-word shingles.

Two documents link when ``100 * intersection >= threshold * union``.  The work
runs in four steps, each a Spark job over all documents:

1. One pass over the texts gives each document its set size, a digest of the
   set, a bitmap signature (each shingle flips one bit; larger sets have more
   bits) and its smallest shingle hashes.  Equal sets are joined by digest and
   stand for one class.
2. Near copies mostly share their very smallest hashes.  Each class is checked
   against one class that shares such a hash, which joins large groups of near
   copies with one link per member instead of one per pair.
3. Two linked sets always share a hash of their prefixes, the first hashes of each
   set in any one order.  Here hashes that several groups hold come last, so a
   passage that runs through many texts brings few pairs together.  Classes that
   share a prefix hash but no group are first checked against one of them, again
   and again until no groups join.  Prefix hashes whose classes are still in
   different groups are cut into tiles of similar set size; tiles with equal
   members count once.  Within a tile, bit counts of the signatures bound the
   overlap from above, and only pairs of different groups that pass are kept.
4. Those pairs are decided by intersecting their sorted shingle arrays.

The groups are the connected components of all confirmed links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_bytes import byte_slices, mix, shingle_hashes, word_hashes
from ledgerlens.operators.components import connected_components
from ledgerlens.session import discard, stored

LEAST_BITS = 256
TILE_ROWS = 1000
SMALLEST = 4
RANGE_HASHES = 2_000_000
BROADCAST_IDS = 2_000_000

_SETS = "doc_id long, n_shingles long, digest long, digest2 long, low array<long>, bits binary"


def _document_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Per slice of documents: their ids and their sorted distinct shingle hashes."""
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for first, data, offsets in byte_slices(batch.column("text")):
            words, _, upto = word_hashes(data, offsets)
            sets = [np.unique(shingle_hashes(words[a:b])) for a, b in zip(upto[:-1], upto[1:], strict=True)]
            yield ids[first:first + len(sets)], sets


def shingle_summaries(docs: DataFrame, threshold: int) -> DataFrame:
    """Set size, digest, smallest hashes and signature of each document; a text without words has an empty set.

    Twice as many hashes are listed as a prefix has, so that common ones can be passed over.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _document_shingles(batches):
            columns: list[list] = [[], [], [], [], []]
            for s in sets:
                n = len(s)
                low = s[:2 * (n - -(-threshold * n // 100) + 1)]
                width = max(LEAST_BITS, 1 << n.bit_length())
                odd = np.bincount((s >> np.uint64(20)).astype(np.int64) % width, minlength=width).astype(np.uint8) & 1
                for column, value in zip(columns, (n, int(s.sum().astype(np.int64)) if n else 0,
                                                   int(mix(s).sum().astype(np.int64)) if n else 0,
                                                   low.view(np.int64), np.packbits(odd, bitorder='little').tobytes()), strict=True):
                    column.append(value)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                             ["doc_id", "n_shingles", "digest", "digest2", "low", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, _SETS)


def _only(rows: DataFrame, ids: DataFrame, limit: int = BROADCAST_IDS) -> DataFrame:
    """Rows whose doc_id is listed; the list is broadcast only when its counted size is within the limit."""
    return rows.join(F.broadcast(ids) if ids.count() <= limit else ids, "doc_id", "left_semi")


def confirmed_links(docs: DataFrame, pairs: DataFrame, threshold: int, limit: int = BROADCAST_IDS) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the threshold, by exact intersection."""
    ids = stored(pairs.selectExpr("explode(array(a, b)) AS doc_id").distinct(), "pair-ids")

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _document_shingles(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left_set"), batch.column("right_set"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= threshold * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = stored(_only(docs.select("doc_id", "text"), ids, limit).mapInArrow(as_sets, "doc_id long, shingles binary"), "pair-sets")
    left, right = (sets.selectExpr(f"doc_id AS {key}", f"shingles AS {name}") for key, name in (("a", "left_set"), ("b", "right_set")))
    links = stored(pairs.join(left, "a").join(right, "b").select("a", "b", "left_set", "right_set").mapInArrow(compare, "a long, b long"), "links")
    discard(sets)
    return links


def _same_width(signatures: list[np.ndarray]) -> np.ndarray:
    """Signatures cut to the narrowest one: its bits are those of its halves, combined."""
    width = min(map(len, signatures))
    return np.stack([np.bitwise_xor.reduce(s.reshape(-1, width)) if len(s) > width else s for s in signatures])


def _similar_in_tile(tile: dict[str, np.ndarray], threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row and column members of one tile whose signatures allow enough overlap."""
    rows, columns = np.flatnonzero(tile["role"] != "column"), np.flatnonzero(tile["role"] != "row")
    if not len(rows) or tile["component"].min() == tile["component"].max():
        return
    bits = _same_width(tile["bits"])
    for at in range(0, len(rows), 64):
        r = rows[at:at + 64]
        apart = np.bitwise_count(bits[r][:, None] ^ bits[columns][None]).sum(-1, dtype=np.int64)
        size = tile["n_shingles"][r][:, None] + tile["n_shingles"][columns][None]
        ok = (size - apart) * (100 + threshold) >= 2 * threshold * size
        ok &= tile["component"][r][:, None] != tile["component"][columns][None]
        x, y = np.nonzero(ok)
        yield tile["doc_id"][r[x]], tile["doc_id"][columns[y]]


def _plausible(pairs: DataFrame, classes: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) whose signatures allow enough overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            both = ([np.frombuffer(v, np.uint64) for v in batch.column(c).to_pylist()] for c in ("x", "y"))
            apart = np.array([int(np.bitwise_count(np.bitwise_xor(*_same_width(xy))).sum()) for xy in zip(*both, strict=True)], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array((size - apart) * (100 + threshold) >= 2 * threshold * size))

    own = classes.select("doc_id", "n_shingles", "bits")
    return (pairs.join(own.toDF("a", "n", "x"), "a").join(own.toDF("b", "m", "y"), "b")
            .selectExpr("a", "b", "n + m AS size", "x", "y").mapInArrow(run, "a long, b long"))


def _tile_pairs(threshold: int):
    keys = ["key", "band", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def pairs(table: pa.Table) -> pa.RecordBatch:
            tile = {n: table.column(n).to_numpy() for n in ("doc_id", "n_shingles", "component", *keys)}
            tile["role"] = np.array(table.column("role").to_pylist())
            tile["bits"] = [np.frombuffer(b, np.uint64) for b in table.column("bits").to_pylist()]
            change = np.any([np.diff(tile[k]) != 0 for k in keys], axis=0)
            cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(table)]
            found = [p for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b - a > 1
                     for p in _similar_in_tile({n: v[a:b] for n, v in tile.items()}, threshold)]
            a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
            both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            same = np.all([table.column(k).to_numpy() == table.column(k)[-1].as_py() for k in keys], axis=0)
            cut = len(table) - int(same[::-1].argmin() if not same.all() else len(table))
            if cut:
                yield pairs(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None:
            yield pairs(rest)

    return run


def _least_shared(threshold: int) -> str:
    """SQL for the fewest listed hashes that a class shares with a class it links to.

    Of two linked classes, take the one whose list ends at the smaller hash: at
    most a prefix less one of its hashes is missing from the other, and the rest
    of its list is in both lists.  The other class may be smaller by the threshold.
    """
    smaller = f"ceil({threshold} * n_shingles / 100)"
    overlap = f"ceil({threshold} * {smaller} / 100)"
    return f"least({smaller} - {overlap} + 2, {overlap})"


def _codes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Shorter codes of shingle hashes; their first ``bits`` bits name the range that compares them.

    Two hashes may share a code.  That only makes a hash count as common, for all documents alike.
    """
    return mix(hashes) >> np.uint64(32 - bits)


def _shared_hashes(nodes: DataFrame, bits: int) -> DataFrame:
    """Rows (doc_id, code, first) for listed hashes that several groups hold; ``first`` marks one row per code.

    Tasks send their postings as a few dense arrays per range, not as rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = batch.column("low")
            code = _codes(low.flatten().to_numpy().view(np.uint64), bits)
            part = (code >> np.uint64(32)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            row = np.repeat(np.arange(len(low)), low.value_lengths())[order]
            doc, component = (batch.column(c).to_numpy()[row] for c in ("doc_id", "component"))
            key, cuts = code[order].astype(np.uint32), np.searchsorted(part[order], np.arange((1 << bits) + 1))
            cells = [(k, key[a:b].tobytes(), np.diff(doc[a:b], prepend=0).tobytes(), (doc - component)[a:b].tobytes())
                     for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*cells), (pa.int32(), *[pa.binary()] * 3), strict=True)] if cells
                                             else [pa.array([], t) for t in (pa.int32(), *[pa.binary()] * 3)], ["part", "keys", "steps", "lags"])

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32)
        doc = np.concatenate([np.cumsum(np.frombuffer(v, np.int64)) for v in table.column("steps").to_pylist()])
        component = doc - np.frombuffer(b"".join(table.column("lags").to_pylist()), np.int64)
        order = np.argsort(keys, kind="stable")
        keys, doc, component = keys[order], doc[order], component[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        several = np.minimum.reduceat(component, starts) < np.maximum.reduceat(component, starts)
        shared, first = np.repeat(several, np.diff(np.append(starts, len(keys)))), np.zeros(len(keys), bool)
        first[starts] = True
        code = (np.int64(key[0].as_py()) << 32) + keys[shared].astype(np.int64)
        return pa.table({"doc_id": doc[shared], "code": code, "first": first[shared]})

    return (nodes.select("doc_id", "component", "low").mapInArrow(pack, "part int, keys binary, steps binary, lags binary")
            .groupBy("part").applyInArrow(compare, "doc_id long, code long, first boolean"))


def _rare_first(sets: DataFrame, held: DataFrame, threshold: int, bits: int, limit: int = BROADCAST_IDS) -> DataFrame:
    """Rows of ``sets`` that can link to another group, with their prefix: hashes that several groups hold come last.

    ``held`` lists the codes of such hashes as (doc_id, code).  ``whole`` is false
    where ``low`` lists too few hashes to fill the prefix.
    """

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, whole = [], []
            for n, low, common in zip(batch.column("n_shingles").to_pylist(), batch.column("low"), batch.column("common"), strict=True):
                low = low.values.to_numpy()
                size = n - -(-threshold * n // 100) + 1
                often = np.isin(_codes(low.view(np.uint64), bits), common.values.to_numpy().view(np.uint64))
                found.append(np.concatenate([low[~often], low[often]])[:size])
                whole.append(bool((~often).sum() >= size or len(low) == n))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_shingles"), pa.array(whole, pa.bool_()), pa.array(found, pa.list_(pa.int64()))],
                                             ["doc_id", "n_shingles", "whole", "prefix"])

    held = stored(held.groupBy("doc_id").agg(F.collect_list("code").alias("common")).join(sets.select("doc_id", "n_shingles"), "doc_id")
                  .where(f"size(common) >= {_least_shared(threshold)}").select("doc_id", "common"), "held-hashes")
    return (_only(sets.select("doc_id", "n_shingles", "low"), held.select("doc_id"), limit).join(held, "doc_id")
            .mapInArrow(prefix, "doc_id long, n_shingles long, whole boolean, prefix array<long>"))


def _prefixes(docs: DataFrame, nodes: DataFrame, threshold: int, limit: int = BROADCAST_IDS) -> DataFrame:
    """Prefix (doc_id, n_shingles, prefix) of each class that can link to another group."""
    listed = nodes.agg(F.sum(F.size("low"))).first()[0] or 0
    bits = min(30, (listed // RANGE_HASHES).bit_length())

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _document_shingles(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(column, pa.list_(pa.int64())) for column in (
                [s.view(np.int64) for s in sets], [_codes(s, bits).view(np.int64) for s in sets]))], ["doc_id", "low", "codes"])

    shared = stored(_shared_hashes(nodes, bits), "shared-hashes")
    known = stored(_rare_first(nodes, shared, threshold, bits, limit), "prefixes")
    short = known.where("NOT whole").select("doc_id", "n_shingles")
    texts = stored(_only(docs.select("doc_id", "text"), short.select("doc_id"), limit)
                   .mapInArrow(whole_sets, "doc_id long, low array<long>, codes array<long>"), "whole-sets")
    common = shared.where("first").select("code")
    common = F.broadcast(common) if common.count() <= limit else common
    held = texts.selectExpr("doc_id", "explode(codes) AS code").join(common, "code")
    rest = _rare_first(short.join(texts, "doc_id"), held, threshold, bits, limit)
    return stored(known.where("whole").unionByName(rest).drop("whole"), "prefixes")


def _postings(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows (key, doc_id, n_shingles, component) of all prefix hashes that are held by several groups as they are now."""
    groups = F.broadcast(groups) if groups.count() <= BROADCAST_IDS else groups
    rows = (prefixes.join(groups, prefixes.doc_id == groups.node, "left")
            .selectExpr("explode(prefix) AS key", "doc_id", "n_shingles", "coalesce(component, doc_id) AS component"))
    several = "min(component) OVER (PARTITION BY key) < max(component) OVER (PARTITION BY key)"
    return stored(rows.withColumn("several", F.expr(several)).where("several").drop("several"), "open-postings")


def _centre_pairs(postings: DataFrame) -> DataFrame:
    """Each class with one class of another group per shared hash: the same for all, so pairs grow with the rows."""
    return (postings.selectExpr("doc_id", "component", "min(struct(component, doc_id)) OVER (PARTITION BY key) AS centre")
            .where("component <> centre.component").selectExpr("centre.doc_id AS a", "doc_id AS b").distinct())


def _open_pairs(postings: DataFrame, classes: DataFrame, threshold: int, tile_rows: int) -> DataFrame:
    """Candidate pairs of classes that share a prefix hash but not yet a group."""
    open_keys = postings.groupBy("key").agg(F.count("key").alias("n")).selectExpr("key", f"CAST(ceil(n / {tile_rows}) AS INT) AS m")
    width = -math.log(threshold / 100) if threshold < 100 else 1e-9
    seat = "CAST(pmod(xxhash64(doc_id), m) AS INT)"
    rows = (postings.join(open_keys, "key")
            .selectExpr("*", f"CAST(floor(ln(n_shingles) / {width}) AS INT) AS own", f"{seat} AS seat")
            .selectExpr("key", "doc_id", "n_shingles", "component", """inline(CASE WHEN m = 1 THEN array(
                named_struct('band', own, 'i', 0, 'j', 0, 'role', 'both'), named_struct('band', own - 1, 'i', 0, 'j', 0, 'role', 'column'))
              ELSE concat(
                transform(sequence(0, m - 1), k -> named_struct('band', own, 'i', seat, 'j', k, 'role', 'row')),
                transform(sequence(0, m - 1), k -> named_struct('band', own, 'i', k, 'j', seat, 'role', 'column')),
                transform(sequence(0, m - 1), k -> named_struct('band', own - 1, 'i', k, 'j', seat, 'role', 'column'))) END)"""))
    tile = ["key", "band", "i", "j"]
    rows = stored(rows, "tile-rows")
    useful = (rows.groupBy(*tile).agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.max(F.expr("role <> 'column'")).alias("used"),
                                      F.expr("bit_xor(xxhash64(doc_id, role))").alias("members"), F.count("key").alias("n"))
              .where("lo < hi AND used").groupBy("members", "n", "lo", "hi").agg(F.expr(f"min(struct({', '.join(tile)})) AS tile"))
              .select("tile.*"))
    return (rows.join(useful, tile, "left_semi").join(classes.select("doc_id", "bits"), "doc_id")
            .repartition(*tile).sortWithinPartitions(*tile)
            .mapInArrow(_tile_pairs(threshold), "a long, b long").distinct())


def jaccard_components(docs: DataFrame, threshold: int = 80, tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id its links lead to.

    A document with one to four words has its whole word sequence as its only
    shingle; one without words (null and empty texts) is linked with nothing.
    Repeated rows are copies of each other.  A row without doc_id keeps a null
    component.  Other columns of ``docs`` are ignored.
    """
    sets = stored(shingle_summaries(docs, threshold), "shingle-sets")
    same = ["n_shingles", "digest", "digest2"]
    first = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    members = stored(sets.select("doc_id", *same).join(first, same, "left")
                     .selectExpr("doc_id", "n_shingles", "coalesce(class_id, doc_id) AS class_id"), "shingle-classes")
    classes = stored(_only(sets, members.where("doc_id = class_id AND n_shingles > 0").select("doc_id").distinct()), "class-sets")
    discard(sets)

    smallest = classes.selectExpr("doc_id", f"explode(slice(low, 1, {SMALLEST})) AS key")
    centres = smallest.groupBy("key").agg(F.min("doc_id").alias("centre"))
    near = smallest.join(centres, "key").groupBy("doc_id").agg(F.min("centre").alias("a")).where("a < doc_id")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return confirmed_links(docs, stored(_plausible(pairs, classes, threshold), "near-pairs"), threshold)

    links = confirmed(near.selectExpr("a", "doc_id AS b"))
    groups = connected_components(links, "a", "b")
    nodes = classes.join(F.broadcast(groups) if groups.count() <= BROADCAST_IDS else groups, classes.doc_id == groups.node, "left")
    prefixes = _prefixes(docs, nodes.selectExpr("doc_id", "n_shingles", "coalesce(component, doc_id) AS component", "low"), threshold)

    while True:
        postings = _postings(prefixes, groups)
        more = confirmed(_centre_pairs(postings))
        if more.isEmpty():
            break
        links = links.unionByName(more)
        groups = connected_components(links, "a", "b")
    more = stored(_open_pairs(postings, classes, threshold, tile_rows), "open-pairs")
    groups = connected_components(links.unionByName(confirmed_links(docs, more, threshold)), "a", "b")
    return (members.join(groups, members.class_id == groups.node, "left")
            .selectExpr("doc_id", "n_shingles", "coalesce(component, class_id) AS component_id"))
