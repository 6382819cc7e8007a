"""Token-id files: a tokenized corpus in document order, range-coded for storage.

The format is a Parquet folder with one row per document: its id, its range of
the ordering, the number of token ids, their coded blocks, and one checkpoint
per block (byte position, number of ids, CRC-32 of the ids), from which any
block can be decoded alone.  Part files follow the order of document ids.  The
shared frequency table lies beside them in the folder ``<path>/frequencies``.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rans import BLOCK, FrequencyTable, decode_blocks, encode_blocks
from ledgerlens.llm.text_bytes import byte_slices
from ledgerlens.llm.word_tokens import TextEncoder
from ledgerlens.session import stored

PART_TOKENS = 8_000_000
_ROWS = 1000

CODED = "part int, doc_id long, n_tokens long, payload binary, checkpoints array<struct<at: long, n_ids: int, crc32: long>>"


@lru_cache(maxsize=2)
def _library_encoder(path: str) -> TextEncoder:
    from tokenizers import Tokenizer

    tokenize = Tokenizer.from_file(path).model.tokenize
    return TextEncoder(path, lambda pieces: [array("i", [token.id for token in tokenize(p)]).tobytes() for p in pieces])


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Rows (doc_id, n_tokens, ids) of whole texts; ids are little-endian unsigned 16-bit, or 32-bit for large vocabularies.

    Each document ends with ``end_id``, so a null or empty text has that id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _library_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                ids, counts = encode(part.column("text").cast(pa.binary()).to_pylist())
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                rows = [x.tobytes() for x in np.split(ids, np.cumsum(counts + 1)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(counts + 1), pa.array(rows, pa.binary())],
                    ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def id_frequencies(tokens: DataFrame) -> DataFrame:
    """Rows (id, n): how often each token id occurs; at most one row per vocabulary entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for _, data, _ in byte_slices(batch.column("ids")):
                counts = np.bincount(np.frombuffer(data, "<u4"), minlength=len(total))
                counts[:len(total)] += total
                total = counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _table(rows: DataFrame) -> FrequencyTable:
    """The shared table; its size is bounded by the vocabulary, not by the corpus."""
    found = rows.orderBy("id").toArrow()
    ids, counts = (found.column(c).to_numpy() for c in ("id", "n"))
    return FrequencyTable(ids, counts, int(ids.max(initial=0)) + 1)


def _coded(table: FrequencyTable, bounds: list[float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("payload", pa.binary()),
                        ("checkpoints", pa.list_(pa.struct([("at", pa.int64()), ("n_ids", pa.int32()), ("crc32", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS).to_pylist()
                cut = [np.split(ids, range(BLOCK, len(ids), BLOCK)) for ids in (np.frombuffer(r["ids"], "<u4") for r in rows)]
                coded = iter(encode_blocks([b for doc in cut for b in doc], table))
                out = []
                for row, doc in zip(rows, cut, strict=True):
                    payload, marks = b"", []
                    for block in doc:
                        marks.append({"at": len(payload), "n_ids": len(block), "crc32": zlib.crc32(block.tobytes())})
                        payload += next(coded)
                    key = row["doc_id"]
                    part = 0 if key is None else int(np.searchsorted(bounds, key, "left"))
                    out.append({"part": part, "doc_id": key, "n_tokens": row["n_tokens"], "payload": payload, "checkpoints": marks})
                yield pa.RecordBatch.from_pylist(out, schema)

    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Tokenize ``docs`` (doc_id, text; other columns are ignored) and write them to the new folder ``path``.

    Documents lie in ascending order of doc_id, a null id first; repeated ids
    are all kept.  An empty table gives an empty folder that reads back as such.
    """
    tokens = stored(tokenized(docs, tokenizer, end_id), "token-ids")
    frequencies = id_frequencies(tokens)
    frequencies.coalesce(1).write.parquet(f"{path}/frequencies")
    table = _table(docs.sparkSession.read.parquet(f"{path}/frequencies"))
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    parts = 1 + total // PART_TOKENS
    bounds = sorted(set(tokens.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    coded = tokens.mapInArrow(_coded(table, bounds), CODED)
    (coded.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("doc_id")
     .write.option("compression", "uncompressed").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode the files: doc_id, start, n_tokens, ids_crc32 and, if asked for, the ids of each document.

    ``start`` counts the ids of all documents before it.  A block whose
    checksum does not match raises an error that names the document.
    """
    table = _table(spark.read.parquet(f"{path}/frequencies"))
    files = spark.read.schema(CODED).parquet(f"{path}/documents")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                blocks, marks, owner = [], [], []
                for k, row in enumerate(part.select(["payload", "checkpoints"]).to_pylist()):
                    ends = [m["at"] for m in row["checkpoints"][1:]] + [len(row["payload"])]
                    blocks += [row["payload"][m["at"]:end] for m, end in zip(row["checkpoints"], ends, strict=True)]
                    marks += row["checkpoints"]
                    owner += [k] * len(ends)
                decoded = decode_blocks(blocks, [m["n_ids"] for m in marks], table)
                sums, ids = [0] * part.num_rows, [[] for _ in range(part.num_rows)]
                for k, mark, block in zip(owner, marks, decoded, strict=True):
                    data = block.astype("<u4").tobytes()
                    if zlib.crc32(data) != mark["crc32"]:
                        raise ValueError(f"damaged token block of document {part.column('doc_id')[k]} at byte {mark['at']}")
                    sums[k] = zlib.crc32(data, sums[k])
                    if with_ids:
                        ids[k].append(block)
                columns = [part.column("part"), part.column("doc_id"), part.column("n_tokens"), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.array([np.concatenate(x).astype(np.int32) for x in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["part", "doc_id", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    decoded = files.mapInArrow(run, "part int, doc_id long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.selectExpr("part", "sum(size) OVER (ORDER BY part) - size AS before")
    within = "sum(n_tokens) OVER (PARTITION BY part ORDER BY doc_id ROWS UNBOUNDED PRECEDING) - n_tokens"
    return decoded.join(before, "part").selectExpr("doc_id", f"before + {within} AS start", *names[2:])
