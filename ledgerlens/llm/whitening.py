"""Whitening of embeddings: decorrelated components of unit variance.

Entries become whole numbers, so every sum over the table is exact.  The
covariance comes from variances alone: as the variance of ``x + y`` is
``var(x) + var(y) + 2 cov(x, y)``, one pass that adds up squared centred values
of every dimension and of every sum of two dimensions gives the whole matrix.
Tasks send only those sums, whose number depends on the vector length and not
on the table.  Each distinct vector counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored

SCALE, SHIFT = 64, 1_000_000
LARGEST = 2**30
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``count`` vectors with ``sums`` per dimension, and unit ``axes`` (columns) by falling ``variances``."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, whole: np.ndarray) -> np.ndarray:
        """Whitened components of rows of whole numbers."""
        middle = self.sums // self.count
        rest = (self.sums - middle * self.count).astype(float) / self.count
        return ((whole - middle.astype(np.int64)).astype(float) - rest) @ (self.axes / np.sqrt(self.variances))


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with their vector as ``whole``: floor(64 * entry) + 1,000,000 as little-endian 64-bit numbers.

    Rows whose vector is null or empty or holds a null, infinite or NaN entry are
    dropped, as are those of another length than most.  Scaled entries beyond
    2**30 in size count as 2**30, which keeps all sums within 38 digits.
    """
    usable = rows.where(f"size(`{vector}`) > 0 AND forall(`{vector}`, v -> v IS NOT NULL AND abs(v) < double('Infinity'))")
    lengths = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.where(F.size(vector) == (lengths["size"] if lengths else 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("values")
            values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
            whole = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype("<i8") + SHIFT
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([w.tobytes() for w in whole], pa.binary())], ["row", "whole"])

    others = [c for c in rows.columns if c != vector]
    packed = usable.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{vector}`").cast("array<double>").alias("values"))
    row_type = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(run, f"row {row_type}, whole binary")


def _stack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all vectors of each column that ``measure`` gives for blocks of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                total = total + measure(_stack(batch.column("whole").slice(at, ROWS)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"place": range(len(total)), "part": [str(v) for v in total]})

    parts = vectors.select("whole").mapInArrow(run, "place long, part string")
    sums = parts.groupBy("place").agg(F.expr("sum(CAST(part AS DECIMAL(38,0))) AS total")).collect()
    return [int(r.total) for r in sorted(sums)]


def _column_sums(block: np.ndarray) -> np.ndarray:
    """Sums of each column as Python numbers, without overflow."""
    peak = max(abs(int(block.min())), abs(int(block.max())))
    return (block if peak * len(block) < 2**63 else block.astype(object)).sum(0).astype(object)


def _squares(block: np.ndarray) -> np.ndarray:
    """Sums of each column's squares as Python numbers, without overflow."""
    peak = max(abs(int(block.min())), abs(int(block.max())))
    block = block if peak * peak * len(block) < 2**63 else block.astype(object)
    return np.array([int(v) for v in (block * block).sum(0)], object)


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on a table of distinct ``whole`` vectors; None if there are none.

    Components without variance are left out, so fewer than asked for may come back.
    """
    count = vectors.count()
    if not count:
        return None
    sums = np.array(_totals(vectors, _column_sums), object)
    middle = (sums // count).astype(np.int64)
    left, right = np.triu_indices(len(sums), 1)

    def centred_squares(block: np.ndarray) -> np.ndarray:
        centred = block - middle
        pairs = [_squares(centred[:, [k]] + centred[:, k + 1:]) for k in range(centred.shape[1] - 1)]
        return np.concatenate([_squares(centred), *pairs])

    squares = _totals(vectors, centred_squares)
    offset = [int(v) for v in sums - middle * count]
    # count**2 times each variance: whole numbers, exact also for means that aren't whole
    single = [count * s - d * d for s, d in zip(squares, offset, strict=False)]
    both = [count * s - (offset[a] + offset[b]) ** 2 for s, a, b in zip(squares[len(sums):], left, right, strict=True)]
    covariance = np.zeros((len(sums), len(sums)))
    covariance[np.diag_indices(len(sums))] = [float(Fraction(v, count**2)) for v in single]
    covariance[left, right] = [float(Fraction(v - single[a] - single[b], 2 * count**2)) for v, a, b in zip(both, left, right, strict=True)]
    covariance[right, left] = covariance[left, right]
    variances, axes = np.linalg.eigh(covariance)
    variances, axes, trace = variances[::-1][:components], axes[:, ::-1][:, :components], covariance.trace()
    real = variances > 1e-12 * max(trace, 1e-300)
    return Whitening(count, sums, axes[:, real], variances[real], variances[real] / trace if trace else variances[real])


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, over the whole table."""
    size = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                white = model.apply(_stack(batch.column("whole").slice(at, ROWS)))
                total += np.vstack([white.T @ white, white.sum(0)])
        yield pa.RecordBatch.from_pydict({"place": range(total.size), "part": total.ravel()})

    if not size:
        return 0.0
    sums = vectors.select("whole").mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("total")).collect()
    total = np.array([r.total for r in sorted(sums)]).reshape(size + 1, size) / model.count
    return float(np.abs(total[:size] - np.outer(total[size], total[size]) - np.eye(size)).max())


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 16) -> DataFrame:
    """Rows with a usable vector, in the struct ``row`` (all other columns), and their whitened components.

    ``whitened`` and ``explained`` (share of the whole variance) are arrays by
    falling variance.  ``deviation`` is the sum over dimensions of the exact
    squares of (n * entry - sum), where ``n`` counts the distinct vectors;
    ``identity_error`` tells how far the result is from uncorrelated unit variances.
    """
    whole = stored(whole_vectors(rows, vector), "whole-vectors")
    distinct = stored(whole.select("whole").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    row_type = whole.schema["row"].dataType.simpleString()
    result = f"row {row_type}, deviation decimal(38,0), whitened array<double>"
    if model is None:
        return (rows.sparkSession.createDataFrame([], result)
                .selectExpr("*", "0L AS n", "CAST(array() AS ARRAY<DOUBLE>) AS explained", "0D AS identity_error"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _stack(batch.column("whole"))
            peak = int(np.abs(block).max()) * model.count + max(abs(int(s)) for s in model.sums)
            exact = np.int64 if peak < 2**62 else object
            apart = block.astype(exact) * model.count - model.sums.astype(exact)
            peak = max(abs(int(apart.min())), abs(int(apart.max())))
            apart = apart if peak * peak * apart.shape[1] < 2**63 else apart.astype(object)
            deviation = [str(v) for v in (apart * apart).sum(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(deviation).cast(pa.decimal128(38, 0)), pa.array(list(model.apply(block)), pa.list_(pa.float64()))],
                ["row", "deviation", "whitened"])

    shares = ", ".join(f"{float(v)!r}D" for v in model.explained)
    return whole.mapInArrow(run, result).selectExpr(
        "*", f"{model.count}L AS n", f"CAST(array({shares}) AS ARRAY<DOUBLE>) AS explained", f"{identity_error(distinct, model)!r}D AS identity_error")
