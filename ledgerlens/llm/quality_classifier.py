"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a normal distribution of transformed text statistics.  Its
covariance is shrunk towards that of all labelled texts and towards a multiple
of the identity, so that it stays invertible with few labels or constant
statistics.  A text's score is the probability of the good class from the
difference of the two log-densities, whose Mahalanobis terms use Cholesky
factors computed once in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.quality_rules import CHARACTER_CLASSES, text_measures
from ledgerlens.session import stored

SHRINKAGE, RIDGE = 0.1, 0.01

_SHARES = [f"sqrt(characters[{k}] / greatest(n_chars, 1L))" for k in range(len(CHARACTER_CLASSES) + 1)]
FEATURES = (
    *_SHARES, "ln(1 + n_words)", "sqrt(n_symbols / greatest(n_chars, 1L))", "ln(1 + n_dup_lines)",
    "sqrt(n_repeat_words / greatest(n_words, 1L))", "ln(1 + word_chars / greatest(n_words, 1L))",
    "sqrt(element_at(common, -1) / greatest(n_words, 1L))",
)


def text_features(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, features): transformed statistics of each whole text; an empty one has finite values too."""
    measures = text_measures(docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang"))
    return measures.selectExpr("doc_id", f"array({', '.join(f'CAST({f} AS DOUBLE)' for f in FEATURES)}) AS features")


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class QuadraticDiscriminant:
    """Class means, Cholesky factors and log terms, over standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> QuadraticDiscriminant:
        """From the count, sum and sum of outer products of each class's feature rows."""
        centre = sums.sum(0) / counts.sum()
        spread = products.sum(0) / counts.sum() - np.outer(centre, centre)
        scale = np.sqrt(np.maximum(np.diag(spread), 1e-12))
        means = sums / counts[:, None]
        own = products / counts[:, None, None] - means[:, :, None] * means[:, None]
        unit = np.outer(scale, scale)
        own = (1 - SHRINKAGE) * own / unit + SHRINKAGE * spread / unit + RIDGE * np.eye(len(centre))
        factors = np.linalg.cholesky(own)
        offsets = np.log(counts / counts.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)
        return cls(centre, scale, (means - centre) / scale, factors, offsets)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the second class."""
        z = (features - self.centre) / self.scale
        logs = [offset - (np.linalg.solve(factor, (z - mean).T) ** 2).sum(0) / 2
                for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def train_quality(features: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | float:
    """Fit on every labelled row (labels: doc_id, quality 0 or 1); other or null labels are ignored.

    With labels of one class only, or none, the share of good labels (one half
    without any) is returned, the score of every text.
    """
    size = len(FEATURES)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x, label = _rows(batch.column("features")), batch.column("quality").to_numpy()
            for k in (0, 1):
                own = x[label == k]
                total[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(list(total))], ["quality", "sums"])

    labelled = labels.where("quality IN (0, 1)").selectExpr("doc_id", "CAST(quality AS BIGINT) AS quality")
    found = (features.join(labelled, "doc_id").select("quality", "features").mapInArrow(sums, "quality long, sums array<double>")
             .select("quality", F.posexplode("sums").alias("k", "v")).groupBy("quality", "k").agg(F.sum("v").alias("v")).toArrow())
    total = np.zeros((2, 1 + size + size * size))
    total[found.column("quality").to_numpy(), found.column("k").to_numpy()] = found.column("v").to_numpy()
    counts = total[:, 0]
    if not counts.all():
        return float(counts[1] / counts.sum()) if counts.any() else 0.5
    return QuadraticDiscriminant.fit(counts, total[:, 1:size + 1], total[:, size + 1:].reshape(2, size, size))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (doc_id, score): probability that each whole text is good, learned from ``labels``.

    Only texts are inputs of the score.  Null and empty texts are scored by
    their statistics like any other; repeated rows get equal scores.
    """
    features = stored(text_features(docs), "text-features")
    model = train_quality(features, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = np.full(batch.num_rows, model) if isinstance(model, float) else model.score(_rows(batch.column("features")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return features.mapInArrow(run, "doc_id long, score double")
