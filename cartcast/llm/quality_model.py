"""A quality score from document statistics by quadratic discriminant analysis.

Each class is a normal distribution over transformed statistics of a text. Its
covariance is shrunk towards the diagonal, which keeps it invertible when a
statistic hardly varies. A score is the difference of the two log densities,
each from a Mahalanobis distance with the class's Cholesky factor, turned into
a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("words", "word_length", "distinct_words", "repeated_next", "capitals", "digits", "sentence_marks",
            "shouts", "symbols", "menu_marks", "other_marks", "lines")


def _bytes_of(chars: str) -> np.ndarray:
    return np.frombuffer(chars.encode(), np.uint8)


_CAPITALS, _DIGITS = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_of("0123456789")
_SENTENCE, _SHOUTS, _SYMBOLS, _MENU = map(_bytes_of, (".,;:", "!?", "#*$%&", "|<>"))
_OTHER = _bytes_of("\"'()[]{}=+/\\@_~^`-")


def statistics(text: str | None) -> list[float]:
    """The features of a text, in the order of FEATURES. Counts are taken per
    word or per byte and put through a logarithm or a square root, which
    brings them closer to a normal distribution. A null text is empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    per_word = lambda chars: float(np.sqrt(counts[chars].sum() / n))
    return [float(np.log1p(len(words))), float(np.log1p(size / n)), len(set(words)) / np.sqrt(n) / np.log(n + 2),
            float(np.sqrt(sum(map(bytes.__eq__, words, words[1:])) / n)), float(np.sqrt(counts[_CAPITALS].sum() / size)),
            float(np.sqrt(counts[_DIGITS].sum() / size)), *map(per_word, (_SENTENCE, _SHOUTS, _SYMBOLS, _MENU, _OTHER)),
            float(np.sqrt(counts[10] / n))]


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and features (array) of every row of ``docs`` (doc_id, text)."""
    def measure(batches):
        for batch in batches:
            rows = [statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "features"])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(measure, "doc_id long, features array<double>")


@dataclass
class QuadraticDiscriminant:
    """Means, covariances and shares of classes 0 and 1."""
    means: np.ndarray
    covariances: np.ndarray
    shares: np.ndarray
    shrinkage: float = 0.1
    floor: float = 1e-3
    factors: np.ndarray = field(init=False)

    def __post_init__(self):
        shrunk = []
        for covariance in self.covariances:
            diagonal = np.diag(np.diag(covariance))
            shrunk.append((1 - self.shrinkage) * covariance + self.shrinkage * diagonal + self.floor * np.eye(len(diagonal)))
        self.factors = np.linalg.cholesky(np.array(shrunk))

    def log_density(self, x: np.ndarray, label: int) -> np.ndarray:
        """Log density of each row of ``x`` in a class, without the constant."""
        scaled = np.linalg.solve(self.factors[label], (x - self.means[label]).T)
        return -0.5 * (scaled ** 2).sum(axis=0) - np.log(np.diag(self.factors[label])).sum()

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        gain = self.log_density(x, 1) - self.log_density(x, 0) + np.log(self.shares[1] / self.shares[0])
        return 1 / (1 + np.exp(-np.clip(gain, -500, 500)))


def fit(labelled: DataFrame, **settings) -> QuadraticDiscriminant:
    """Fit to all rows of ``labelled`` (features, label 0 or 1) whose label is
    not null. Both labels must occur.

    Sums and sums of products are added up by Spark; only those of the two
    classes reach the driver.
    """
    def moments(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            x = np.array(batch.column(0).to_pylist(), float).reshape(batch.num_rows, -1)
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for label in np.unique(labels):
                rows = np.column_stack([np.ones((labels == label).sum()), x[labels == label]])
                totals[int(label)] = totals.get(int(label), 0) + rows.T @ rows
        for label, total in totals.items():
            flat = total.ravel()
            yield pa.RecordBatch.from_pydict({"label": [label] * len(flat), "place": list(range(len(flat))), "total": flat})

    sums = (labelled.where("label IN (0, 1)").select("features", F.col("label").cast("bigint"))
            .mapInArrow(moments, "label long, place long, total double")
            .groupBy("label", "place").agg(F.sum("total").alias("total")).collect())
    size = int(np.sqrt(max((r.place for r in sums), default=0) + 1))
    totals = np.zeros((2, size * size))
    for row in sums:
        totals[row.label, row.place] = row.total
    totals = totals.reshape(2, size, size)
    counts = totals[:, 0, 0]
    if size < 2 or not counts.all():
        raise ValueError("labelled documents of both classes are needed")
    means = totals[:, 0, 1:] / counts[:, None]
    covariances = totals[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    return QuadraticDiscriminant(means, covariances, counts / counts.sum(), **settings)


def score(measured: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Add ``score``, the probability of label 1, to rows of doc_id and features."""
    def apply(batches):
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), float).reshape(batch.num_rows, -1)
            scores = model.probability(x) if batch.num_rows else np.array([])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])
    return measured.select("doc_id", "features").mapInArrow(apply, "doc_id long, score double")
