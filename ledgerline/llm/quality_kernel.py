"""Document quality by kernel ridge regression over document statistics.

A text is summed up in a few shares (letters, digits, marks, repeated words and
lines, lengths). Random Fourier features turn a Gaussian kernel over them into
a linear model, whose normal equations are summed inside each partition and then
across partitions, so all labelled rows count however many there are. Isotonic
regression over binned scores turns the ridge output into a probability. Each text
is read once: its statistics are written down, and both fitting and scoring use
those, so that no text is joined or shuffled.

Texts are read whole; null and empty texts have their own fixed statistics and
are scored like any other. Without labelled rows every text scores one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.components import written

FEATURES = 192
KERNEL_WIDTH = 0.6
RIDGE = 1e-4
BINS = 1000
_CLASSES = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "symbol": b"#*$%&|<>=~^\\{}[]_@/+`",
    "space": b" \t\r\v\f",
    "line": b"\n",
}
_CLASS_OF = np.array([[byte in members for members in _CLASSES.values()] for byte in range(256)], float)


def document_statistics(text: str | None) -> np.ndarray:
    """Fifteen numbers from 0 to 1."""
    data = (text or "").encode("utf-8", "surrogatepass")
    shares = np.bincount(np.frombuffer(data, "u1"), minlength=256) @ _CLASS_OF / max(1, len(data))
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n = max(1, len(words))
    return np.array(
        [
            *np.minimum(1, shares * [2, 1, 5, 5, 10, 5, 2, 10]),
            min(1.0, np.log1p(len(words)) / 10),
            min(1.0, (len(data) / n) / 20),
            len(set(words)) / n,
            len(set(zip(words, words[1:], words[2:]))) / max(1, len(words) - 2),
            len(set(lines)) / max(1, len(lines)),
            min(1.0, np.log1p(n / max(1, len(lines))) / 8),
            float(not words),
        ]
    )


def _projection(inputs: int, features: int, width: float) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(17)
    return random.normal(0, 1 / width, (inputs, features)), random.uniform(0, 2 * np.pi, features)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    #: Ends of the calibration's steps and their probabilities, both rising.
    steps: np.ndarray
    levels: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features(statistics) @ self.weights

    def calibrated(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.steps, self.levels)


def fourier_features(statistics: np.ndarray) -> np.ndarray:
    """Rows whose inner products approximate the Gaussian kernel; the last
    column is constant."""
    spread, shift = _projection(statistics.shape[1], FEATURES, KERNEL_WIDTH)
    waves = np.cos(statistics @ spread + shift) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(waves), 1))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.concatenate([np.full(int(n), value) for value, _, n in blocks])


def _statistics(text: Column) -> Column:
    @arrow_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([document_statistics(text.as_py()) for text in texts], pa.list_(pa.float64()))

    return compute(text)


def summed_up(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of each row of ``docs`` (doc_id, text), written once."""
    return written(docs.select("doc_id", _statistics(F.col("text")).alias("statistics")), "document-statistics")


def train_quality(summaries: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from all ``summaries`` (doc_id, statistics) with a ``quality`` of 0
    or 1 in ``labels`` (doc_id, quality)."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double"))
    rows = written(summaries.join(known, "doc_id").select("statistics", "quality"), "labelled-statistics")
    size = FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if batch.num_rows:
                x = fourier_features(np.array(batch.column(0).to_pylist()))
                total += x.T @ np.column_stack([x, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    if not cells:
        cells = [(cell, 0.0) for cell in range(size * (size + 1))]
    equations = np.zeros(size * (size + 1))
    for cell, value in cells:
        equations[cell] = value
    equations = equations.reshape(size, size + 1)
    n = equations[-1, -2]
    if not n:
        return QualityModel(np.zeros(size), np.array([0.0]), np.array([0.5]))
    weights = np.linalg.solve(equations[:, :-1] + RIDGE * n * np.eye(size), equations[:, -1])

    @arrow_udf("long")
    def bins(statistics: pa.Array) -> pa.Array:
        raw = fourier_features(np.array(statistics.to_pylist())) @ weights
        return pa.array(np.floor(np.clip(raw, -0.5, 1.5) * BINS).astype("i8"))

    table = rows.groupBy(bins("statistics").alias("bin")).agg(F.avg("quality"), F.count("*")).orderBy("bin").collect()
    middle, share, count = (np.array(column, float) for column in zip(*table))
    return QualityModel(weights, (middle + 0.5) / BINS, isotonic(share, count))


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """The probability that a text with these statistics is good."""

    @arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.calibrated(model.raw(np.array(rows.to_pylist()))) if len(rows) else [], pa.float64())

    return score(statistics)
