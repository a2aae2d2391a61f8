"""Document quality learned from labels on statistics of the text.

Each text is summed up in a short vector: lengths, repetition, and shares of
kinds of characters. Random Fourier features turn ridge regression on these
vectors into an approximation of a Gaussian-kernel machine. Its normal
equations are sums over rows, so each task adds up its own part and only those
sums travel. Isotonic regression then maps raw scores to the chance of label 1,
on scores that leave each row's own label out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.llm.batches import runs
from tripframe.sources.storage import materialize

#: Kinds of bytes whose shares are statistics: the last is everything else.
KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".",
    b",",
    b"!?",
    b"|",
    b"#$%&*<>@[]{}\\^_~=+",
    b"\"'():;/-",
    bytes(range(128, 256)),
]
CLASS = np.full(256, len(KINDS))
for number, members in enumerate(KINDS):
    CLASS[list(members)] = number


def statistics(text: str) -> list[float]:
    """The statistics of one text; all are finite, also for an empty one."""
    words, lines = text.split(), text.split("\n")
    n = len(words) or 1
    counts = Counter(words)
    shares = np.bincount(
        CLASS[np.frombuffer(text.encode(), np.uint8)], minlength=len(KINDS) + 1
    ) / max(1, len(text))
    longest = [len(line.split()) for line in lines]
    return [
        np.log1p(len(words)),
        np.log1p(len(text) / n),
        np.log1p(max(longest) / n * 10),
        np.log1p(n / len(lines)),
        len(counts) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        sum(word.isupper() for word in words) / n,
        sum(word.istitle() for word in words) / n,
        *np.sqrt(shares),
    ]


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``statistics``, the vector of ``text``; NULL reads as an empty text."""

    @F.arrow_udf("array<double>")
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [statistics(t) for texts in runs(batch) for t in texts],
                pa.list_(pa.float64()),
            )

    return df.withColumn("statistics", computed(F.col(text)))


@dataclass
class QualityModel:
    """A fitted model; ``raw`` scores rows of statistics, ``chance`` calibrates."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    phases: np.ndarray
    ridge: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.scale, -4, 4)
        waves = np.cos(scaled @ self.weights + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.ridge

    def chance(self, raw: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(raw, self.steps, self.chances), 0, 1)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def invert(positive: np.ndarray) -> np.ndarray:
    """Inverse of a small positive definite matrix by Gauss-Jordan steps.

    It works element by element: threaded linear algebra can hang in a process
    that has forked, as a Spark session's has.
    """
    left, right = positive.copy(), np.eye(len(positive))
    for k in range(len(left)):
        right[k] /= left[k, k]
        left[k] /= left[k, k]
        factors = left[:, k].copy()
        factors[k] = 0
        left -= factors[:, None] * left[k]
        right -= factors[:, None] * right[k]
    return right


def fit(
    labelled: DataFrame,
    label: str = "label",
    features: int = 256,
    width: float = 4.0,
    penalty: float = 0.03,
    seed: int = 7,
) -> QualityModel | None:
    """Fit on every row of ``labelled`` with ``statistics`` and a 0/1 ``label``.

    Rows with NULL in either are left out; None when none remain. Repeated rows
    count as often as they come. ``width`` is the kernel's width in standard
    deviations and ``penalty`` the ridge per row.
    """
    rows = materialize(
        labelled.select("statistics", F.col(label).cast("double").alias("label")).dropna()
    )
    size = len(statistics(""))
    spread = rows.select(
        F.count(F.lit(1)),
        *(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)),
    ).first()
    n = spread[0]
    if not n:
        return None
    random = np.random.default_rng(seed)
    model = QualityModel(
        mean=np.array(spread[1 : size + 1]),
        scale=np.maximum(np.array(spread[size + 1 :]), 1e-3),
        weights=random.normal(size=(size, features)) / width,
        phases=random.uniform(0, 2 * np.pi, features),
        ridge=np.zeros(features + 1),
        steps=np.zeros(1),
        chances=np.zeros(1),
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if batch.num_rows:
                x = model.features(matrix(batch.column(0)))
                y = batch.column(1).to_numpy(zero_copy_only=False)
                total += x.T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"]
        )

    equations = np.zeros((features + 1) * (features + 2))
    added = (
        rows.mapInArrow(sums, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    equations[added["cell"].to_numpy()] = added["value"].to_numpy()
    equations = equations.reshape(features + 1, features + 2)
    inverse = invert(equations[:, :-1] + penalty * np.sqrt(n) * np.eye(features + 1))
    model.ridge = (inverse * equations[:, -1]).sum(1)

    @F.arrow_udf("double")
    def left_out(stats: pa.Array, labels: pa.Array) -> pa.Array:
        x, y = model.features(matrix(stats)), labels.to_numpy(zero_copy_only=False)
        own = np.minimum((x @ inverse * x).sum(1), 0.99)
        return pa.array((x @ model.ridge - own * y) / (1 - own))

    binned = (
        rows.select("label", F.round(left_out("statistics", "label"), 3).alias("raw"))
        .select("label", F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")).alias("raw"))
        .groupBy("raw")
        .agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
        .withColumn("features", array_to_vector(F.array("raw")))
        .coalesce(1)  # at most one row per thousandth
    )
    calibrated = IsotonicRegression(weightCol="weight").fit(binned)
    model.steps = np.array(calibrated.boundaries.toArray())
    model.chances = np.array(calibrated.predictions.toArray())
    return model


def score(model: QualityModel | None, stats: Column) -> Column:
    """The chance of label 1 for a column of statistics, from 0 to 1.

    Without a model (no labels) every row scores 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.float64())
        return pa.array(model.chance(model.raw(matrix(column))))

    return scored(stats)


def score_texts(model: QualityModel | None, text: Column) -> Column:
    """:func:`score` of the statistics of a column of texts, in a single pass."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [
                model.chance(model.raw(np.array([statistics(t) for t in texts])))
                for texts in runs(batch)
            ]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return scored(text)
