"""Score the quality of documents with a kernel model over text statistics.

Random Fourier features approximate a Gaussian kernel, so a linear model over
them bends like a kernel machine.  Its ridge solution needs only the sums of
products of the features: each partition adds up its own, Spark adds up the
partitions, and the driver solves one small system.  Isotonic regression then
turns raw scores into the share of good documents at that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F, types as T

from cohortlens.llm.labelled import FEATURES, with_features
from cohortlens.session import checkpoint_dir

# Raw scores are counted in this many steps for calibration.
STEPS = 1000


@dataclass(frozen=True)
class FourierMap:
    """Standardised features and their random cosine waves."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray

    @staticmethod
    def draw(mean: np.ndarray, scale: np.ndarray, size: int, width: float, seed: int) -> FourierMap:
        rng = np.random.default_rng(seed)
        return FourierMap(mean, scale, rng.normal(0, 1 / width, (len(mean), size)), rng.uniform(0, 2 * np.pi, size))

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """The waves at each row, and a constant."""
        standard = np.clip((rows - self.mean) / self.scale, -5, 5)
        waves = np.cos(standard @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack((waves, np.ones((len(rows), 1))))


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The non-decreasing shares that fit ``positives / totals`` best, weighted by ``totals``."""
    blocks: list[list[float]] = []
    for good, count in zip(positives, totals):
        blocks.append([good, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            good, count, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + good, blocks[-1][1] + count, blocks[-1][2] + size]
    return np.repeat([good / count for good, count, _ in blocks], [int(size) for _, _, size in blocks])


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; ``score`` gives values from 0 to 1."""

    fourier: FourierMap | None
    weights: np.ndarray
    knots: np.ndarray
    shares: np.ndarray

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.fourier(rows) @ self.weights, 0, 1)

    def score(self) -> Column:
        model = self

        @F.arrow_udf(T.DoubleType())
        def scored(rows: pa.Array) -> pa.Array:
            if model.fourier is None:
                return pa.array(np.full(len(rows), 0.5))
            values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            parts = [model.raw(part) for part in np.array_split(values, len(values) // 4096 + 1)]
            return pa.array(np.interp(np.concatenate(parts), model.knots, model.shares))
        return scored(_row())


def _row() -> Column:
    return F.array(*(F.col(name).cast("double") for name in FEATURES))


def train_quality_model(rows: DataFrame, waves: int = 128, width: float = 3.0, ridge: float = 1e-3,
                        seed: int = 17) -> QualityModel:
    """Fit on all ``rows``, which have the features and ``quality`` (0 or 1).

    Without rows of both classes every score is 0.5.
    """
    summary = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("quality"), F.lit(0)), *(F.avg(n) for n in FEATURES),
                       *(F.stddev_pop(n) for n in FEATURES)).first()
    if not 0 < summary[1] < summary[0]:
        return QualityModel(None, *(np.zeros(1) for _ in range(3)))
    mean, scale = np.array(summary[2:], float).reshape(2, -1)
    fourier = FourierMap.draw(mean, np.where(scale > 0, scale, 1), waves, width, seed)
    above = np.triu_indices(waves + 2)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((waves + 2, waves + 2))
        for batch in batches:
            z = np.column_stack((fourier(batch[FEATURES].to_numpy(float)), batch["quality"].to_numpy(float)))
            total += z.T @ z
        if total.any():
            yield pd.DataFrame({"cell": np.arange(len(above[0])), "value": total[above]})

    sums = rows.select(*FEATURES, "quality").mapInPandas(products, "cell int, value double")
    cells = sums.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((waves + 2, waves + 2))
    total[tuple(index[cells["cell"]] for index in above)] = cells["value"]
    total = np.triu(total) + np.triu(total, 1).T
    penalty = ridge * summary[0] * np.eye(waves + 1) / waves
    penalty[-1, -1] = 0
    weights = np.linalg.solve(total[:-1, :-1] + penalty, total[:-1, -1])

    plain = QualityModel(fourier, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    steps = (rows.withColumn("_step", F.round(plain.score() * STEPS)).groupBy("_step")
             .agg(F.sum("quality").alias("good"), F.count(F.lit(1)).alias("rows")).orderBy("_step").toPandas())
    return QualityModel(fourier, weights, steps["_step"].to_numpy() / STEPS,
                        isotonic(steps["good"].to_numpy(float), steps["rows"].to_numpy(float)))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id",
                  text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``held_out``, ``score`` and ``predicted`` to the id of every document.

    Only statistics of the whole text enter a score.  The model learns from the
    labelled documents for which ``held_out``, a condition on the id, isn't
    true.  NULL counts as the empty text.  Labels without a quality are ignored;
    of several for one id, the lowest counts.  Repeated rows score alike.
    """
    checkpoint_dir(docs.sparkSession)
    rows = with_features(docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").alias("_text")), F.col("_text"))
    rows = rows.select(f"`{id_col}`", F.coalesce(held_out, F.lit(False)).alias("held_out"), *FEATURES).checkpoint()
    known = (labels.where("quality IS NOT NULL").groupBy(F.col(f"`{id_col}`"))
             .agg(F.min("quality").alias("quality")))
    model = train_quality_model(rows.where("NOT held_out").join(known, id_col))
    scored = rows.select(f"`{id_col}`", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def documents_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned on four fifths of the labelled ones."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"), fold == 0)
