"""A quality classifier on document statistics.

Random Fourier features turn a linear fit into one with a Gaussian kernel.
Each partition adds up its part of the normal equations, the sums give the
ridge solution, and isotonic regression on rows kept aside turns its output
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.llm.text_stats import with_text_statistics

COUNTS = ["n_words", "n_distinct_words", "word_chars", "n_symbols", "n_capitals", "n_stops", "n_shouts", "n_lines", "n_dup_lines", "n_repeat_words"]
_WHOLES = ["n_words", "n_words", "word_chars", "word_chars", "n_words", "n_words", "n_words", "n_lines", "n_words"]


def _measures(batch: pa.RecordBatch) -> np.ndarray:
    """Log length and the shares that the counts make up, one row for each text."""
    c = {name: batch.column(name).to_numpy(zero_copy_only=False).astype(float) for name in COUNTS}
    shares = [c[part] / np.maximum(c[whole], 1) for part, whole in zip(COUNTS[1:], _WHOLES, strict=True)]
    shares[1] = np.log1p(shares[1])
    return np.column_stack([np.log1p(c["n_words"]) / 3, *shares])


@dataclass
class QualityModel:
    """Random features of the kernel, ridge weights and calibration."""

    width: float = 1.0
    n_features: int = 256
    center: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    points: tuple[np.ndarray, np.ndarray] = field(default_factory=lambda: (np.array([0.0]), np.array([0.5])))

    def features(self, measures: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(11)
        directions = rng.normal(size=(measures.shape[1], self.n_features)) / self.width
        waves = np.cos((measures - self.center) / self.scale @ directions + rng.uniform(0, 2 * np.pi, self.n_features))
        return np.column_stack([waves * np.sqrt(2 / self.n_features), np.ones(len(measures))])

    def raw(self, measures: np.ndarray) -> np.ndarray:
        return np.zeros(len(measures)) if self.weights is None else self.features(measures) @ self.weights


def _sums(model: QualityModel | None):
    """Per partition: moments of the measures, or the normal equations of a model that has its scale."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            x = _measures(batch)
            if model is None:
                total = total + np.stack([np.ones(x.shape[1]) * len(x), x.sum(axis=0), (x**2).sum(axis=0)])
            else:
                x = np.column_stack([model.features(x), batch.column("quality").to_numpy(zero_copy_only=False).astype(float)])
                total = total + x.T @ x
        if np.ndim(total):
            part = np.full(len(total), TaskContext.get().partitionId())
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], names=["part", "line", "sums"]
            )

    return run


def _add_line(parts: pa.Table) -> pa.Table:
    """One line of the matrix, added up over the partitions in a fixed order."""
    lines = np.stack(parts.sort_by("part").column("sums").to_numpy())
    return pa.table({"line": parts.column("line").slice(0, 1), "sums": pa.array([lines.sum(axis=0)], pa.list_(pa.float64()))})


def _added(rows: DataFrame, model: QualityModel | None, width: int) -> np.ndarray:
    """The partitions' sums added up in Spark, line by line, so one matrix reaches the driver however many there are."""
    parts = rows.mapInArrow(_sums(model), "part long, line long, sums array<double>")
    lines = parts.groupBy("line").applyInArrow(_add_line, "line long, sums array<double>").toArrow().sort_by("line")
    return np.stack(lines.column("sums").to_numpy()) if len(lines) else np.zeros((0, width))


def _scored(rows: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """``keep`` and the column ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.interp(model.raw(_measures(batch)), *model.points) if model.points else model.raw(_measures(batch))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(score, pa.float64())], names=[*keep, "score"])

    fields = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(run, f"{fields}, score double")


def train_quality_model(labelled: DataFrame, max_rows: int = 200_000, partitions: int = 16, ridge: float = 1e-3) -> QualityModel:
    """A model from text statistics and the column ``quality`` (1 good, 0 bad; rows with null are left out).

    About ``max_rows`` rows are used, the same at every run.  They are dealt
    into ``partitions``, each of which adds up one matrix.  A fifth calibrates
    the score.  Without any labelled row every score is 0.5.
    """
    labelled = labelled.where("quality IS NOT NULL").select("doc_id", "quality", *COUNTS)
    dice = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) / float(1 << 30)
    labelled = labelled.where(dice < max_rows / max(labelled.count(), 1)).repartition(partitions, "doc_id").checkpoint()
    aside = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 0
    fit = labelled.where(~aside)

    moments = _added(fit, None, len(COUNTS))
    if not len(moments):
        return QualityModel()
    mean, square = moments[1] / moments[0], moments[2] / moments[0]
    model = QualityModel(width=np.sqrt(len(COUNTS)), center=mean, scale=np.sqrt(np.maximum(square - mean**2, 1e-6)))
    sums = _added(fit, model, model.n_features + 2)
    left, right = sums[:-1, :-1], sums[:-1, -1]
    model.weights = np.linalg.solve(left + ridge * moments[0, 0] * np.eye(len(left)), right)

    model.points = None
    spare = _scored(labelled.where(aside), model, ["quality"]).withColumn("quality", F.col("quality").cast("double")).checkpoint()
    if spare.isEmpty():
        model.points = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
        return model
    steps = IsotonicRegression(featuresCol="score", labelCol="quality").fit(spare)
    model.points = (steps.boundaries.toArray(), np.clip(steps.predictions.toArray(), 0, 1))
    return model


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Rows ``doc_id, score`` (0 to 1) for a table of text statistics; texts without words are scored like others."""
    return _scored(statistics, model, ["doc_id"])


def text_statistics(documents: DataFrame) -> DataFrame:
    """The statistics that the model reads, computed once."""
    return with_text_statistics(documents).select("doc_id", *COUNTS).checkpoint()
