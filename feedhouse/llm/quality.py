"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for Large-Scale Kernel
Machines", 2007). The normal equations are accumulated per partition, so every labelled row is used and only one
small matrix is collected. Isotonic regression then maps the scores to probabilities (Zadrozny and Elkan, 2002).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.arrays import iter_batch_slices
from feedhouse.llm.frames import (
    VECTOR_CHUNK_SCHEMA,
    column,
    map_column,
    sum_vectors,
    chunk_vector,
)
from feedhouse.llm.text_statistics import STATISTICS, text_statistics
from feedhouse.operators.joins import join_summary
from feedhouse.storage.scratch import materialize

# Calibration bins per unit of ridge score. Binning bounds the data collected to the driver.
_SCORE_STEPS = 1000

# Floor on the standard deviation, so that scaling does not blow up near-constant statistics.
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class Settings:
    """``bandwidth`` is the kernel width in standard deviations of the statistics. One in ``calibration_share``
    examples is held out from the regression, so that calibration uses out-of-sample scores.
    """

    features: int = 256
    bandwidth: float = 8.0
    ridge: float = 0.01
    calibration_share: int = 4
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Sines and cosines of random projections. Their inner products approximate the Gaussian kernel."""

    directions: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        return cls(
            np.random.default_rng(seed).normal(size=(len(bandwidths), n_features // 2))
            / bandwidths[:, None]
        )

    @property
    def width(self) -> int:
        return 2 * self.directions.shape[1]

    def of(self, statistics: pa.ListArray) -> np.ndarray:
        angles = (
            statistics.flatten().to_numpy().reshape(len(statistics), -1)
            @ self.directions
        )
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge regression with the positive class prior as its intercept, and the points of its calibration curve."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def _ridge_scores(self, statistics: pa.ListArray) -> np.ndarray:
        return self.prior + self.features.of(statistics) @ self.weights

    def ridge_score(self, statistics: Column) -> Column:
        return map_column(
            statistics, lambda rows: pa.array(self._ridge_scores(rows)), "double"
        )

    def probability(self, statistics: Column) -> Column:
        """Return the calibrated probability, from 0 to 1, that a text with these statistics is high quality."""
        return map_column(
            statistics,
            lambda rows: pa.array(np.interp(self._ridge_scores(rows), *self.curve)),
            "double",
        )


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending scores. Return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.transpose(pools)
    return score_sums / counts, positives / counts


def _fit_ridge(
    examples: DataFrame, features: FourierFeatures, prior: float, l2_penalty: float
) -> np.ndarray:
    dim = features.width

    def sum_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim, dim + 1))
        for batch in batches:
            for chunk in iter_batch_slices(batch["statistics"]):
                design_matrix = features.of(batch["statistics"][chunk])
                sums += design_matrix.T @ np.column_stack(
                    [design_matrix, batch["label"][chunk].to_numpy() - prior]
                )
        if sums.any():
            yield chunk_vector(sums.ravel())

    sums = sum_vectors(
        examples.mapInArrow(sum_normal_equations, VECTOR_CHUNK_SCHEMA), dim * (dim + 1)
    ).reshape(dim, -1)
    return np.linalg.solve(sums[:, :-1] + l2_penalty * np.eye(dim), sums[:, -1])


def _calibrate_model(model: QualityModel, examples: DataFrame) -> QualityModel:
    """Fit the calibration curve, adding a negative at score 0 and a positive at 1 so it increases on small samples."""
    score_bin = F.round(model.ridge_score(F.col("statistics")) * _SCORE_STEPS).alias(
        "step"
    )
    anchors = examples.sparkSession.range(2).selectExpr(
        f"double(id * {_SCORE_STEPS})", "double(id)"
    )
    histogram = (
        examples.select(score_bin, "label")
        .union(anchors)
        .groupBy("step")
        .agg(F.sum("label"), F.count("*"))
    )
    bins, positives, counts = (
        col.to_numpy() for col in histogram.toArrow().sort_by("step").columns
    )
    return replace(
        model, curve=fit_isotonic_curve(bins / _SCORE_STEPS, positives, counts)
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    settings: Settings = Settings(),
    key: str = "doc_id",
    label: str = "quality",
) -> QualityModel:
    """Fit a model on all labelled rows of ``doc_stats`` (key, ``statistics``), where 1 is high quality and 0 is low.

    Null keys and null labels are ignored. Multiple labels for a key are averaged, and duplicate rows are not removed.
    If all labels are equal, the model predicts that value for every text; with no labels it predicts 0.5.
    """
    targets = labels.select(
        column(key).alias("id"), column(label).cast("double").alias("label")
    ).dropna()
    targets = targets.groupBy("id").agg(F.avg("label").alias("label"))
    examples = join_summary(
        doc_stats.select(column(key).alias("id"), "statistics"), targets, ["id"]
    )
    examples = materialize(examples.select("statistics", "label"))

    stddevs = [F.stddev_pop(F.col("statistics")[idx]) for idx in range(len(STATISTICS))]
    prior, *stddevs = examples.agg(
        F.coalesce(F.avg("label"), F.lit(0.5)), *stddevs
    ).first()
    bandwidths = settings.bandwidth * np.array(
        [max(stddev or 0, _MIN_STDDEV) for stddev in stddevs]
    )
    features = FourierFeatures.draw(bandwidths, settings.features, settings.seed)

    # Duplicate texts have identical statistics, so they cannot leak across the train/calibration split.
    is_holdout = (
        F.pmod(
            F.xxhash64("statistics", F.lit(settings.seed)), settings.calibration_share
        )
        == 0
    )
    model = QualityModel(
        features,
        prior,
        _fit_ridge(examples.filter(~is_holdout), features, prior, settings.ridge),
    )
    return _calibrate_model(model, examples.filter(is_holdout))


def compute_document_statistics(
    documents: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's key and text ``statistics``, which are the classifier's only input features."""
    return documents.select(
        column(key), text_statistics(column(text)).alias("statistics")
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a row's text is high quality. Requires no shuffle.

    The score depends only on the text, so identical texts score the same. Nulls are scored as empty texts, and empty
    input gives empty output.
    """
    return documents.withColumn(
        "score", model.probability(text_statistics(column(text)))
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Keep the rows whose quality score is at least ``threshold``, leaving their columns unchanged."""
    return documents.filter(
        model.probability(text_statistics(column(text))) >= threshold
    )
