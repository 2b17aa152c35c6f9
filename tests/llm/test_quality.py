"""The low-quality texts in this file are synthetic test data."""

import zlib
from math import log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedhouse.llm.jobs import quality_scores
from feedhouse.llm.quality import (
    FourierFeatures,
    Settings,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    compute_document_statistics,
    score_quality,
)
from feedhouse.llm.text_statistics import STATISTICS
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int, n_words: int) -> str:
    words = prose(seed, n_words).split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * n_words][
        seed % 3
    ]


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (junk if doc_id % 4 == 0 else prose)(doc_id, 40 + doc_id)
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(240)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    stats_df = compute_document_statistics(
        documents(spark, [*enumerate(texts), (None, "no id")])
    )
    return spark.createDataFrame(stats_df.toArrow()), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples)


def test_statistics_match_hand_computed_values(spark):
    rows = compute_document_statistics(
        documents(spark, [(0, "go"), (1, "Go go now!\nab 1234.\nab 1234."), (2, None)])
    ).collect()
    char_features = [sqrt(count / 28) for count in (1, 8, 2, 1)]
    log_features = [log(8), log(1 + 22 / 7), log(1 + 7 / 3)]
    assert rows[1].statistics == pytest.approx(
        [*char_features, *log_features, 4 / 7, 1 / 7, 3 / 7, 1 / 7, 1 / 3, 1 / 3]
    )
    assert rows[2].statistics == [0] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0).of(
        pa.array(points.tolist())
    )
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    scores, positive_rates = fit_isotonic_curve(
        np.array([0.0, 1, 2, 3]), np.array([0.0, 1, 1, 2]), np.array([1, 1, 3, 2])
    )
    assert (scores.tolist(), positive_rates.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_aggregated_normal_equations_match_ridge_solution(examples, model):
    stats_df = examples[0].dropna()
    settings = Settings()
    train_table = stats_df.filter(
        F.pmod(F.xxhash64("statistics", F.lit(0)), settings.calibration_share) != 0
    ).toArrow()
    features = model.features.of(train_table["statistics"].combine_chunks())
    targets = (train_table["doc_id"].to_numpy() % 4 != 0) - 0.75
    augmented_features = np.vstack(
        [features, sqrt(settings.ridge) * np.eye(settings.features)]
    )
    expected = np.linalg.lstsq(
        augmented_features, np.append(targets, np.zeros(settings.features))
    )[0]
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_unseen_low_quality_documents_are_dropped_in_one_pass(spark, model):
    texts = [
        (junk if doc_id < 30 else prose)(1000 + doc_id, 150) for doc_id in range(60)
    ]
    df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "score", "statistics"
    )
    filtered_df = drop_low_quality(df, model, 0.3)
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)
    assert filtered_df.collect() == df.collect()[30:]


def test_edge_case_scores_are_valid_probabilities(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000), "same", "same"]
    df = with_conflicting_columns(
        documents(spark, ((None, text) for text in texts)), "score"
    )
    scores = [row.score for row in score_quality(df, model).collect()]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[-1] == pytest.approx(
        scores[-2]
    )
    assert score_quality(df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("condition", "expected"), [("false", 0.5), ("quality = 1", 1), ("quality = 0", 0)]
)
def test_empty_or_single_class_labels_produce_constant_score(
    spark, examples, condition, expected
):
    model = fit_quality_model(examples[0], examples[1].filter(condition))
    assert {
        row.score
        for row in score_quality(
            documents(spark, enumerate(EDGE_CASE_TEXTS)), model
        ).collect()
    } == {expected}


def test_held_out_documents_are_classified_correctly(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
    }
    scored = quality_scores(spark, str(data_dir)).collect()
    assert len(scored) == 1000
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
