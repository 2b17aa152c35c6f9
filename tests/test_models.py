"""Test that models beat simple baselines on holdout data, avoid data leakage, and handle edge-case tables."""

from functools import partial
from itertools import pairwise

import numpy as np
import pytest

from feedhouse.plans import predictions
from feedhouse.plans.predictions import LEARN_BEFORE, TODAY
from feedhouse.plans.terms_sql import (
    DAILY_LISTINGS,
    VEHICLES,
    OFFERS,
    integer,
    week_start,
    valid_vin,
)
from feedhouse.session import run_concurrently
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import write_tables

_SRP = f"CASE WHEN {integer('searchviews')} >= 0 THEN {integer('searchviews')} END"
_TRAINING_FILTER = f"make IS NOT NULL AND date_created < '{LEARN_BEFORE}'"

# Reference queries for each job's non-prediction columns.
EXPECTED_ROWS_SQL = {
    "auction_price_model": f"SELECT * FROM {OFFERS} SEMI JOIN {VEHICLES} USING (vin) WHERE sale_date >= '{LEARN_BEFORE}'",
    "ad_removal_model": f"""
        SELECT dealer_id, classifiedadid, bool_or(deleted AND report_day - DATE '{TODAY}' BETWEEN 1 AND 7) AS removed
        FROM {DAILY_LISTINGS} GROUP BY ALL HAVING bool_or(report_day = '{TODAY}' AND NOT deleted)""",
    "views_forecast": f"""
        WITH seen AS (SELECT dealer_id, classifiedadid, report_day AS forecast_day, {_SRP} AS actual_srp FROM {DAILY_LISTINGS})
        SELECT * FROM (
            SELECT dealer_id, classifiedadid, forecast_day + CAST(range AS INT) AS forecast_day FROM seen, range(1, 8)
            WHERE seen.forecast_day = '{TODAY}' AND actual_srp IS NOT NULL)
        LEFT JOIN seen USING (dealer_id, classifiedadid, forecast_day)""",
    "infer_model_from_vin": f"""
        SELECT vin, make AS known_make, model AS known_model
        FROM {VEHICLES} FULL JOIN (SELECT DISTINCT {valid_vin("vin")} AS vin FROM staged_vin_stats) USING (vin)
        WHERE vin IS NOT NULL AND NOT ({_TRAINING_FILTER})""",
    "dealer_segments": f"""
        SELECT dealer_id, ln(count(DISTINCT classifiedadid)) AS log_ads,
            avg(coalesce({integer("numberofphotos")}, 0)) AS mean_photos,
            avg(coalesce({integer("detailviews")}, 0)) AS mean_vdp
        FROM {DAILY_LISTINGS} GROUP BY ALL""",
}

# Constraints that each job's prediction columns must satisfy on any input.
RANGE_CHECKS = {
    "auction_price_model": "predicted_price BETWEEN 1e-9 AND 1e18",
    "ad_removal_model": "probability BETWEEN 0 AND 1",
    "views_forecast": "predicted_srp BETWEEN 0 AND 1e18",
    "infer_model_from_vin": "predicted_make IS NOT NULL AND predicted_model IS NOT NULL",
    "dealer_segments": "segment BETWEEN 0 AND 3",
}


def checked(spark, name: str, data_dir: str):
    result = getattr(predictions, name)(spark, data_dir)
    columns, expected = run_sql(data_dir, EXPECTED_ROWS_SQL[name])
    assert_same_rows(result.select(*columns).collect(), expected)
    assert result.where(f"({RANGE_CHECKS[name]}) IS NOT TRUE").isEmpty()
    return result


@pytest.mark.parametrize("name", EXPECTED_ROWS_SQL)
def test_models_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, name):
    run_concurrently(
        spark,
        partial(checked, spark, name, odd_dir),
        partial(checked, spark, name, empty_dir),
    )


def test_price_model_beats_median_baseline(spark, large_dir):
    offers = checked(spark, "auction_price_model", large_dir).dropna().toPandas()
    _, [(median,)] = run_sql(
        large_dir,
        f"SELECT median(price) FROM {OFFERS} WHERE sale_date < '{LEARN_BEFORE}'",
    )
    actual = np.log(offers.price.astype(float))
    assert (
        abs(actual - np.log(offers.predicted_price)).mean()
        < 0.4 * abs(actual - np.log(float(median))).mean()
    )


def test_removal_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    ads = checked(spark, "ad_removal_model", large_dir).toPandas()
    positives = ads.removed.sum()
    negatives = (~ads.removed).sum()
    auc = (
        ads.probability.rank()[ads.removed].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc > 0.7
    assert ads.probability.mean() == pytest.approx(ads.removed.mean(), abs=0.03)


def test_views_forecast_beats_naive_baseline(spark, large_dir):
    forecasts = checked(spark, "views_forecast", large_dir).dropna().collect()
    _, rows = run_sql(
        large_dir,
        f"SELECT dealer_id, classifiedadid, {_SRP} FROM {DAILY_LISTINGS} WHERE report_day = '{TODAY}'",
    )
    baseline = {row[:2]: row[2] for row in rows}
    error = sum(
        abs(forecast.predicted_srp - forecast.actual_srp) for forecast in forecasts
    )
    assert error < 0.6 * sum(
        abs(baseline[forecast[:2]] - forecast.actual_srp) for forecast in forecasts
    )


def test_infers_make_and_model_from_vin(spark, large_dir):
    cars = checked(spark, "infer_model_from_vin", large_dir).collect()
    training_labels = set(
        run_sql(
            large_dir, f"SELECT make, model FROM {VEHICLES} WHERE {_TRAINING_FILTER}"
        )[1]
    )
    assert {car[3:] for car in cars} <= training_labels
    assert (
        np.mean([car[1:3] == car[3:] for car in cars if car[1:3] in training_labels])
        > 0.97
    )


def test_dealer_segments_have_low_within_cluster_variance(spark, large_dir):
    dealers = checked(spark, "dealer_segments", large_dir).toPandas()
    features = dealers[["log_ads", "mean_photos", "mean_vdp"]]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(dealers.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() < 0.55 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize(
    ("name", "held_out"),
    [
        ("auction_price_model", "price"),
        ("ad_removal_model", "removed"),
        ("views_forecast", "actual_srp"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, odd_rows, odd_dir, tmp_path, name, held_out
):
    def override_rows(table: str, predicate, overrides: dict) -> list[dict]:
        return [row | overrides if predicate(row) else row for row in odd_rows[table]]

    future_values = {
        "searchviews": "9999",
        "detailviews": "999",
        "currentage": "500",
        "vehiclestatus": "Deleted",
    }
    tables = odd_rows | {
        "auctions": override_rows(
            "auctions",
            lambda row: (row["sale_date"] or TODAY) >= LEARN_BEFORE,
            {"buy_now_price": 5},
        ),
        "staged_listings": override_rows(
            "staged_listings",
            lambda row: (row["report_date"] or "").strip()[:10] > str(TODAY),
            future_values,
        ),
    }
    job = getattr(predictions, name)
    results = run_concurrently(
        spark,
        partial(job, spark, odd_dir),
        partial(job, spark, write_tables(tmp_path, **tables)),
    )
    assert_same_rows(*[result.drop(held_out).collect() for result in results])


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "empty_dir"])
def test_price_index_matches_least_squares_fit(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    _, offers = run_sql(
        data_dir,
        f"SELECT vin, {week_start('sale_date')}, ln(price) FROM {OFFERS} WHERE price > 0 ORDER BY vin, sale_date",
    )
    pairs = [
        (week, next_week, next_price - price)
        for (vin, week, price), (next_vin, next_week, next_price) in pairwise(offers)
        if vin == next_vin and week != next_week
    ]
    weeks = sorted({week for pair in pairs for week in pair[:2]})
    base_weeks = {week: week for week in weeks}
    for earlier, later, _ in pairs * len(weeks):
        base_weeks[earlier] = base_weeks[later] = min(
            base_weeks[earlier], base_weeks[later]
        )

    design_matrix = np.array(
        [
            [(week == later) - (week == earlier) for week in weeks]
            for earlier, later, _ in pairs
        ]
    )
    coefficients = np.linalg.lstsq(
        design_matrix.reshape(len(pairs), len(weeks)), [change for *_, change in pairs]
    )[0]
    effects = dict(zip(weeks, coefficients, strict=True))
    expected = [
        (
            week,
            base,
            sum(week in pair for pair in pairs),
            float(100 * np.exp(effects[week] - effects[base])),
        )
        for week, base in base_weeks.items()
    ]
    assert_same_rows(
        predictions.wholesale_price_index(spark, data_dir).collect(), expected
    )
