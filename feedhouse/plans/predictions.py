"""Jobs that train a model on earlier data and score the remaining data."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.facts import AD_KEYS, ad_days, offers, with_mileage, filter_valid_vins
from feedhouse.feeds import LISTINGS, VIN_STATS
from feedhouse.models.ad_removal import (
    fit_removal_model,
    predict_removals,
    build_weekly_snapshots,
)
from feedhouse.models.auction_price import (
    fit_price_model,
    predict_prices,
    with_features,
)
from feedhouse.models.price_index import fit_price_index
from feedhouse.models.segments import with_segments
from feedhouse.models.views_forecast import forecast_views
from feedhouse.models.vin_decoder import decode_vins, learn_rules
from feedhouse.plans.context import read_profiles
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.storage.scratch import materialize, new_scratch_path

# LEARN_BEFORE is the exclusive training cutoff for warehouse models; TODAY is the as-of date for ad models.
LEARN_BEFORE = date(2023, 12, 28)
TODAY = date(2024, 1, 21)

# Fallback predictions for when the training set is empty.
_UNINFORMED_PRICE = 15_000.0
_UNINFORMED_CHANCE = 0.5


def wholesale_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weekly wholesale price index from vehicles that were offered more than once."""
    return fit_price_index(offers(read_table(spark, data_dir, "auctions")))


def auction_price_model(
    spark: SparkSession, data_dir: str, learn_before: date = LEARN_BEFORE
) -> DataFrame:
    """Train and save a wholesale price model on offers before ``learn_before``, then score the later offers."""
    car_offers = with_mileage(
        offers(read_table(spark, data_dir, "auctions")),
        read_table(spark, data_dir, "odometer"),
    )
    features_df = materialize(
        with_features(car_offers.join(read_profiles(spark, data_dir), "vin"))
    )
    is_training = F.col("sale_date") < learn_before
    training_df = features_df.filter(is_training).dropna(subset="price")
    scoring_df = features_df.filter(~is_training)
    if training_df.isEmpty():
        predictions = scoring_df.withColumn("predicted_price", F.lit(_UNINFORMED_PRICE))
    else:
        path = new_scratch_path(spark, "auction-price-model")
        fit_price_model(training_df).save(path)
        predictions = predict_prices(PipelineModel.load(path), scoring_df)
    return predictions.select("vin", "sale_date", "price", "predicted_price")


def ad_removal_model(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Train and save a model, then return each active ad's one-week removal probability and actual outcome."""
    snapshots = materialize(
        build_weekly_snapshots(ad_days(read_staged(spark, data_dir, LISTINGS)), today)
    )
    training_df = snapshots.filter(F.col("as_of") < today)
    scoring_df = snapshots.filter(F.col("as_of") == today)
    if training_df.isEmpty():
        predictions = scoring_df.withColumn("probability", F.lit(_UNINFORMED_CHANCE))
    else:
        path = new_scratch_path(spark, "ad-removal-model")
        fit_removal_model(training_df).save(path)
        predictions = predict_removals(LogisticRegressionModel.load(path), scoring_df)
    return predictions.select(*AD_KEYS, "removed", "probability")


def views_forecast(
    spark: SparkSession, data_dir: str, today: date = TODAY, days_ahead: int = 7
) -> DataFrame:
    """Forecast each ad's daily search views for the next ``days_ahead`` days and join the actual views."""
    observed = materialize(
        ad_days(read_staged(spark, data_dir, LISTINGS))
        .filter("srp >= 0")
        .select(*AD_KEYS, "report_day", "age", "srp")
    )
    actuals = observed.selectExpr(
        *AD_KEYS, "report_day AS forecast_day", "srp AS actual_srp"
    )
    forecast_with_actuals = forecast_views(observed, today, days_ahead).join(
        actuals, [*AD_KEYS, "forecast_day"], "left"
    )
    return forecast_with_actuals.select(*actuals.columns, "predicted_srp")


def infer_model_from_vin(
    spark: SparkSession, data_dir: str, learn_before: date = LEARN_BEFORE
) -> DataFrame:
    """Learn VIN decoding rules from vehicles created before ``learn_before`` and infer make and model for the rest."""
    is_training = F.col("make").isNotNull() & (
        F.col("date_created") < F.lit(learn_before)
    )
    profiles = read_profiles(spark, data_dir).select(
        "vin", "make", "model", is_training.alias("teaches")
    )
    reported_vins = (
        filter_valid_vins(read_staged(spark, data_dir, VIN_STATS))
        .select("vin")
        .distinct()
    )
    vehicles = materialize(profiles.join(reported_vins, "vin", "full"))
    scoring_df = vehicles.filter("teaches IS NOT TRUE").selectExpr(
        "vin", "make AS known_make", "model AS known_model"
    )
    return decode_vins(scoring_df, learn_rules(vehicles.filter("teaches")))


def dealer_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Cluster dealers into peer groups by inventory size and mean photos and detail views per ad."""
    dealer_features = (
        ad_days(read_staged(spark, data_dir, LISTINGS))
        .groupBy("dealer_id")
        .agg(
            F.expr("ln(count(DISTINCT classifiedadid)) AS log_ads"),
            F.expr("avg(coalesce(photos, 0)) AS mean_photos"),
            F.expr("avg(coalesce(vdp, 0)) AS mean_vdp"),
        )
    )
    return with_segments(
        dealer_features, ["log_ads", "mean_photos", "mean_vdp"], segments
    )
