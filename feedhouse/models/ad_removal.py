"""Predict the probability that an ad is removed within a week using logistic regression on engagement metrics."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.facts import AD_KEYS

HORIZON_DAYS = 7

# Smooth totals with pseudo-counts of typical traffic to avoid extreme values for new or low-traffic ads.
_FEATURES = (
    "log((vdp + 5) / (srp + 100))",
    "log((vdp + 1) / days)",
    "log((srp + 1) / days)",
    "log((contacts + 0.5) / (days + 3))",
    "log1p(greatest(coalesce(age, days), 0))",
)


def build_weekly_snapshots(ad_days: DataFrame, today: date) -> DataFrame:
    """Build snapshots of the ads that were live on ``today`` and on the same weekday of each earlier week.

    ``signals`` aggregates the ad's full history through the snapshot date. Only the ``removed`` label uses later
    data, looking ahead by ``HORIZON_DAYS``.
    """
    history_filter = "FILTER (WHERE days_on <= 0)"
    is_snapshot = (F.col("report_day") <= today) & (
        F.datediff(F.lit(today), "report_day") % HORIZON_DAYS == 0
    )
    snapshot_dates = ad_days.filter(is_snapshot).select(
        *AD_KEYS, F.col("report_day").alias("as_of")
    )
    return (
        ad_days.join(snapshot_dates, list(AD_KEYS))
        .withColumn("days_on", F.datediff("report_day", "as_of"))
        .filter(F.col("days_on") <= HORIZON_DAYS)
        .groupBy(*AD_KEYS, "as_of")
        .agg(
            F.expr("bool_or(days_on = 0 AND NOT deleted) AS live"),
            F.expr("bool_or(days_on > 0 AND deleted) AS removed"),
            F.expr("max(age) FILTER (WHERE days_on = 0) AS age"),
            F.expr(f"count(*) {history_filter} AS days"),
            *[
                F.expr(f"sum(greatest({name}, 0)) {history_filter} AS {name}")
                for name in ("srp", "vdp", "contacts")
            ],
        )
        .filter("live")
        .selectExpr(
            *AD_KEYS, "as_of", "removed", f"array({', '.join(_FEATURES)}) AS signals"
        )
    )


def _with_feature_vector(ads: DataFrame) -> DataFrame:
    return ads.withColumn("features", array_to_vector(F.col("signals")))


def fit_removal_model(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model on :func:`build_weekly_snapshots` rows. Their following week must be fully observed."""
    labelled = _with_feature_vector(train_df).withColumn(
        "label", F.col("removed").cast("double")
    )
    return LogisticRegression(family="binomial", regParam=1e-3, maxIter=50).fit(
        labelled
    )


def predict_removals(model: LogisticRegressionModel, ads: DataFrame) -> DataFrame:
    """Add the removal ``probability`` to rows from :func:`build_weekly_snapshots`."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(_with_feature_vector(ads)).select(
        *ads.columns, probability.alias("probability")
    )
