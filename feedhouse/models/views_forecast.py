"""Forecast daily search views as the product of a per-ad baseline, a weekday effect and a decaying novelty effect."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.facts import AD_KEYS
from feedhouse.functions.dates import explode_date_range
from feedhouse.storage.scratch import materialize

# The novelty effect is a fitted combination of exponential decays with these time constants, in days.
_NOVELTY_DAYS = (4, 12, 36)


def _with_calendar_features(ads: DataFrame, date_col: str) -> DataFrame:
    age = f"greatest(unix_date({date_col}) - posted, 0)"
    weekdays = [f"double(weekday({date_col}) = {weekday})" for weekday in range(1, 7)]
    novelty = [f"exp(-{age} / {days})" for days in _NOVELTY_DAYS]
    return ads.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(weekdays + novelty)})"))
    )


def forecast_views(daily_views: DataFrame, today: date, days_ahead: int) -> DataFrame:
    """Return ``predicted_srp`` for each upcoming ``forecast_day``, for ads that have an ``srp`` on ``today``.

    ``daily_views`` must have one non-negative ``srp`` per ad and day; rows after ``today`` are ignored. Calendar
    effects are fitted across all ads. Each ad's baseline is its median residual, which is robust to spikes in
    bot traffic.
    """
    posted = F.expr("min(unix_date(report_day) - bigint(coalesce(age, 0)))").over(
        Window.partitionBy(*AD_KEYS)
    )
    observed = daily_views.filter(F.col("report_day") <= today)
    history = materialize(
        observed.select(
            *AD_KEYS,
            "report_day",
            F.log1p("srp").alias("label"),
            posted.alias("posted"),
        )
    )
    forecast_day = explode_date_range(
        today + timedelta(days=1), today + timedelta(days=days_ahead)
    ).alias("forecast_day")
    if history.isEmpty():
        return history.select(*AD_KEYS, forecast_day, F.lit(0.0).alias("predicted_srp"))

    train_df = _with_calendar_features(history, "report_day")
    calendar_model = LinearRegression(regParam=1e-4, standardization=False).fit(
        train_df
    )
    baselines = (
        calendar_model.transform(train_df)
        .groupBy(*AD_KEYS, "posted")
        .agg(
            F.expr("median(label - prediction) AS level"),
            F.max("report_day").alias("last_day"),
        )
        .filter(F.col("last_day") == today)
    )
    forecast = calendar_model.transform(
        _with_calendar_features(baselines.select("*", forecast_day), "forecast_day")
    )
    return forecast.selectExpr(
        *AD_KEYS,
        "forecast_day",
        "greatest(expm1(level + prediction), 0) AS predicted_srp",
    )
