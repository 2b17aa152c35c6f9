"""Jobs that monitor vendor feeds for delivery delays, duplicate batches and field completeness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.facts import with_report_day
from feedhouse.feeds import FEEDS, Feed
from feedhouse.operators.columns import stack
from feedhouse.operators.joins import join_summary
from feedhouse.sources.tables import read_staged
from feedhouse.storage.scratch import materialize


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay in days between each report day and its first staged rows, per feed and dealer."""
    dealer_keys = ["feed", "dealer_id"]
    staged = stack(
        read_staged(spark, data_dir, feed).select(
            F.lit(name).alias("feed"), "dealer_id", "report_date", "staged_at"
        )
        for name, feed in FEEDS.items()
        if feed.per_dealer
    )
    delay = F.expr("datediff(date(min(staged_at)), report_day) AS delay")
    daily_delays = (
        with_report_day(staged).groupBy(*dealer_keys, "report_day").agg(delay)
    )
    return daily_delays.groupBy(*dealer_keys).agg(
        F.count("*").alias("days_delivered"),
        F.max("report_day").alias("last_day"),
        F.expr("count_if(delay > 0) AS late_days"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("longest_delay"),
    )


def _compute_batch_fingerprints(staged: DataFrame, feed: Feed) -> DataFrame:
    """Compute each batch's row count and an order-independent 128-bit fingerprint from sums of row hashes."""
    content_columns = (
        ["dealer_id", *feed.staged_columns] if feed.per_dealer else feed.staged_columns
    )
    # xxhash64 skips nulls, so without coalesce a value shifted into an adjacent null column would hash the same.
    hash_inputs = [f"coalesce({name}, '')" for name in content_columns] + [
        "to_json(extras)"
    ] * ("extras" in staged.columns)
    hash_sums = [
        f"sum(CAST(xxhash64({seed}, {', '.join(hash_inputs)}) AS decimal(28))) AS sum{seed}"
        for seed in (1, 2)
    ]
    batches = staged.groupBy(F.lit(feed.name).alias("feed"), "batch_id")
    return batches.agg(F.count("*").alias("batch_rows"), *map(F.expr, hash_sums))


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of earlier batches. Loading these would reinsert their rows with null keys."""
    fingerprint_keys = ["feed", "batch_rows", "sum1", "sum2"]
    batches = materialize(
        stack(
            _compute_batch_fingerprints(read_staged(spark, data_dir, feed), feed)
            for feed in FEEDS.values()
        )
    )
    originals = batches.groupBy(*fingerprint_keys).agg(
        F.min("batch_id").alias("original_batch_id")
    )
    duplicates = join_summary(batches, originals, fingerprint_keys).filter(
        "batch_id != original_batch_id"
    )
    return duplicates.select("feed", "batch_id", "original_batch_id", "batch_rows")


def _count_daily_non_nulls(staged: DataFrame, feed: Feed) -> DataFrame:
    non_null_counts = [F.expr(f"count({name}) AS {name}") for name in feed.leaves]
    daily_counts = staged.groupBy(F.expr("date(staged_at) AS staged_day")).agg(
        F.count("*").alias("day_rows"), *non_null_counts
    )
    per_column = daily_counts.unpivot(
        ["staged_day", "day_rows"], list(feed.leaves), "column_name", "filled_rows"
    )
    return per_column.withColumn("feed", F.lit(feed.name))


def feed_field_drift(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Compare each field's daily non-null rate with a trailing baseline to detect vendor changes early.

    ``z_score`` is the difference between the two rates in standard errors. It is null if the pooled rate is 0 or 1.
    """
    daily_counts = stack(
        _count_daily_non_nulls(read_staged(spark, data_dir, feed), feed)
        for feed in FEEDS.values()
    )
    baseline_window = (
        Window.partitionBy("feed", "column_name")
        .orderBy(F.unix_date("staged_day"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline_columns = {
        "usual_rows": F.sum("day_rows").over(baseline_window),
        "usual_filled": F.sum("filled_rows").over(baseline_window),
    }
    pooled_rate = F.expr("(filled_rows + usual_filled) / (day_rows + usual_rows)")
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * F.expr("1 / day_rows + 1 / usual_rows")
    )
    daily_rate = F.expr("filled_rows / day_rows")
    baseline_rate = F.expr("usual_filled / usual_rows")
    with_baseline = daily_counts.withColumns(baseline_columns).filter(
        "usual_rows IS NOT NULL"
    )
    return with_baseline.select(
        "feed",
        "column_name",
        "staged_day",
        "day_rows",
        daily_rate.alias("filled_share"),
        baseline_rate.alias("usual_share"),
        F.try_divide(daily_rate - baseline_rate, standard_error).alias("z_score"),
    )
