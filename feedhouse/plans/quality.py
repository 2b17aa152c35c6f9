"""Data quality checks for the feeds and the warehouse."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.facts import filter_valid_vins, with_report_day
from feedhouse.feeds import (
    AUCTIONS,
    FEEDS,
    LISTING_DETAILS,
    LISTING_KEYS,
    LISTINGS,
    VIN_STATS,
    Feed,
)
from feedhouse.functions.casts import to_int
from feedhouse.functions.text import normalize_name
from feedhouse.functions.vin import vin_defect
from feedhouse.operators.collapse import (
    aggregate_by_key,
    first_non_null_aggs,
    collect_ordered_values,
    first_row_aggs,
    total,
)
from feedhouse.operators.columns import as_array, stack
from feedhouse.operators.joins import join_summary
from feedhouse.operators.spelling import find_spelling_corrections
from feedhouse.plans.context import create_scratch_warehouse, read_feed_vins
from feedhouse.session import run_concurrently
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.storage.scratch import materialize, new_scratch_path
from feedhouse.storage.table import Table
from feedhouse.warehouse.auctions import listing_key, reading_key
from feedhouse.warehouse.catalog import NAME_COLUMNS, with_normalized_names
from feedhouse.warehouse.quarantine import find_invalid_values, split_batches

# The make, model and year columns of the listing and auction feeds.
_VEHICLE_COLUMNS = {
    LISTINGS: ("vehiclemake", "vehiclemodel", "vehicleyear"),
    AUCTIONS: ("make_id", "model_id", "model_year"),
}


def quarantine_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed's valid batches, quarantine the rest, and return every value that failed validation."""
    warehouse = create_scratch_warehouse(spark, data_dir)

    def quarantine_feed(feed: Feed) -> DataFrame:
        staged = read_table(spark, data_dir, f"staged_{feed.name}")
        invalid_values = materialize(find_invalid_values(staged, feed.typed))
        valid_df, invalid_df = split_batches(
            staged, materialize(invalid_values.select("batch_id").distinct())
        )
        Table(spark, new_scratch_path(spark, f"sound-{feed.name}")).append(valid_df)
        batch_sizes = (
            warehouse.quarantine(feed)
            .append(invalid_df)
            .groupBy("batch_id")
            .agg(F.count("*").alias("batch_rows"))
        )
        return join_summary(invalid_values, batch_sizes, ["batch_id"]).select(
            F.lit(feed.name).alias("feed"),
            "row_id",
            "column_name",
            "batch_id",
            "raw_value",
            "expected",
            "batch_rows",
        )

    return stack(
        run_concurrently(
            spark, *[partial(quarantine_feed, feed) for feed in FEEDS.values()]
        )
    )


def first_dealer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve VIN-days reported by multiple dealers, and count the rows and views kept and dropped.

    The first dealer in the dealer list takes precedence. Unlisted dealers rank last, ordered by id.
    """
    dealers = read_table(spark, data_dir, "dealers").filter(
        F.col("feed") == VIN_STATS.name
    )
    dealer_ranks = dealers.groupBy("dealer_id").agg(
        F.min("dealer_seq").alias("dealer_seq")
    )
    per_dealer = (
        with_report_day(read_staged(spark, data_dir, VIN_STATS))
        .filter("vin IS NOT NULL")
        .groupBy("vin", "report_day", "dealer_id")
        .agg(F.count("*").alias("rows"), total(to_int("vdps")).alias("vdp"))
    )
    per_vin_day = aggregate_by_key(
        join_summary(per_dealer, dealer_ranks, ["dealer_id"], "left"),
        ["vin", "report_day"],
        F.expr(
            "min(struct(dealer_seq IS NULL, dealer_seq, dealer_id, rows, vdp)) AS winner"
        ),
        F.count("*").alias("dealer_count"),
        F.sum("rows").alias("rows"),
        F.sum("vdp").alias("vdp"),
    )
    return per_vin_day.filter("dealer_count > 1").selectExpr(
        "vin",
        "report_day",
        "winner.dealer_id AS winner_dealer_id",
        "dealer_count",
        "winner.rows AS kept_rows",
        "rows - winner.rows AS dropped_rows",
        "winner.vdp AS kept_vdp",
        "vdp - winner.vdp AS dropped_vdp",
    )


def auction_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting columns per batch and listing, with all candidate values for consolidation.

    Conflicts are detected by comparing each column's min and max. Only values of conflicting columns
    are collected into arrays, so heavily duplicated listings without conflicts need no extra memory.
    """
    auctions = read_staged(spark, data_dir, AUCTIONS)
    group_keys = ["batch_id", *LISTING_KEYS]
    conflict_checks = ", ".join(
        f"IF(min({name}) != max({name}), '{name}', NULL)" for name in LISTING_DETAILS
    )
    conflict_columns = F.expr(f"array_compact(array({conflict_checks})) AS disputed")
    conflicts = aggregate_by_key(
        auctions, group_keys, F.min("row_id").alias("first_row_id"), conflict_columns
    )
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in LISTING_DETAILS)
    return (
        join_summary(auctions, conflicts.filter("size(disputed) > 0"), group_keys)
        .withColumn("column_name", F.explode("disputed"))
        .withColumn("value", F.expr(f"CASE column_name {when_clauses} END"))
        .groupBy("first_row_id", "column_name", "batch_id", "vin")
        .agg(collect_ordered_values("value", "row_id").alias("all_values"))
        .selectExpr(
            "*",
            "size(array_distinct(all_values)) AS distinct_values",
            "all_values[0] AS kept_value",
        )
    )


def reconcile_staged_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged views with the warehouse, counting missing, extra, matching and mismatched records.

    Counts are per source and day. Both sides are deduplicated to the first row per source, VIN and day.
    """

    def read_staged_views(feed: Feed) -> DataFrame:
        df = with_report_day(read_staged(spark, data_dir, feed)).withColumnsRenamed(
            dict(feed.landing_names)
        )
        view_columns = {
            "source": F.lit(feed.name),
            "staged_vdp": to_int("vdp"),
            "staged_srp": to_int("srp"),
        }
        return df.withColumns(view_columns).select(
            "vin", F.col("report_day").alias("view_day"), "row_id", *view_columns
        )

    stored = read_table(spark, data_dir, "vehicle_views").withColumn(
        "view_day", F.expr("date(date_occurred)")
    )
    per_key = (
        stack(
            [
                read_staged_views(LISTINGS),
                read_staged_views(VIN_STATS),
                stored.filter("date_occurred IS NOT NULL"),
            ]
        )
        .filter("vin != ''")
        .groupBy("source", "view_day", "vin")
        .agg(
            F.expr("count(row_id) > 0 AS staged"),
            F.expr("count(id) > 0 AS stored"),
            *first_row_aggs(["staged_vdp", "staged_srp"], "row_id"),
            *first_row_aggs(["vdp", "srp"], "id"),
        )
        .withColumn("agree", F.expr("staged_vdp <=> vdp AND staged_srp <=> srp"))
    )
    return per_key.groupBy("source", "view_day").agg(
        F.expr("count_if(NOT stored) AS staged_only"),
        F.expr("count_if(NOT staged) AS stored_only"),
        F.expr("count_if(staged AND stored AND agree) AS same_counts"),
        F.expr("count_if(staged AND stored AND NOT agree) AS different_counts"),
    )


def _count_duplicate_keys(df: DataFrame, *key: Column | str) -> DataFrame:
    total_rows = total("count")
    return (
        df.groupBy(*key)
        .count()
        .agg(
            total_rows.alias("checked_rows"),
            (total_rows - F.count("*")).alias("offending_rows"),
        )
    )


def _count_foreign_key_violations(
    df: DataFrame, keys: list[str], parent_df: DataFrame, violation_sql: str
) -> DataFrame:
    """Count the rows matching ``violation_sql``, pre-aggregating by ``keys`` before joining on the first key."""
    key_counts = (
        df.groupBy(*keys)
        .count()
        .join(parent_df.withColumn("found", F.lit(True)), keys[0], "left")
    )
    return key_counts.agg(
        total("count").alias("checked_rows"),
        total(F.expr(f"IF({violation_sql}, count, 0)")).alias("offending_rows"),
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and foreign key violations, since the warehouse enforces neither constraint."""
    read = partial(read_table, spark, data_dir)
    makes = read("car_make")
    models = read("car_model")
    vehicles = read("vehicles")
    views = read("vehicle_views")
    auctions = read("auctions")
    model_makes = models.selectExpr("id_car_model AS model_id", "id_car_make")
    vins = vehicles.select("vin")
    is_orphan = "found IS NULL"
    checks = {
        "repeated_make": _count_duplicate_keys(makes, normalize_name("name")),
        "repeated_model": _count_duplicate_keys(
            models, "id_car_make", normalize_name("name")
        ),
        "repeated_vehicle": _count_duplicate_keys(vehicles, normalize_name("vin")),
        "repeated_view": _count_duplicate_keys(views, "vin", "source", "date_occurred"),
        "repeated_reading": _count_duplicate_keys(read("odometer"), *reading_key()),
        "repeated_auction": _count_duplicate_keys(auctions, *listing_key()),
        "model_without_make": _count_foreign_key_violations(
            models, ["id_car_make"], makes.select("id_car_make"), is_orphan
        ),
        "vehicle_without_model": _count_foreign_key_violations(
            vehicles, ["model_id"], model_makes, is_orphan
        ),
        "vehicle_wrong_make": _count_foreign_key_violations(
            vehicles, ["model_id", "make_id"], model_makes, "id_car_make != make_id"
        ),
        "view_without_vehicle": _count_foreign_key_violations(
            views, ["vin"], vins, is_orphan
        ),
        "auction_without_vehicle": _count_foreign_key_violations(
            auctions, ["vin"], vins, is_orphan
        ),
    }
    return stack(
        counts.select(F.lit(name).alias("check_name"), "*")
        for name, counts in checks.items()
    )


def _profile_columns(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return one profile row for every column, grouping by column index to keep shuffled rows small."""
    column_names = F.lit(list(feed.leaves))
    unpivoted = staged.select(
        F.posexplode(as_array(feed.leaves)).alias("place", "value")
    )
    frequencies = unpivoted.groupBy("place", "value").count()
    column_indices = staged.sparkSession.range(
        len(feed.leaves), numPartitions=1
    ).selectExpr("int(id) AS place")
    return (
        stack([frequencies, column_indices])
        .groupBy("place")
        .agg(
            total("count").alias("row_count"),
            total(F.expr("IF(value IS NULL, count, 0)")).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
            F.expr(
                "min(struct(-count AS negated_count, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
        .select(
            F.lit(feed.name).alias("feed"),
            F.get(column_names, "place").alias("column_name"),
            "row_count",
            "null_count",
            "distinct_count",
            "max_length",
            F.col("top.value").alias("top_value"),
            F.expr("coalesce(-top.negated_count, 0) AS top_count"),
        )
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the listing and auction feeds to detect drift in vendor data."""
    return stack(
        _profile_columns(read_staged(spark, data_dir, feed), feed)
        for feed in (LISTINGS, AUCTIONS)
    )


def vin_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed, placeholder and mistyped VINs, since all warehouse matching depends on the VIN."""
    count_columns = {
        "listing_rows": LISTINGS,
        "stats_rows": VIN_STATS,
        "auction_rows": AUCTIONS,
    }
    per_vin = (
        read_feed_vins(spark, data_dir)
        .groupBy("vin")
        .agg(
            *[
                F.count_if(F.col("feed") == feed.name).alias(name)
                for name, feed in count_columns.items()
            ]
        )
    )
    # A generator is not pushed below the aggregation, so the check runs once per VIN instead of once per row.
    defect = F.explode(F.array_compact(F.array(vin_defect(F.col("vin")))))
    return per_vin.select("vin", defect.alias("defect"), *count_columns)


def frequent_vins(
    spark: SparkSession, data_dir: str, min_share: float = 0.0025
) -> DataFrame:
    """Find likely placeholder VINs: those that account for at least ``min_share`` of a feed's rows.

    The counts are exact, since map-side aggregation of VINs is as cheap as building a sketch.
    """
    counts = (
        read_feed_vins(spark, data_dir)
        .groupBy("feed", "vin")
        .agg(F.count("*").alias("row_estimate"))
    )
    feed_totals = counts.groupBy("feed").agg(F.sum("row_estimate").alias("feed_rows"))
    return counts.join(F.broadcast(feed_totals), "feed").filter(
        F.col("row_estimate") >= min_share * F.col("feed_rows")
    )


def _read_vehicle_descriptions(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    """Read each (VIN, make, model, year) with its first ``row_id``, deduplicating before normalization."""
    make, model, year = _VEHICLE_COLUMNS[feed]
    deduplicated = (
        read_staged(spark, data_dir, feed)
        .groupBy("vin", make, model, year)
        .agg(F.min("row_id").alias("row_id"))
    )
    return with_normalized_names(deduplicated, make, model).select(
        "row_id", "vin", *NAME_COLUMNS, to_int(year).alias("year")
    )


def cross_feed_vehicle_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose listing and auction attributes conflict, making the stored values depend on load order."""
    attributes = (*NAME_COLUMNS, "year")
    feeds_by_prefix = {"listing": LISTINGS, "auction": AUCTIONS}
    descriptions = stack(
        _read_vehicle_descriptions(spark, data_dir, feed).withColumnsRenamed(
            {attr: f"{prefix}_{attr}" for attr in attributes}
        )
        for prefix, feed in feeds_by_prefix.items()
    )
    attribute_aggs = first_non_null_aggs(
        [f"{prefix}_{attr}" for prefix in feeds_by_prefix for attr in attributes],
        ["row_id"],
    )
    per_vin = aggregate_by_key(
        filter_valid_vins(descriptions), ["vin"], *attribute_aggs
    )
    conflict_checks = [
        F.expr(f"IF(listing_{attr} != auction_{attr}, '{attr}', NULL)")
        for attr in attributes
    ]
    return per_vin.withColumn(
        "conflicts", F.array_compact(F.array(*conflict_checks))
    ).filter("size(conflicts) > 0")


def model_spelling_candidates(
    spark: SparkSession, data_dir: str, min_frequency_ratio: int = 5
) -> DataFrame:
    """Suggest corrections for rare model spellings from more frequent ones of the same make at edit distance 1."""
    model_names = stack(
        with_normalized_names(read_staged(spark, data_dir, feed), make, model).select(
            *NAME_COLUMNS
        )
        for feed, (make, model, _) in _VEHICLE_COLUMNS.items()
    )
    spelling_counts = (
        model_names.dropna(subset=NAME_COLUMNS).groupBy(*NAME_COLUMNS).count()
    )
    return find_spelling_corrections(
        spelling_counts, "make", "model", min_frequency_ratio
    ).toDF(*NAME_COLUMNS, "row_count", "suggested_model", "suggested_rows")
