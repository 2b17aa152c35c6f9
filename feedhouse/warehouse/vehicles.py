"""Vehicles: one row per VIN, written by whichever feed sees the car first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.feeds import arrival_order_columns
from feedhouse.functions.casts import to_int
from feedhouse.functions.vin import proper_vin
from feedhouse.operators.collapse import (
    aggregate_by_key,
    min_order_key,
    first_non_null_aggs,
    max_aggs,
)
from feedhouse.operators.columns import stack
from feedhouse.operators.joins import filter_first_inserts, join_summary
from feedhouse.storage.scratch import materialize
from feedhouse.storage.table import Table
from feedhouse.warehouse.auctions import WAREHOUSE_COLUMN_MAPPING
from feedhouse.warehouse.catalog import NAME_COLUMNS, with_normalized_names
from feedhouse.warehouse.store import Run

DESCRIPTION_COLUMNS = (
    "engine_description",
    "exterior_color",
    "fuel_type",
    "int_upholstery",
    "interior_color",
    "transmission",
)
FLAG_COLUMNS = ("has_air_conditioner", "prior_paint")
DATED_ATTRIBUTES = ("frame_damage", "salvage_title", "model_year")

_AD_ATTRIBUTES = ("vehiclemake", "vehiclemodel", "vehicleyear")
_ID_COLUMN_MAPPING = {"id_car_make": "make_id", "id_car_model": "model_id"}


def _find_existing_vins(stored: DataFrame, batch: DataFrame, key: Column) -> DataFrame:
    """The stored VINs that a stored batch has too. While that is small it is broadcast, and no vehicle is shuffled."""
    return stored.select("vin").join(
        batch.select(key.alias("wanted")).distinct(),
        key == F.col("wanted"),
        "left_semi",
    )


def deduplicate_ads(landing: DataFrame) -> DataFrame:
    """The few ads, cut down to VIN, make, model and year, that add the same makes, models and vehicles as all do.

    A car is listed day after day in the same words, and only the first such row of the earliest batch can count.
    Rows with a gap all stay, since others in their batch may fill it.
    """
    place = ["batch_id", *arrival_order_columns(landing)]
    has_gap = F.expr(
        " OR ".join(
            f"{name} IS NULL" for name in ("vehiclemake", "vehiclemodel", *place)
        )
    )
    ads = landing.withColumn("kept_apart", F.when(has_gap, F.struct(*place)))
    firsts = aggregate_by_key(
        ads, ["vin", *_AD_ATTRIBUTES, "kept_apart"], min_order_key(place).alias("place")
    )
    return firsts.select("place.*", "vin", *_AD_ATTRIBUTES)


def first_ads(landing: DataFrame, stored: DataFrame) -> DataFrame:
    """For each VIN that is not stored, spelled exactly so, its rows in the first batch that names make and model.

    A row that names both settles its batch alone, so only the others are shuffled by VIN and batch. The new VINs are
    stored so that their size is known: while they are few, no ad is shuffled to meet them.
    """
    ads = landing.filter("vin IS NOT NULL")
    is_named = F.expr("vehiclemake IS NOT NULL AND vehiclemodel IS NOT NULL")
    names_both = F.expr(
        "count(vehiclemake) > 0 AND count(vehiclemodel) > 0 AS names_both"
    )
    in_parts = (
        ads.filter(~is_named)
        .groupBy("vin", "batch_id")
        .agg(names_both)
        .filter("names_both")
    )
    naming = stack(
        rows.select("vin", "batch_id") for rows in (ads.filter(is_named), in_parts)
    )
    firsts = materialize(naming.groupBy("vin").agg(F.min("batch_id").alias("batch_id")))
    newcomers = materialize(
        firsts.join(
            _find_existing_vins(stored, firsts, F.col("vin")), "vin", "left_anti"
        )
    )
    return join_summary(landing, newcomers, ["vin", "batch_id"], "left_semi")


def listed_vehicles(ads: DataFrame, ids: DataFrame, run: Run) -> DataFrame:
    """The ``vehicles`` rows for :func:`first_ads`, which fill each other's gaps, with the catalog's ``ids``."""
    described = aggregate_by_key(
        ads,
        ["vin", "batch_id"],
        *first_non_null_aggs(_AD_ATTRIBUTES, arrival_order_columns(ads)),
    )
    return (
        with_normalized_names(described, "vehiclemake", "vehiclemodel")
        .join(ids.withColumnsRenamed(_ID_COLUMN_MAPPING), NAME_COLUMNS)
        .withColumns(
            {
                "model_year": to_int("vehicleyear"),
                **run.stamp("date_created", "date_updated"),
            }
        )
        .drop(*_AD_ATTRIBUTES)
    )


def first_listings(listings: DataFrame, stored: DataFrame) -> DataFrame:
    """For each VIN that is not stored in any case, the auction listings of the first batch that names its model."""
    named = listings.dropna(subset=["vin", *NAME_COLUMNS])
    key = F.upper("vin")
    return filter_first_inserts(
        named, [key], "batch_id", _find_existing_vins(stored, named, key)
    )


def extract_vehicle_attributes(listings: DataFrame, ids: DataFrame) -> DataFrame:
    """What each auction listing says about its car, with the catalog's ``ids``; unknown models drop out."""
    facts = with_normalized_names(listings, *NAME_COLUMNS).select(
        "batch_id",
        "vin",
        *NAME_COLUMNS,
        *DESCRIPTION_COLUMNS,
        *FLAG_COLUMNS,
        *DATED_ATTRIBUTES,
    )
    return facts.join(ids.withColumnsRenamed(_ID_COLUMN_MAPPING), NAME_COLUMNS)


def auctioned_vehicles(listings: DataFrame, ids: DataFrame, run: Run) -> DataFrame:
    """The ``vehicles`` rows for :func:`first_listings`, with the greatest value of each column.

    Make and model are taken together, so that they always belong to one catalog entry.
    """
    entry = F.max(F.struct("model_id", "make_id", *NAME_COLUMNS)).alias("entry")
    facts = max_aggs(DESCRIPTION_COLUMNS + FLAG_COLUMNS + DATED_ATTRIBUTES)
    vehicles = aggregate_by_key(
        extract_vehicle_attributes(listings, ids), ["vin", "batch_id"], entry, *facts
    )
    return (
        vehicles.select("*", "entry.*")
        .drop("entry")
        .withColumns(run.stamp("date_created", "date_updated"))
    )


def fill_descriptions(vehicles: Table, reports: DataFrame, run: Run) -> DataFrame:
    """Fill the missing descriptions of stored vehicles from auction reports with the same proper VIN.

    A stored value is never overwritten. Returns the vehicles that gained one, with ``columns_filled``.
    Only these are written.
    """
    stored = vehicles.read()
    per_car = reports.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING).withColumn(
        "car", proper_vin("vin")
    )
    firsts = aggregate_by_key(
        per_car,
        ["car"],
        *first_non_null_aggs(DESCRIPTION_COLUMNS, arrival_order_columns(reports)),
    )
    reported = firsts.select("car", F.struct(*DESCRIPTION_COLUMNS).alias("reported"))
    has_gap = " OR ".join(f"{name} IS NULL" for name in DESCRIPTION_COLUMNS)
    incomplete = (
        stored.filter(has_gap)
        .withColumn("car", proper_vin("vin"))
        .filter("car IS NOT NULL")
    )
    gains = " + ".join(
        f"int({name} IS NULL AND reported.{name} IS NOT NULL)"
        for name in DESCRIPTION_COLUMNS
    )
    filled = materialize(
        join_summary(incomplete, reported, ["car"])
        .withColumn("columns_filled", F.expr(gains))
        .filter("columns_filled > 0")
        .withColumns(
            {name: F.coalesce(name, f"reported.{name}") for name in DESCRIPTION_COLUMNS}
            | run.stamp("date_updated")
        )
        .drop("car", "reported")
    )
    if not filled.isEmpty():
        vehicles.upsert(filled.drop("columns_filled"))
    return filled
