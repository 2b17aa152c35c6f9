"""Load a feed's landing rows into the warehouse tables, processing multiple batches at once."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.feeds import AUCTIONS, LISTINGS, VIN_STATS, Feed
from feedhouse.operators.columns import stack
from feedhouse.session import in_background, once
from feedhouse.storage.scratch import materialize, temporary_tables
from feedhouse.warehouse.auctions import (
    consolidate_listings,
    get_new_auctions,
    get_new_readings,
)
from feedhouse.warehouse.catalog import (
    NAME_COLUMNS,
    CatalogAdditions,
    plan_catalog_additions,
    with_normalized_names,
)
from feedhouse.warehouse.quarantine import split_batches, find_invalid_batches
from feedhouse.warehouse.store import Run, Warehouse
from feedhouse.warehouse.vehicles import (
    auctioned_vehicles,
    first_ads,
    first_listings,
    listed_vehicles,
    deduplicate_ads,
)
from feedhouse.warehouse.views import get_new_views, get_reported_days, extract_views

# Target tables for each feed, in write order.
TARGET_TABLES = {
    LISTINGS: ("car_make", "car_model", "vehicles", "vehicle_views"),
    VIN_STATS: ("vehicle_views",),
    AUCTIONS: ("odometer", "car_make", "car_model", "vehicles", "auctions"),
}

_TABLE_DEPENDENCIES = {"car_model": ["car_make"], "vehicles": ["car_make", "car_model"]}

QUARANTINE = "quarantine"

_LOG_COLUMNS = {
    "odometer": "readings_added",
    "car_make": "makes_added",
    "car_model": "models_added",
    "vehicles": "vehicles_added",
    "vehicle_views": "views_added",
    "auctions": "auctions_added",
}


class PreparedBatches(NamedTuple):
    """A feed's prepared landing data, independent of warehouse state. Fields that do not apply are None.

    ``unsound`` holds the rows to quarantine. Valid batches provide ``cars`` (ads or consolidated auction listings)
    and typed ``views``. ``days`` optionally holds the precomputed dates of those views.
    """

    unsound: DataFrame
    cars: DataFrame | None = None
    views: DataFrame | None = None
    days: DataFrame | None = None


def _prepare_batches(feed: Feed, landing: DataFrame, run: Run) -> PreparedBatches:
    valid_df, invalid_df = split_batches(
        landing, find_invalid_batches(landing, feed.landing_types)
    )
    if feed is AUCTIONS:
        return PreparedBatches(
            invalid_df, cars=materialize(consolidate_listings(valid_df, run))
        )
    return PreparedBatches(
        invalid_df,
        cars=valid_df if feed is LISTINGS else None,
        views=extract_views(valid_df, feed),
    )


def _materialize_batches(feed: Feed, landing: DataFrame, run: Run) -> PreparedBatches:
    batches = _prepare_batches(feed, landing, run)
    invalid_df = materialize(batches.unsound)
    if feed is AUCTIONS:
        return PreparedBatches(invalid_df, batches.cars)
    ads_df = materialize(deduplicate_ads(batches.cars)) if feed is LISTINGS else None
    views_df = materialize(batches.views)
    return PreparedBatches(
        invalid_df, ads_df, views_df, materialize(get_reported_days(views_df))
    )


def prepare_feeds(
    spark: SparkSession, landing_dfs: Mapping[Feed, DataFrame], run: Run
) -> dict[Feed, PreparedBatches]:
    """Validate, cast and consolidate landing rows once, for reuse by loads with the same timestamp as ``run``.

    The result is materialized in scratch storage. Pass it in place of the landing rows to avoid rereading them.
    """
    with in_background(spark) as submit:
        futures = {
            feed: submit(_materialize_batches, feed, landing, run)
            for feed, landing in landing_dfs.items()
        }
    return {feed: future.result() for feed, future in futures.items()}


def _resolve_target_tables(feed: Feed, tables: Collection[str] | None) -> list[str]:
    """Return the requested tables and the dimension tables they reference, in write order."""
    if tables is None:
        return list(TARGET_TABLES[feed])
    if not set(tables) <= set(TARGET_TABLES[feed]):
        raise ValueError(
            f"the {feed.name} feed loads only {', '.join(TARGET_TABLES[feed])}"
        )
    required = {
        *tables,
        *(
            dimension
            for table in tables
            for dimension in _TABLE_DEPENDENCIES.get(table, ())
        ),
    }
    return [table for table in TARGET_TABLES[feed] if table in required]


def _plan_inserts(
    warehouse: Warehouse, feed: Feed, batches: PreparedBatches, run: Run
) -> dict[str, Callable[[], DataFrame]]:
    """Map each table to a callable that computes the rows to insert from the feed's valid batches."""

    @once
    def plan_catalog() -> CatalogAdditions:
        normalized_df = with_normalized_names(
            batches.cars,
            *(NAME_COLUMNS if feed is AUCTIONS else ["vehiclemake", "vehiclemodel"]),
        )
        additions = plan_catalog_additions(
            normalized_df,
            *[
                warehouse[table].read()
                for table in ("car_make", "car_model", "vehicles")
            ],
            run,
        )
        for table in ("car_make", "car_model"):
            if (
                warehouse[table].has_write(run.label(feed))
                and not getattr(additions, table).isEmpty()
            ):
                raise ValueError(
                    f"run {run.name} loaded {table} from other rows; use a new run name for these"
                )
        return additions

    get_first_seen, build_vehicles = (
        (first_listings, auctioned_vehicles)
        if feed is AUCTIONS
        else (first_ads, listed_vehicles)
    )
    return {
        "car_make": lambda: plan_catalog().car_make,
        "car_model": lambda: plan_catalog().car_model,
        "vehicles": lambda: build_vehicles(
            get_first_seen(batches.cars, warehouse["vehicles"].read()),
            plan_catalog().ids,
            run,
        ),
        "vehicle_views": lambda: get_new_views(
            batches.views, feed, warehouse["vehicle_views"], batches.days
        ),
        "odometer": lambda: get_new_readings(
            batches.cars, warehouse["odometer"].read()
        ),
        "auctions": lambda: get_new_auctions(batches.cars, warehouse["auctions"], run),
    }


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    landing: DataFrame | PreparedBatches,
    run: Run,
    tables: Collection[str] | None = None,
    after: Collection[Future] = (),
) -> dict[str, DataFrame]:
    """Append new records from a feed's valid batches and quarantine invalid batches in full.

    Equivalent to loading the batches sequentially in ``batch_id`` order. Existing rows are never updated.
    ``tables`` restricts the load to a subset of the feed's targets. No table is read until the upstream loads in
    ``after`` have finished. Use :func:`prepare_feeds` first if the same rows will be loaded more than once.

    Files are staged concurrently and committed in ``TARGET_TABLES`` order. Each append is atomic and labeled
    with the run name, so retrying the same call resumes a failed load. Returns the rows the run has written
    to each table, including ``quarantine``.
    """
    targets = _resolve_target_tables(feed, tables)
    label = run.label(feed)
    with temporary_tables(warehouse.spark), in_background(warehouse.spark) as submit:
        batches = (
            landing
            if isinstance(landing, PreparedBatches)
            else _prepare_batches(feed, landing, run)
        )
        quarantine_future = submit(
            warehouse.quarantine(feed).append_once, label, lambda: batches.unsound
        )
        for dependency in after:
            dependency.result()
        insert_plan = _plan_inserts(warehouse, feed, batches, run)
        futures = {
            table: submit(warehouse[table].draft_once, label, insert_plan[table])
            for table in targets
        }
        written_dfs = {}
        for table, future in futures.items():
            commit = future.result()
            written_dfs[table] = commit()
        return written_dfs | {QUARANTINE: quarantine_future.result()}


def load_feeds(
    warehouse: Warehouse,
    landing_by_feed: Mapping[Feed, DataFrame | PreparedBatches],
    run: Run,
) -> dict[Feed, dict[str, DataFrame]]:
    """Run :func:`load_feed` for multiple feeds, with each load seeing the writes of earlier ones.

    A load waits only for earlier loads that share a target table.
    """
    futures: dict[Feed, Future] = {}
    with in_background(warehouse.spark) as submit:
        for feed, landing in landing_by_feed.items():
            dependencies = [
                future
                for other, future in futures.items()
                if set(TARGET_TABLES[other]) & set(TARGET_TABLES[feed])
            ]
            futures[feed] = submit(
                load_feed, warehouse, feed, landing, run, after=dependencies
            )
    return {feed: future.result() for feed, future in futures.items()}


def log_batches(
    warehouse: Warehouse,
    feed: Feed,
    landing: DataFrame,
    written_dfs: dict[str, DataFrame],
    run: Run,
) -> DataFrame:
    """Write and return one log row per batch, counting the rows written by a completed :func:`load_feed`."""
    tagged_df = stack(
        df.select("batch_id", F.lit(table).alias("place"))
        for table, df in {"landing": landing, **written_dfs}.items()
    )
    log_df = tagged_df.groupBy("batch_id").agg(
        F.expr(f"IF(bool_or(place = '{QUARANTINE}'), 'rejected', 'loaded') AS status"),
        F.expr("count_if(place = 'landing') AS rows_in"),
        *[
            F.expr(f"count_if(place = '{table}') AS {_LOG_COLUMNS[table]}")
            for table in TARGET_TABLES[feed]
        ],
    )
    return warehouse.batch_log(feed).append_once(run.label(feed), lambda: log_df)
