"""Backfill retail feeds: fetch the missing days for the listed dealers and load them into the warehouse."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.facts import with_report_day
from feedhouse.feeds import Feed
from feedhouse.operators.columns import stack
from feedhouse.sources.fetch import ASKED_FOR, get_pending_requests, fetch_missing
from feedhouse.sources.vendor_client import FetchPolicy, Transport
from feedhouse.sources.vendor_requests import plan_requests
from feedhouse.warehouse.loads import QUARANTINE
from feedhouse.warehouse.store import Run, Warehouse
from feedhouse.warehouse.sync import sync_feeds


def find_missing_requests(
    dealers: DataFrame,
    staged: Mapping[Feed, DataFrame],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the planned requests for each dealer and day that has no rows in the corresponding ``staged`` feed.

    All rows in a report share a date, so it is parsed once per dealer and date string instead of once per row.
    """
    reports = stack(
        df.select("dealer_id", "report_date")
        .distinct()
        .withColumn("feed", F.lit(feed.name))
        for feed, df in staged.items()
    )
    received = with_report_day(reports).selectExpr(
        "feed", "dealer_id", "report_day AS request_date"
    )
    planned = plan_requests(dealers, start_date, end_date).filter(
        F.col("feed").isin([feed.name for feed in staged])
    )
    return planned.join(received, ASKED_FOR, "left_anti")


def catch_up(
    warehouse: Warehouse,
    dealers: DataFrame,
    staged: Mapping[Feed, DataFrame],
    date_range: tuple[date, date],
    transport: Transport,
    policy: FetchPolicy,
    run: Run,
) -> DataFrame:
    """Fetch and sync the requests from :func:`find_missing_requests`, ordered by date and then dealer list position.

    If interrupted, the same call resumes without refetching stored pages. Returns each request with its
    ``outcome``, whether it was ``loaded``, and its ``vehicles_added`` and ``views_added``.
    """
    pages = warehouse.pages()
    missing_requests = find_missing_requests(dealers, staged, *date_range)
    synced = sync_feeds(
        warehouse,
        list(staged),
        fetch_missing(pages, missing_requests, transport, policy, run.name),
        run,
    )
    written_rows = stack(
        df.select(
            "batch_id", F.lit(table_name).alias("place"), *{"outcome"} & set(df.columns)
        )
        for outputs in synced.values()
        for table_name, df in outputs.items()
        if table_name in ("errors", QUARANTINE, "vehicles", "vehicle_views")
    )
    results = written_rows.groupBy("batch_id").agg(
        F.max("outcome").alias("outcome"),
        F.expr(f"NOT bool_or(place IN ('errors', '{QUARANTINE}')) AS loaded"),
        F.expr("count_if(place = 'vehicles') AS vehicles_added"),
        F.expr("count_if(place = 'vehicle_views') AS views_added"),
    )
    defaults = {"outcome": "ok", "loaded": True, "vehicles_added": 0, "views_added": 0}
    requests = get_pending_requests(pages, missing_requests, run.name)
    return requests.join(results, "batch_id", "left").drop("batch_id").fillna(defaults)
