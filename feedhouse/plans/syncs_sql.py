"""DuckDB SQL equivalents of the plans in :mod:`feedhouse.plans.syncs`."""

from feedhouse.feeds import LISTING_LEAF_COLUMNS
from feedhouse.plans.terms_sql import (
    AUCTION_RECORDS,
    LISTING_RECORDS,
    PAGE_CTES,
    STATS_RECORDS,
    WAREHOUSE_CTES,
    added_views,
    auction_load_ctes,
    listing_load_ctes,
)

SYNC_LISTING_FEED = f"""
    WITH {PAGE_CTES}, {WAREHOUSE_CTES}, {listing_load_ctes(LISTING_RECORDS)}
    SELECT page_id, "position", vin, date_occurred, vdp, srp, make, model, model_year
    FROM listed_new_views LEFT JOIN listed_vehicles USING (vin) LEFT JOIN listed_catalog ON id_car_model = model_id"""

SYNC_VIN_STATS_FEED = f"""
    WITH {PAGE_CTES}
    SELECT page_id, "position", vdp, srp, source, vin, date_occurred, date_created
    FROM {added_views(STATS_RECORDS, "vin_stats")}"""

SYNC_AUCTIONS_TO_LANDING = (
    f"WITH {PAGE_CTES} SELECT * EXCLUDE (row_id, batch_id) FROM {AUCTION_RECORDS}"
)

SYNC_AUCTION_FEED = f"""
    WITH {PAGE_CTES}, {WAREHOUSE_CTES}, {auction_load_ctes(AUCTION_RECORDS)}
    SELECT * EXCLUDE (batch_id),
        (SELECT max(reading) FROM (FROM odometer UNION ALL BY NAME FROM sold_new_readings) o
            WHERE o.vin = a.vin AND o.date_taken = a.sale_date) AS reading,
        (SELECT model_year FROM sold_vehicles v WHERE v.vin = a.vin) AS model_year
    FROM sold_new_auctions a"""


def _rows_added_sql(
    feed: str, records_sql: str, history_key: str, **new_rows_by_table: str
) -> str:
    targets = {
        "errors": f"requests WHERE feed = '{feed}' AND outcome != 'ok'",
        "landing": records_sql,
        "history": f"(SELECT DISTINCT {history_key} FROM {records_sql})",
        **new_rows_by_table,
    }
    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, '{target}' AS target, count(*) AS rows_added FROM {relation}"
        for target, relation in targets.items()
    )


_ADDED_BY_LISTINGS = _rows_added_sql(
    "listings",
    LISTING_RECORDS,
    ", ".join(("dealer_id", "report_date", *LISTING_LEAF_COLUMNS)),
    car_make="listed_new_makes",
    car_model="listed_new_models",
    vehicles="listed_new_vehicles",
    vehicle_views="listed_new_views",
)
_ADDED_BY_STATS = _rows_added_sql(
    "vin_stats",
    STATS_RECORDS,
    "dealer_id, report_date, vin",
    vehicle_views=added_views(STATS_RECORDS, "vin_stats"),
)
_ADDED_BY_AUCTIONS = _rows_added_sql(
    "auctions",
    AUCTION_RECORDS,
    "auction_id, auction_start_date, auction_end_date, vin, channel",
    odometer="sold_new_readings",
    car_make="sold_new_makes",
    car_model="sold_new_models",
    vehicles="sold_new_vehicles",
    auctions="sold_new_auctions",
)

SYNC_ALL_FEEDS = f"""
    WITH {PAGE_CTES}, {WAREHOUSE_CTES}, {listing_load_ctes(LISTING_RECORDS)}, {auction_load_ctes(AUCTION_RECORDS, before="listed")}
    {_ADDED_BY_LISTINGS} UNION ALL {_ADDED_BY_STATS} UNION ALL {_ADDED_BY_AUCTIONS}"""
