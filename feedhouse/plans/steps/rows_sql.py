"""DuckDB SQL equivalents of the steps in :mod:`feedhouse.plans.steps.rows`."""

from feedhouse.plans.ingest_sql import vin_stats_with_extras
from feedhouse.plans.terms_sql import (
    AUCTION_RECORDS,
    LISTING_RECORDS,
    STAGED_LISTINGS,
    PAGE_CTES,
    STAGED_AUCTIONS,
    RUN_TIME,
    STAGED_VIN_STATS,
    consolidated_auctions,
    normalize,
)

JSON_FIELDS = f"""
    WITH {PAGE_CTES}
    SELECT page_id, feed, CAST(CASE
        WHEN feed != 'auctions' AND json_type(document, path) = 'ARRAY' THEN json_array_length(document, path)
        WHEN feed = 'auctions' AND (document ->> '$.totalListings') IS NOT NULL
            THEN coalesce(json_array_length(document, path), 0) END AS INT) AS entries
    FROM documents"""

FLATTEN_AUCTION_LISTINGS = (
    f"WITH {PAGE_CTES} SELECT * EXCLUDE (row_id) FROM {AUCTION_RECORDS}"
)

FLATTEN_LISTING_METRICS = (
    f"WITH {PAGE_CTES} SELECT * EXCLUDE (row_id) FROM {LISTING_RECORDS}"
)

FLATTEN_VIN_STATS = vin_stats_with_extras("true")

FILTER_INCOMPLETE_ITEMS = f"""
    WITH {PAGE_CTES}
    SELECT page_id, "position", json_type(entry, '$.contactSummary') IS NOT DISTINCT FROM 'OBJECT' AS has_counts
    FROM records WHERE feed = 'listings' AND json_type(entry, '$.vehicleInfo') = 'OBJECT'"""

STAMP_LINEAGE = f"SELECT *, 'vin_stats' AS source, '2024-02-01 00:00:00' AS date_entered FROM {STAGED_VIN_STATS}"

RENAME_COLUMNS = f"SELECT * RENAME (report_date AS date_occurred, vdps AS vdp, srps AS srp) FROM {STAGED_VIN_STATS}"

SELECT_COLUMNS = f"""
    SELECT row_id, batch_id, vdps AS vdp, srps AS srp, source, vin, report_date AS date_occurred, date_entered
    FROM ({STAMP_LINEAGE})"""

REQUIRE_NOT_NULL = f"""
    SELECT first_row_id AS first_arrival, batch_id, vin, reading, sale_date AS date_taken
    FROM {consolidated_auctions(STAGED_AUCTIONS)} WHERE vin IS NOT NULL AND reading IS NOT NULL"""

AUDIT_COLUMNS = f"""
    SELECT {normalize("vehiclemake")} AS make, {normalize("vehiclemodel")} AS model, min(batch_id) AS batch_id,
        1 AS id_car_type, {RUN_TIME} AS date_created, {RUN_TIME} AS date_updated
    FROM {STAGED_LISTINGS} WHERE vehiclemake IS NOT NULL GROUP BY make, model"""

DROP_DUPLICATE_COLUMNS = """
    SELECT v.*, id_car_model, id_car_make, name, id_car_type FROM vehicles v
    JOIN car_model ON id_car_model = model_id"""

STRINGIFY_COLUMNS = """
    SELECT vin, CAST(reading AS VARCHAR) AS reading, CAST(date_taken AS VARCHAR) AS date_taken FROM odometer"""
