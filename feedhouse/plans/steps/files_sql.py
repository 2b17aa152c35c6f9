"""DuckDB SQL equivalents of the jobs in :mod:`feedhouse.plans.steps.files`."""

from feedhouse.plans.steps.merges_sql import UNION_BY_NAME
from feedhouse.plans.steps.rows_sql import REQUIRE_NOT_NULL, SELECT_COLUMNS
from feedhouse.plans.terms_sql import (
    STAGED_AUCTIONS,
    STAGED_VIN_STATS,
    consolidated_auctions,
    week_start,
)

_AUCTION_KEY = "auction_id, auction_start_date, auction_end_date, vin, channel"

CSV_SINK = f"SELECT * EXCLUDE (staged_at) FROM {STAGED_AUCTIONS}"

CSV_SCAN = f"SELECT row_id, vdp, srp, source, vin, date_occurred, date_entered FROM ({UNION_BY_NAME})"

CONFORM_LANDING = CSV_SINK

LANDING_SINK = SELECT_COLUMNS

HISTORY_SINK = (
    f"SELECT min(row_id) AS row_id, {_AUCTION_KEY} FROM {STAGED_AUCTIONS} GROUP BY ALL"
)

ARCHIVE_STAGED_FILES = f"""
    SELECT * EXCLUDE (row_id, batch_id, staged_at) FROM {STAGED_AUCTIONS}
    QUALIFY row_number() OVER (PARTITION BY {_AUCTION_KEY} ORDER BY row_id) = 1"""

HISTORY_SCAN = f"""
    SELECT dealer_id, count(*) AS history_rows
    FROM (SELECT DISTINCT dealer_id, report_date, vin FROM {STAGED_VIN_STATS}) GROUP BY ALL"""

MERGE_AUDIT_COUNTS = f"""
    WITH numbered AS (
        SELECT *, CAST(dense_rank() OVER (ORDER BY {week_start("staged_at")}) AS INT) AS merge_no FROM {STAGED_AUCTIONS}),
    entries AS (SELECT {_AUCTION_KEY}, min(merge_no) AS entered FROM numbered GROUP BY ALL)
    SELECT merge_no, count(vin) FILTER (WHERE entered < merge_no) AS vins_before, count(vin) AS vins_after
    FROM (SELECT DISTINCT merge_no FROM numbered) JOIN entries ON entered <= merge_no GROUP BY merge_no"""

WAREHOUSE_APPEND = f"SELECT * FROM odometer UNION ALL SELECT vin, reading, date_taken FROM ({REQUIRE_NOT_NULL})"

TEMP_RELATION = f"""
    SELECT if(grouping(location) = 0, 'location', 'channel') AS facet, coalesce(location, sale_channel) AS name,
        count(*) AS listings
    FROM {consolidated_auctions(STAGED_AUCTIONS)} GROUP BY GROUPING SETS (location, sale_channel)"""

JDBC_QUERY_SCAN = """
    SELECT date_taken, CAST(count(*) AS INT) AS readings, max(reading) AS highest FROM odometer GROUP BY date_taken"""
