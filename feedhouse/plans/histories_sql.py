"""DuckDB SQL equivalents of the jobs in :mod:`feedhouse.plans.histories`."""

from feedhouse.feeds import LISTING_LEAF_COLUMNS
from feedhouse.plans.terms_sql import STAGED_BY_FEED, STAGED_VIN_STATS

_DEDUP_KEYS = {
    "listings": ", ".join(("dealer_id", "report_date", *LISTING_LEAF_COLUMNS)),
    "vin_stats": "dealer_id, report_date, vin",
    "auctions": "auction_id, auction_start_date, auction_end_date, vin, channel",
}


def _history_sql(feed: str) -> str:
    return f"""(SELECT * EXCLUDE (batch_id, staged_at) FROM {STAGED_BY_FEED[feed]}
        QUALIFY row_number() OVER (PARTITION BY {_DEDUP_KEYS[feed]} ORDER BY staged_at >= DATE '2024-01-15', row_id) = 1)"""


MERGE_VIN_STATS_HISTORY = f"SELECT * EXCLUDE (extras) FROM {_history_sql('vin_stats')}"

MERGE_LISTING_HISTORY = f"SELECT * FROM {_history_sql('listings')}"

MERGE_AUCTION_HISTORY = f"SELECT * FROM {_history_sql('auctions')}"

WIDEN_HISTORY_COLUMNS = f"""
    WITH history AS {_history_sql("vin_stats")},
    cells AS (
        SELECT row_id, dealer_id, lower(extra.field_name) AS column_name, extra.field_value AS text
        FROM (SELECT *, unnest(extras) AS extra, generate_subscripts(extras, 1) AS place FROM {STAGED_VIN_STATS})
        QUALIFY row_number() OVER (PARTITION BY row_id, column_name ORDER BY place) = 1)
    SELECT dealer_id, column_name, (SELECT count(*) FROM history h WHERE h.dealer_id = c.dealer_id) AS history_rows,
        count(*) FILTER (WHERE text != '' AND row_id IN (SELECT row_id FROM history)) AS filled_rows
    FROM cells c
    WHERE column_name NOT IN
        ('', 'row_id', 'batch_id', 'staged_at', 'dealer_id', 'report_date', 'vin', 'vdps', 'srps', 'extras')
    GROUP BY dealer_id, column_name"""


def _merge_status_sql(feed: str, dealer_expr: str) -> str:
    return f"""SELECT '{feed}' AS feed, {dealer_expr} AS dealer_id, batch_id, vin,
        row_number() OVER (PARTITION BY {_DEDUP_KEYS[feed]} ORDER BY batch_id) = 1 AS is_new FROM {STAGED_BY_FEED[feed]}"""


HISTORY_MERGE_AUDIT = f"""
    WITH batches AS (
        SELECT feed, dealer_id, batch_id, count(*) AS rows_in, count(*) FILTER (WHERE is_new) AS rows_added,
            count(vin) FILTER (WHERE is_new) AS vins
        FROM ({_merge_status_sql("listings", "dealer_id")} UNION ALL {_merge_status_sql("vin_stats", "dealer_id")}
            UNION ALL {_merge_status_sql("auctions", "''")})
        GROUP BY ALL)
    SELECT * EXCLUDE (vins), CAST(sum(vins) OVER so_far - vins AS BIGINT) AS vins_before,
        CAST(sum(vins) OVER so_far AS BIGINT) AS vins_after
    FROM batches WINDOW so_far AS (PARTITION BY feed, dealer_id ORDER BY batch_id)"""
