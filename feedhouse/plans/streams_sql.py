"""DuckDB SQL equivalents of the plans in :mod:`feedhouse.plans.streams`."""

from feedhouse.feeds import AUCTION_LEAF_COLUMNS, LISTING_KEYS
from feedhouse.plans.terms_sql import (
    DATED_LISTINGS,
    DATED_STATS,
    STAGED_LISTINGS,
    STAGED_AUCTIONS,
    STAGED_VIN_STATS,
    WAREHOUSE_CTES,
    first_non_null,
    integer,
    listing_load_ctes,
    total,
)

STREAM_LISTING_LOAD = f"""
    WITH {WAREHOUSE_CTES}, {listing_load_ctes(STAGED_LISTINGS)},
    gainers AS (SELECT vin FROM listed_new_vehicles UNION SELECT vin FROM listed_new_views WHERE vin IS NOT NULL)
    SELECT vin, vin IN (SELECT vin FROM listed_new_vehicles) AS vehicle_added, make, model, model_year,
        count(row_id) AS views_added, {total("vdp")} AS vdp_added
    FROM gainers LEFT JOIN listed_new_views USING (vin) LEFT JOIN listed_vehicles USING (vin)
    LEFT JOIN listed_catalog ON id_car_model = model_id
    GROUP BY vin, make, model, model_year"""

STREAM_VIN_STATS_HISTORY = f"""
    SELECT row_id, dealer_id, report_date, vin, vdps, srps FROM {STAGED_VIN_STATS}
    QUALIFY row_number() OVER (PARTITION BY dealer_id, report_date, vin ORDER BY row_id) = 1"""

STREAM_AUCTION_CONSOLIDATION = f"""
    SELECT min(row_id) AS first_row_id, count(*) AS reports, max(staged_at) AS last_staged_at,
        {", ".join(f"{first_non_null(name)} AS {name}" for name in AUCTION_LEAF_COLUMNS)}
    FROM {STAGED_AUCTIONS} GROUP BY {", ".join(LISTING_KEYS)}"""

STREAM_FEED_HEALTH = f"""
    SELECT feed, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(15 * range) AS span_start,
        count(*) AS answers,
        count(*) FILTER (WHERE status = 200) AS ok_answers, count(*) FILTER (WHERE status = 404) AS not_found,
        count(*) FILTER (WHERE status = 401) AS unauthorized, count(*) - count(status) AS no_answer,
        answers - ok_answers - not_found - unauthorized - no_answer AS other_answers,
        {total("strlen(body)")} AS body_bytes
    FROM feed_pages, range(4) GROUP BY feed, span_start"""

STREAM_DEALER_DAILY_VIEWS = f"""
    WITH sorted AS (
        SELECT *,
            NOT late AND row_number() OVER (PARTITION BY dealer_id, car, report_day, late ORDER BY row_id) = 1 AS counts
        FROM (SELECT *, CAST(staged_at AS DATE) - report_day > 3 AS late FROM {DATED_STATS} WHERE car IS NOT NULL))
    SELECT dealer_id, report_day, count(*) FILTER (WHERE counts) AS vin_count,
        {total(f"if(counts, {integer('vdps')}, 0)")} AS vdp, {total(f"if(counts, {integer('srps')}, 0)")} AS srp,
        count(*) FILTER (WHERE NOT counts AND NOT late) AS repeat_rows, count(*) FILTER (WHERE late) AS late_rows
    FROM sorted GROUP BY dealer_id, report_day"""

STREAM_CROSS_FEED_VIEWS = f"""
    SELECT l.row_id AS listing_row_id, s.row_id AS stats_row_id, l.dealer_id, l.car AS vin, l.report_day,
        {integer("detailviews")} AS listing_vdp, {integer("vdps")} AS stats_vdp
    FROM {DATED_LISTINGS} l LEFT JOIN {DATED_STATS} s
        ON s.dealer_id = l.dealer_id AND s.car = l.car AND s.report_day = l.report_day
        AND s.staged_at BETWEEN l.staged_at - INTERVAL 48 HOUR AND l.staged_at + INTERVAL 48 HOUR
    WHERE l.car IS NOT NULL"""

STREAM_PRICE_DROPS = f"""
    WITH priced AS MATERIALIZED (FROM {DATED_LISTINGS} WHERE classifiedadid IS NOT NULL AND price IS NOT NULL)
    SELECT row_id, dealer_id, classifiedadid, report_day, price, lag(report_day) OVER ad AS previous_day,
        lag(price) OVER ad AS previous_price
    FROM priced r
    WHERE NOT EXISTS (SELECT 1 FROM priced e WHERE e.dealer_id = r.dealer_id AND e.classifiedadid = r.classifiedadid
        AND e.row_id < r.row_id AND e.report_day >= r.report_day)
    WINDOW ad AS (PARTITION BY dealer_id, classifiedadid ORDER BY row_id)
    QUALIFY price <= 0.95 * previous_price"""
