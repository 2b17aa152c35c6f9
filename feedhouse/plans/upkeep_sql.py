"""DuckDB SQL queries that reproduce the results of :mod:`feedhouse.plans.upkeep`."""

from feedhouse.plans.terms_sql import (
    DATED_LISTINGS,
    DATED_STATS,
    JANUARY,
    PAGE_CTES,
    STAGED_AUCTIONS,
    RUN_TIME,
    STAGED_VIN_STATS,
    day,
    format_each,
    first_non_null,
    integer,
    valid_vin,
    valid_batch_rows,
)

UPSERT_VIEW_CORRECTIONS = f"""
    WITH latest AS (
        SELECT row_id, vin, CAST({day("report_date")} AS TIMESTAMP) AS date_occurred,
            {integer("vdps")} AS vdp, {integer("srps")} AS srp
        FROM {valid_batch_rows(STAGED_VIN_STATS, "vin_stats")} WHERE vin IS NOT NULL AND date_occurred IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vin, date_occurred ORDER BY row_id DESC) = 1)
    SELECT row_id, id, CASE WHEN id IS NULL THEN 'insert' ELSE 'update' END AS change_kind, r.vin, r.date_occurred,
        v.vdp AS old_vdp, v.srp AS old_srp, coalesce(r.vdp, v.vdp) AS vdp, coalesce(r.srp, v.srp) AS srp
    FROM latest r
    LEFT JOIN vehicle_views v ON v.source = 'vin_stats' AND v.vin = r.vin AND v.date_occurred = r.date_occurred
    WHERE id IS NULL OR coalesce(r.vdp, v.vdp) IS DISTINCT FROM v.vdp
        OR coalesce(r.srp, v.srp) IS DISTINCT FROM v.srp"""

_ENRICHMENT_SOURCE_COLUMNS = {
    "engine_description": "engine",
    "exterior_color": "exterior_color",
    "fuel_type": "fuel_type",
    "int_upholstery": "interior_type",
    "interior_color": "interior_color",
    "transmission": "transmission",
}

ENRICH_VEHICLES = f"""
    WITH reported AS (
        SELECT {valid_vin("vin")} AS car,
            {", ".join(f"{first_non_null(source)} AS {target}" for target, source in _ENRICHMENT_SOURCE_COLUMNS.items())}
        FROM {STAGED_AUCTIONS} GROUP BY car)
    SELECT v.vin, {format_each("coalesce(v.{0}, r.{0}) AS {0}", _ENRICHMENT_SOURCE_COLUMNS)},
        {format_each("CAST(v.{0} IS NULL AND r.{0} IS NOT NULL AS INT)", _ENRICHMENT_SOURCE_COLUMNS, " + ")} AS columns_filled,
        {RUN_TIME} AS date_updated
    FROM vehicles v JOIN reported r ON r.car = {valid_vin("v.vin")} WHERE columns_filled > 0"""

CURRENT_INVENTORY_UPSERT = f"""
    SELECT dealer_id, classifiedadid, row_id, vin, price,
        min(report_day) OVER (PARTITION BY dealer_id, classifiedadid) AS first_day, report_day AS last_day
    FROM {DATED_LISTINGS} WHERE classifiedadid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dealer_id, classifiedadid ORDER BY report_day DESC, row_id) = 1
        AND NOT deleted"""

BACKFILL_PLAN = f"""
    WITH {PAGE_CTES},
    missing AS (
        SELECT feed, dealer_id, day FROM dealers, {JANUARY} WHERE feed IN ('listings', 'vin_stats')
        EXCEPT SELECT 'listings', dealer_id, report_day FROM {DATED_LISTINGS}
        EXCEPT SELECT 'vin_stats', dealer_id, report_day FROM {DATED_STATS}
        EXCEPT SELECT feed, dealer_id, request_date FROM feed_pages JOIN requests USING (feed, batch_id)
            WHERE outcome = 'ok'),
    gaps AS (
        SELECT feed, dealer_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS missing_days
        FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY feed, dealer_id ORDER BY day) AS INT) AS gap
            FROM missing)
        GROUP BY feed, dealer_id, gap)
    SELECT *, (SELECT count(DISTINCT batch_id) FROM feed_pages p
        WHERE p.feed = g.feed AND p.dealer_id = g.dealer_id AND p.request_date BETWEEN first_day AND last_day
    ) AS failed_requests
    FROM gaps g"""
