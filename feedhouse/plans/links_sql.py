"""DuckDB SQL equivalents of the jobs in :mod:`feedhouse.plans.links`."""

from feedhouse.plans.terms_sql import (
    DATED_LISTINGS,
    DATED_STATS,
    STAGED_LISTINGS,
    normalize,
    valid_vin,
)

DEALER_GROUPS = f"""
    WITH RECURSIVE shown AS MATERIALIZED (
        SELECT dealer_id, car, report_day FROM {DATED_LISTINGS}
        UNION ALL SELECT dealer_id, car, report_day FROM {DATED_STATS}),
    links AS MATERIALIZED (
        SELECT DISTINCT a.dealer_id AS one, b.dealer_id AS other FROM shown a JOIN shown b USING (car, report_day)
        WHERE one != other),
    reached (dealer_id, member) AS (
        SELECT dealer_id, dealer_id
        FROM (SELECT dealer_id FROM staged_listings UNION SELECT dealer_id FROM staged_vin_stats)
        UNION SELECT dealer_id, other FROM reached JOIN links ON one = member)
    SELECT dealer_id, min(member) AS group_id, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE one = dealer_id) AS linked_dealers
    FROM reached GROUP BY dealer_id"""

VEHICLE_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE clues AS MATERIALIZED (
        SELECT DISTINCT dealer_id, classifiedadid, min(row_id) OVER (PARTITION BY dealer_id, classifiedadid) AS ad,
            {valid_vin("vin")} AS car, nullif({normalize("stocknumber")}, '') AS stock
        FROM {STAGED_LISTINGS} WHERE classifiedadid IS NOT NULL),
    links AS MATERIALIZED (
        SELECT a.ad AS one, b.ad AS other FROM clues a JOIN clues b USING (car)
        UNION ALL SELECT a.ad, b.ad FROM clues a JOIN clues b USING (dealer_id, stock)),
    reached (dealer_id, classifiedadid, member) AS (
        SELECT dealer_id, classifiedadid, ad FROM clues
        UNION SELECT dealer_id, classifiedadid, other FROM reached JOIN links ON one = member)
    SELECT r.dealer_id, r.classifiedadid, min(member) AS cluster_id, count(DISTINCT member) AS cluster_ads,
        count(DISTINCT car) AS cluster_vins
    FROM reached r JOIN clues ON ad = member GROUP BY ALL"""
