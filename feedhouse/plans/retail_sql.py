"""DuckDB SQL equivalents of the jobs in :mod:`feedhouse.plans.retail`."""

from feedhouse.plans.terms_sql import (
    DAILY_LISTINGS,
    DATED_LISTINGS,
    integer,
    week_start,
    normalize,
    total,
)

DEALER_SCORECARD = f"""
    SELECT dealer_id, {week_start("report_day")} AS week_start,
        (SELECT arg_min(dealer_name, dealer_seq) FROM dealers d WHERE feed = 'listings' AND d.dealer_id = a.dealer_id
        ) AS dealer_name,
        count(DISTINCT classifiedadid) AS ads, count(*) AS ad_days, {total(integer("searchviews"))} AS srp,
        {total(integer("detailviews"))} AS vdp, {total(integer("totalcontacts"))} AS contacts,
        vdp / nullif(srp, 0) AS vdp_per_srp, contacts / nullif(vdp, 0) AS contacts_per_vdp,
        median(CAST(price AS DOUBLE)) AS median_price
    FROM {DAILY_LISTINGS} a GROUP BY dealer_id, week_start"""

DEALER_INVENTORY_CHANGES = f"""
    WITH counted AS MATERIALIZED {DAILY_LISTINGS},
    stock AS (FROM counted WHERE NOT deleted),
    days AS (
        SELECT dealer_id, report_day, lag(report_day) OVER (PARTITION BY dealer_id ORDER BY report_day) AS previous_day
        FROM counted GROUP BY dealer_id, report_day),
    former AS (
        SELECT d.dealer_id, d.report_day, s.classifiedadid, s.row_id, s.price
        FROM days d JOIN stock s ON s.dealer_id = d.dealer_id AND s.report_day = d.previous_day),
    ads AS (
        SELECT dealer_id, report_day, s.row_id AS now_row, f.row_id AS former_row, s.price != f.price AS is_repriced
        FROM stock s FULL JOIN former f USING (dealer_id, report_day, classifiedadid))
    SELECT dealer_id, report_day, previous_day, count(now_row) AS in_stock,
        count(now_row) FILTER (WHERE former_row IS NULL) AS added,
        count(former_row) FILTER (WHERE now_row IS NULL) AS removed, count(*) FILTER (WHERE is_repriced) AS repriced
    FROM days LEFT JOIN ads USING (dealer_id, report_day) GROUP BY ALL"""

LISTING_PRICE_HISTORY = f"""
    WITH marked AS (
        SELECT *,
            price IS DISTINCT FROM lag(price) OVER (PARTITION BY dealer_id, classifiedadid ORDER BY report_day) AS opens
        FROM {DAILY_LISTINGS} WHERE price IS NOT NULL),
    periods AS (
        SELECT dealer_id, classifiedadid, price, min(report_day) AS valid_from, CAST(count(*) AS INT) AS days_seen
        FROM (SELECT *, count_if(opens) OVER (PARTITION BY dealer_id, classifiedadid ORDER BY report_day) AS period
            FROM marked)
        GROUP BY dealer_id, classifiedadid, period, price)
    SELECT dealer_id, classifiedadid, valid_from, lead(valid_from) OVER ad AS valid_to, price,
        CAST(price - lag(price) OVER ad AS DECIMAL(19,2)) AS price_change, days_seen
    FROM periods WINDOW ad AS (PARTITION BY dealer_id, classifiedadid ORDER BY valid_from)"""

DAYS_ON_MARKET = f"""
    WITH seen AS MATERIALIZED (FROM {DATED_LISTINGS} WHERE car IS NOT NULL),
    starts AS (
        SELECT DISTINCT car, report_day AS first_day FROM seen s
        WHERE NOT EXISTS (SELECT 1 FROM seen e WHERE e.car = s.car AND s.report_day - e.report_day BETWEEN 1 AND 3)),
    spells AS (
        SELECT s.*, first_day, max(report_day) OVER (PARTITION BY s.car, first_day) AS last_day
        FROM seen s ASOF JOIN starts ON starts.car = s.car AND report_day >= first_day)
    SELECT car AS vin, first_day, last_day, CAST(last_day - first_day + 1 AS INT) AS days_on_market,
        CAST(count(DISTINCT report_day) AS INT) AS days_seen, count(DISTINCT dealer_id) AS dealer_count,
        min(price) FILTER (WHERE report_day = first_day) AS first_price,
        min(price) FILTER (WHERE report_day = last_day) AS last_price,
        bool_or(deleted AND report_day = last_day) AS ended
    FROM spells GROUP BY car, first_day, last_day"""

TIME_TO_SALE = f"""
    WITH ages AS (
        SELECT {normalize("vehiclemake")} AS make,
            coalesce(CASE WHEN deleted THEN {integer("deletedage")} END, {integer("currentage")}) AS age,
            count(*) AS ads, count(*) FILTER (WHERE deleted) AS removed
        FROM {DAILY_LISTINGS} WHERE make IS NOT NULL AND age >= 0 GROUP BY ALL)
    SELECT *, product(1 - removed / ads) OVER (PARTITION BY make ORDER BY age) AS still_up FROM ages"""

PRICE_TO_MARKET = f"""
    WITH ads AS MATERIALIZED (
        SELECT row_id, dealer_id, classifiedadid, {normalize("vehiclemake")} AS make, {normalize("vehiclemodel")} AS model,
            {integer("vehicleyear")} AS model_year, price
        FROM {DATED_LISTINGS}
        WHERE classifiedadid IS NOT NULL AND price IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
            AND model_year IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY dealer_id, classifiedadid ORDER BY report_day DESC, row_id) = 1)
    SELECT a.* EXCLUDE (row_id), count(p.price) AS peer_count,
        count(*) FILTER (WHERE p.price < a.price) AS cheaper_peers,
        avg(p.price) AS peer_mean, max(a.price) / avg(p.price) AS price_ratio
    FROM ads a
    LEFT JOIN ads p ON p.make = a.make AND p.model = a.model AND p.model_year = a.model_year AND p.row_id != a.row_id
    GROUP BY ALL"""
