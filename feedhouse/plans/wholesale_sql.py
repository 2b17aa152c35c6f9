"""DuckDB SQL equivalents of the queries in :mod:`feedhouse.plans.wholesale`."""

from feedhouse.plans.terms_sql import (
    VEHICLES,
    DATED_LISTINGS,
    OFFERS,
    READINGS,
    SENTINEL_TIME,
    valid_vin,
)

_KNOWN_VEHICLE_OFFERS = f"""(SELECT vin, sale_date, price, make, model, model_year
    FROM {OFFERS} JOIN {VEHICLES} USING (vin) WHERE make IS NOT NULL AND model_year IS NOT NULL)"""

ODOMETER_ROLLBACKS = f"""
    SELECT r.vin, r.date_taken, r.reading, e.reading AS earlier_peak, e.date_taken AS peak_date,
        e.reading - r.reading AS miles_lost
    FROM {READINGS} r JOIN {READINGS} e ON e.vin = r.vin AND e.date_taken < r.date_taken
    WHERE miles_lost > 1000
    QUALIFY row_number() OVER (PARTITION BY r.vin, r.date_taken ORDER BY e.reading DESC, e.date_taken) = 1"""

AUCTION_RELISTINGS = f"""
    WITH starts AS (
        SELECT vin, sale_date AS first_date FROM {OFFERS}
        QUALIFY coalesce(sale_date - lag(sale_date) OVER (PARTITION BY vin ORDER BY sale_date) > 14, true)),
    chains AS (
        SELECT o.vin, first_date, max(sale_date) AS last_date, count(*) AS offers,
            first(price ORDER BY sale_date) FILTER (WHERE price IS NOT NULL) AS first_price,
            last(price ORDER BY sale_date) FILTER (WHERE price IS NOT NULL) AS last_price
        FROM {OFFERS} o ASOF JOIN starts s ON s.vin = o.vin AND sale_date >= first_date
        GROUP BY o.vin, first_date HAVING count(*) > 1)
    SELECT vin, first_date, last_date, offers,
        (SELECT count(DISTINCT location) FROM auctions a
            WHERE {valid_vin("a.vin")} = c.vin AND sale_date BETWEEN first_date AND last_date) AS location_count,
        first_price, last_price, CAST(last_price - first_price AS DECIMAL(19,2)) AS price_change
    FROM chains c"""

OVERLAPPING_AUCTIONS = f"""
    WITH slots AS MATERIALIZED (
        SELECT *, row_number() OVER () AS slot FROM (
            SELECT DISTINCT {valid_vin("vin")} AS vin, coalesce(sale_channel, '') AS sale_channel,
                coalesce(location, '') AS location, start_date, end_date
            FROM auctions WHERE start_date < end_date AND {SENTINEL_TIME} NOT IN (start_date, end_date)))
    SELECT a.* EXCLUDE (slot), count(*) AS overlapping_slots,
        max(epoch_us(least(a.end_date, b.end_date)) - epoch_us(greatest(a.start_date, b.start_date))) // 1000000
            AS longest_overlap_seconds
    FROM slots a
    JOIN slots b ON b.vin = a.vin AND b.slot != a.slot AND a.start_date < b.end_date AND b.start_date < a.end_date
    GROUP BY ALL"""

AUCTION_PRICE_GUIDE = f"""
    SELECT make, model, model_year, CAST(floor(reading / 25000) AS BIGINT) * 25000 AS mileage_band, count(*) AS offers,
        count(DISTINCT o.vin) AS vin_count, min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
        median(CAST(price AS DOUBLE)) AS median_price
    FROM {_KNOWN_VEHICLE_OFFERS} o ASOF LEFT JOIN {READINGS} r ON r.vin = o.vin AND sale_date >= date_taken
    WHERE price IS NOT NULL GROUP BY ALL"""

AUCTION_COMPARABLES = f"""
    WITH kept AS MATERIALIZED {_KNOWN_VEHICLE_OFFERS}
    SELECT o.vin, o.sale_date, o.price, count(c.price) AS comparables, avg(c.price) AS comparable_mean,
        o.price / avg(c.price) AS price_ratio
    FROM kept o LEFT JOIN kept c ON c.make = o.make AND c.model = o.model AND c.vin != o.vin
        AND abs(CAST(c.model_year AS BIGINT) - o.model_year) <= 1 AND o.sale_date - c.sale_date BETWEEN 1 AND 30
    GROUP BY o.vin, o.sale_date, o.price"""

AUCTION_TO_RETAIL_MARKUP = f"""
    WITH ads AS (
        SELECT * FROM {DATED_LISTINGS} WHERE classifiedadid IS NOT NULL AND car IS NOT NULL AND price IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY dealer_id, classifiedadid ORDER BY report_day, row_id) = 1)
    SELECT dealer_id, classifiedadid, car AS vin, report_day AS first_day, a.price AS retail_price, sale_date,
        o.price AS auction_price, CAST(report_day - sale_date AS INT) AS days_between,
        CAST(a.price - o.price AS DECIMAL(19,2)) AS markup, markup / o.price AS markup_ratio
    FROM ads a JOIN {OFFERS} o ON o.vin = car AND o.price IS NOT NULL AND report_day - sale_date BETWEEN 0 AND 90
    QUALIFY row_number() OVER (PARTITION BY dealer_id, classifiedadid ORDER BY sale_date DESC) = 1"""
