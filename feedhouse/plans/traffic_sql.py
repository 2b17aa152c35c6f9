"""DuckDB SQL equivalents of the reports in :mod:`feedhouse.plans.traffic`."""

from feedhouse.plans.terms_sql import (
    VEHICLES,
    OFFERS,
    READINGS,
    DAILY_VIEWS,
    week_start,
    valid_vin,
    total,
)

VIEWS_ROLLUP = f"""
    SELECT CAST(3 - grouping(week_start) - grouping(make) - grouping(model) AS INT) AS depth, source, week_start,
        make, model, count(DISTINCT vin) AS vin_count, count(*) AS view_days, {total("vdp")} AS vdp,
        {total("srp")} AS srp, {total("vdp")} / nullif({total("srp")}, 0) AS vdp_per_srp
    FROM (SELECT *, {week_start("view_day")} AS week_start FROM {DAILY_VIEWS}) LEFT JOIN {VEHICLES} USING (vin)
    GROUP BY source, ROLLUP (week_start, make, model)"""

SOURCE_VIEWS_COMPARISON = f"""
    WITH days AS (
        SELECT vin, l.id IS NOT NULL AS listed, s.id IS NOT NULL AS counted, l.vdp AS l_vdp, s.vdp AS s_vdp,
            l.srp AS l_srp, s.srp AS s_srp, CAST(listed AND counted AS INT) AS shared
        FROM (FROM {DAILY_VIEWS} WHERE source = 'listings') l
        FULL JOIN (FROM {DAILY_VIEWS} WHERE source = 'vin_stats') s USING (vin, view_day))
    SELECT vin, {total("shared")} AS shared_days, count(*) FILTER (WHERE NOT counted) AS listings_only_days,
        count(*) FILTER (WHERE NOT listed) AS stats_only_days,
        {total("shared * l_vdp")} AS listings_vdp, {total("shared * s_vdp")} AS stats_vdp,
        {total("shared * l_srp")} AS listings_srp, {total("shared * s_srp")} AS stats_srp,
        CASE WHEN shared_days = 0 THEN NULL WHEN listings_vdp = stats_vdp THEN 'tie'
            WHEN listings_vdp > stats_vdp THEN 'listings' ELSE 'vin_stats' END AS leader
    FROM days GROUP BY vin"""

_VIEWS_WITH_LOOKBACK = f"""(SELECT a.*, a.view_day - b.view_day AS back, b.vdp AS past_vdp, b.srp AS past_srp
    FROM {DAILY_VIEWS} a JOIN {DAILY_VIEWS} b ON b.vin = a.vin AND b.source = a.source AND b.view_day <= a.view_day)"""

ROLLING_VEHICLE_VIEWS = f"""
    SELECT vin, source, view_day, vdp, CAST(count(*) FILTER (WHERE back < 7) AS INT) AS days_7,
        {total("if(back < 7, past_vdp, 0)")} AS vdp_7, {total("if(back < 7, past_srp, 0)")} AS srp_7,
        {total("if(back BETWEEN 7 AND 13, past_vdp, 0)")} AS vdp_previous_7, {total("past_vdp")} AS vdp_to_date
    FROM {_VIEWS_WITH_LOOKBACK} GROUP BY ALL"""

VIEW_SPIKES = f"""
    SELECT vin, source, view_day, srp, CAST(count(*) AS INT) AS baseline_days, median(past_srp) AS baseline_median
    FROM {_VIEWS_WITH_LOOKBACK} WHERE srp >= 50 AND past_srp >= 0 AND back BETWEEN 1 AND 14
    GROUP BY vin, source, view_day, srp HAVING baseline_days >= 7 AND srp > 5 * baseline_median"""

TOP_VEHICLES_PER_MODEL = f"""
    SELECT make, model,
        CAST(row_number() OVER (PARTITION BY make, model ORDER BY vdp DESC, srp DESC, vin) AS INT) AS place,
        vin, vdp, srp, vdp / nullif(sum(vdp) OVER (PARTITION BY make, model), 0) AS vdp_share
    FROM (SELECT vin, {total("vdp")} AS vdp, {total("srp")} AS srp FROM {DAILY_VIEWS} GROUP BY vin)
    JOIN {VEHICLES} USING (vin)
    WHERE make IS NOT NULL QUALIFY place <= 3"""

VEHICLE_HISTORY_REPORT = f"""
    WITH known AS (
        SELECT {valid_vin("vin")} AS vin FROM vehicles UNION SELECT {valid_vin("vin")} FROM vehicle_views
        UNION SELECT {valid_vin("vin")} FROM odometer UNION SELECT {valid_vin("vin")} FROM auctions),
    attention AS (
        SELECT vin, {total("vdp")} AS vdp, {total("srp")} AS srp, min(view_day) AS first_view_day,
            max(view_day) AS last_view_day
        FROM {DAILY_VIEWS} GROUP BY vin),
    mileage AS (
        SELECT vin, arg_max(reading, date_taken) AS last_reading, max(date_taken) AS last_reading_date
        FROM {READINGS} GROUP BY vin),
    sales AS (SELECT vin, count(*) AS auction_days, max(sale_date) AS last_sale_date FROM {OFFERS} GROUP BY vin),
    cars AS (SELECT *, frame_damage IS NOT NULL OR salvage_title IS NOT NULL AS damaged FROM {VEHICLES})
    SELECT vin, make, model, model_year, damaged, coalesce(vdp, 0) AS vdp, coalesce(srp, 0) AS srp, first_view_day,
        last_view_day, last_reading, last_reading_date, coalesce(auction_days, 0) AS auction_days, last_sale_date
    FROM known LEFT JOIN cars USING (vin) LEFT JOIN attention USING (vin) LEFT JOIN mileage USING (vin)
    LEFT JOIN sales USING (vin) WHERE vin IS NOT NULL"""
