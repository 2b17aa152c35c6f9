"""DuckDB SQL equivalents of the jobs in :mod:`feedhouse.plans.repairs`."""

from feedhouse.functions.mending import NULL_PLACEHOLDERS
from feedhouse.plans.loads_sql import batch_log
from feedhouse.plans.quality_sql import FEED_VINS, VIN_QUALITY
from feedhouse.plans.terms_sql import (
    CATALOG,
    STAGED_LISTINGS,
    WAREHOUSE_CTES,
    format_each,
    listing_load_ctes,
    normalize,
    valid_vin,
    same_listing,
    valid_batch_rows,
    total,
)
from feedhouse.schemas import WAREHOUSE_TABLES


def _null_if_placeholder(name: str, value_expr: str) -> str:
    return f"CASE WHEN lower(trim({name}, ' ')) NOT IN {NULL_PLACEHOLDERS} THEN {value_expr} END AS {name}"


def _clean_integer(name: str) -> str:
    formatted_int_pattern = r" *[+-]?([0-9]+|[0-9]{1,3}([,_][0-9]{3})+)(\.00?)? *"
    digits = f"regexp_replace(split_part({name}, '.', 1), '[,_]', '', 'g')"
    return _null_if_placeholder(
        name,
        f"if(regexp_full_match({name}, '{formatted_int_pattern}'), {digits}, {name})",
    )


_REPAIRED_LISTINGS = f"""(
    SELECT * REPLACE ({_null_if_placeholder("report_date", "report_date")},
        {", ".join(map(_clean_integer, ("vehicleyear", "searchviews", "detailviews")))})
    FROM {STAGED_LISTINGS} ANTI JOIN {valid_batch_rows(STAGED_LISTINGS, "listings")} USING (batch_id))"""

RELEASE_HELD_BATCHES = f"""
    WITH {WAREHOUSE_CTES}, mended AS MATERIALIZED {_REPAIRED_LISTINGS}, {listing_load_ctes("mended")}
    {batch_log("listed_rows", "listed", "makes", "models", "vehicles", "views")}"""

MERGE_CATALOG_DUPLICATES = f"""
    WITH entries AS MATERIALIZED {CATALOG}
    FROM (
        SELECT vin, v.make_id AS old_make_id, v.model_id AS old_model_id,
            (SELECT min(id_car_make) FROM car_make WHERE {normalize("name")} = e.make) AS make_id,
            (SELECT min(id_car_model) FROM entries WHERE make = e.make AND model = e.model) AS model_id
        FROM vehicles v JOIN entries e ON e.id_car_model = v.model_id)
    WHERE make_id != old_make_id OR model_id != old_model_id"""


def _flag_duplicates_cte(table: str, duplicate_condition: str) -> str:
    """Build CTEs of rows with a valid VIN, flagging as removed those superseded by a row ``o`` with the same VIN."""
    return f"""
    numbered_{table} AS MATERIALIZED (
        SELECT *, {valid_vin("vin")} AS car, row_number() OVER () AS n FROM {table} WHERE {valid_vin("vin")} IS NOT NULL),
    judged_{table} AS MATERIALIZED (
        SELECT *, '{table}' AS place,
            EXISTS (SELECT 1 FROM numbered_{table} o WHERE o.car = r.car AND {duplicate_condition}) AS removed
        FROM numbered_{table} r)"""


_GAINS_VALUE_TEMPLATE = (
    "CAST(count({0}) > 0 AND count({0}) FILTER (WHERE NOT removed) = 0 AS INT)"
)
_SAME_SALE = (
    f"o.sale_date IS NOT DISTINCT FROM r.sale_date AND {same_listing('o', 'r')}"
)

DEDUPLICATE_WAREHOUSE = f"""
    WITH {_flag_duplicates_cte("vehicles", "o.vin < r.vin")},
    {_flag_duplicates_cte("vehicle_views", "o.source = r.source AND o.date_occurred = r.date_occurred AND o.id < r.id")},
    {_flag_duplicates_cte("odometer", "o.date_taken = r.date_taken AND (o.reading, o.n) > (r.reading, r.n)")},
    {_flag_duplicates_cte("auctions", f"{_SAME_SALE} AND (o.created_at, o.n) < (r.created_at, r.n)")},
    gains AS (
        SELECT car, {format_each(_GAINS_VALUE_TEMPLATE, WAREHOUSE_TABLES["vehicles"], " + ")} AS filled FROM judged_vehicles GROUP BY car)
    SELECT car AS vin, count(*) FILTER (WHERE j.vin != car) AS rows_respelled,
        count(*) FILTER (WHERE removed AND place = 'vehicles') AS vehicles_removed,
        count(*) FILTER (WHERE removed AND place = 'vehicle_views') AS views_removed,
        count(*) FILTER (WHERE removed AND place = 'odometer') AS readings_removed,
        count(*) FILTER (WHERE removed AND place = 'auctions') AS auctions_removed,
        coalesce(max(filled), 0) AS columns_filled, {total("if(removed, 0, vdp)")} AS vdp,
        min(reading) FILTER (WHERE NOT removed) AS lowest_reading
    FROM (FROM judged_vehicles UNION ALL BY NAME FROM judged_vehicle_views
        UNION ALL BY NAME FROM judged_odometer UNION ALL BY NAME FROM judged_auctions) j
    LEFT JOIN gains USING (car) GROUP BY car HAVING bool_or(removed OR j.vin != car)"""

# DuckDB's levenshtein counts bytes, so multibyte characters are first replaced with '?', which no valid VIN contains.
VIN_REPAIR_CANDIDATES = f"""
    WITH counted AS MATERIALIZED (
        SELECT vin, defect, count(*) AS n FROM ({FEED_VINS}) LEFT JOIN ({VIN_QUALITY}) USING (vin) GROUP BY ALL)
    SELECT a.vin, a.defect, a.n AS row_count, first(b.vin ORDER BY b.n DESC, b.vin) AS suggested_vin,
        max(b.n) AS suggested_rows, count(*) AS candidates
    FROM counted a JOIN counted b ON levenshtein(regexp_replace(a.vin, '[^ -~]', '?', 'g'), b.vin) = 1
    WHERE a.defect IS NOT NULL AND b.defect IS NULL GROUP BY ALL"""
