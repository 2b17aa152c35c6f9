"""DuckDB SQL equivalents of the steps in :mod:`feedhouse.plans.steps.merges`."""

from feedhouse.feeds import LISTING_DETAILS, LISTING_KEYS, LISTING_LEAF_COLUMNS
from feedhouse.plans.ingest_sql import LAND_LISTING_METRICS, LAND_VIN_STATS
from feedhouse.plans.steps.rows_sql import REQUIRE_NOT_NULL
from feedhouse.plans.terms_sql import (
    DAILY_LISTINGS,
    CATALOG,
    STAGED_LISTINGS,
    STAGED_AUCTIONS,
    STAGED_VIN_STATS,
    consolidated_auctions,
    day,
    format_each,
    first_non_null,
    normalize,
    same_listing,
)

_CONSOLIDATED_AUCTIONS = consolidated_auctions(STAGED_AUCTIONS)
_DESCRIPTION_COLUMNS = (
    "engine_description",
    "exterior_color",
    "fuel_type",
    "int_upholstery",
    "interior_color",
    "transmission",
)
_DATE_AND_YEAR_COLUMNS = ("frame_damage", "salvage_title", "model_year")

ANTI_JOIN_EXACT = (
    f"SELECT row_id, vin FROM {STAGED_LISTINGS} ANTI JOIN vehicles USING (vin)"
)

ANTI_JOIN_SCOPED = f"""
    SELECT * FROM (SELECT row_id, vin, CAST({day("report_date")} AS TIMESTAMP) AS date_occurred FROM {STAGED_VIN_STATS})
    ANTI JOIN (FROM vehicle_views WHERE source = 'vin_stats') USING (vin, date_occurred)"""

ANTI_JOIN_NORMALIZED = f"""
    SELECT * FROM ({REQUIRE_NOT_NULL}) r
    ANTI JOIN odometer o ON upper(o.vin) = upper(r.vin) AND o.date_taken = r.date_taken"""

ANTI_JOIN_SENTINEL = f"""
    SELECT first_row_id AS first_arrival, auction_id, vin, sale_channel, location, start_date, end_date
    FROM {_CONSOLIDATED_AUCTIONS} r WHERE NOT EXISTS (SELECT 1 FROM auctions a WHERE {same_listing("a", "r")})"""

LOOKUP_MAKE = f"""
    SELECT row_id, {normalize("make_id")} AS make, {normalize("model_id")} AS model, min(id_car_make) AS id_car_make
    FROM {STAGED_AUCTIONS} JOIN car_make ON {normalize("name")} = {normalize("make_id")} GROUP BY ALL"""

MAKE_MODEL_CATALOG = f"""
    SELECT c.*, count(vin) AS vehicles FROM {CATALOG} c LEFT JOIN vehicles ON model_id = id_car_model GROUP BY ALL"""

LOOKUP_MAKE_MODEL = f"""
    SELECT row_id, id_car_make, id_car_model
    FROM {STAGED_AUCTIONS} JOIN {CATALOG} ON make = {normalize("make_id")} AND model = {normalize("model_id")}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY id_car_model) = 1"""

RESOLVE_AUCTION_VEHICLES = f"""
    SELECT DISTINCT vin, id_car_make AS make_id, id_car_model AS model_id, {", ".join(_DESCRIPTION_COLUMNS)},
        has_air_conditioner, prior_paint, {", ".join(_DATE_AND_YEAR_COLUMNS)}
    FROM {_CONSOLIDATED_AUCTIONS} r JOIN {CATALOG} c ON c.make = {normalize("r.make")} AND c.model = {normalize("r.model")}
    QUALIFY row_number() OVER (PARTITION BY first_row_id ORDER BY id_car_model) = 1"""

ASSIGN_SURROGATE_KEYS = """
    SELECT row_id, (SELECT greatest(max(id), 0) FROM vehicle_views) + row_number() OVER (ORDER BY row_id) AS id
    FROM staged_vin_stats"""

COLLECT_NON_NULL = f"""
    SELECT dealer_id, classifiedadid,
        coalesce(list(price ORDER BY report_day) FILTER (WHERE price IS NOT NULL), []) AS prices
    FROM {DAILY_LISTINGS} GROUP BY ALL"""

FIRST_NON_NULL = f"""
    SELECT batch_id, {", ".join(LISTING_KEYS)}, min(row_id) AS first_arrival,
        {", ".join(f"{first_non_null(name)} AS {name}" for name in LISTING_DETAILS)}
    FROM {STAGED_AUCTIONS} GROUP BY ALL"""

MAX_PER_COLUMN = f"SELECT vin, {format_each('max({0}) AS {0}', _DESCRIPTION_COLUMNS + _DATE_AND_YEAR_COLUMNS)} FROM {_CONSOLIDATED_AUCTIONS} GROUP BY vin"

ANY_TRUE = f"""
    SELECT vin, {format_each("bool_or({0}) AS {0}", ("has_air_conditioner", "prior_paint"))} FROM {_CONSOLIDATED_AUCTIONS} GROUP BY vin"""

DEDUP_KEEP_FIRST = f"SELECT * FROM {STAGED_VIN_STATS} QUALIFY row_id = min(row_id) OVER (PARTITION BY dealer_id, report_date, vin)"

DEDUP_WHOLE_ROW = f"""
    SELECT * FROM {STAGED_LISTINGS}
    QUALIFY row_id = min(row_id) OVER (PARTITION BY dealer_id, report_date, {", ".join(LISTING_LEAF_COLUMNS)})"""

DISTINCT_ROWS = "SELECT DISTINCT * FROM odometer"

UNION_BY_NAME = f"{LAND_VIN_STATS} UNION ALL BY NAME {LAND_LISTING_METRICS}"
