"""DuckDB SQL equivalents of the jobs in :mod:`feedhouse.plans.loads`."""

from feedhouse.plans.terms_sql import (
    CATALOG,
    STAGED_LISTINGS,
    STAGED_AUCTIONS,
    RUN_TIME,
    STAGED_VIN_STATS,
    WAREHOUSE_CTES,
    added_views,
    auction_load_ctes,
    consolidated_auctions,
    format_each,
    listing_load_ctes,
    normalize,
)

_LISTING_LOAD_CTES = f"WITH {WAREHOUSE_CTES}, {listing_load_ctes(STAGED_LISTINGS)}"
_AUCTION_LOAD_CTES = f"WITH {WAREHOUSE_CTES}, {auction_load_ctes(STAGED_AUCTIONS)}"
_AUDIT_COLUMNS = f"{RUN_TIME} AS date_created, {RUN_TIME} AS date_updated"
_VIEW_COLUMNS = "row_id, vdp, srp, source, vin, date_occurred, date_created"

LOOKUP_CATALOG_IDS = f"""
    SELECT row_id, id_car_make, id_car_model, make, model
    FROM {STAGED_LISTINGS} JOIN {CATALOG} ON make = {normalize("vehiclemake")} AND model = {normalize("vehiclemodel")}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY id_car_model) = 1"""

LOAD_LISTING_MAKES = f"{_LISTING_LOAD_CTES} SELECT make AS name, id_car_make, 1 AS id_car_type, {_AUDIT_COLUMNS} FROM listed_new_makes"

LOAD_LISTING_MODELS = f"""{_LISTING_LOAD_CTES}
    SELECT make, model AS name, id_car_make, id_car_model, 1 AS id_car_type, {_AUDIT_COLUMNS} FROM listed_new_models"""

LOAD_LISTING_VEHICLES = f"""{_LISTING_LOAD_CTES}
    SELECT vin, batch_id, make, model, model_year, make_id, model_id, {_AUDIT_COLUMNS} FROM listed_new_vehicles"""

LOAD_LISTING_VIEWS = (
    f"SELECT {_VIEW_COLUMNS} FROM {added_views(STAGED_LISTINGS, 'listings')}"
)

LOAD_VIN_STATS_VIEWS = (
    f"SELECT {_VIEW_COLUMNS} FROM {added_views(STAGED_VIN_STATS, 'vin_stats')}"
)

CONSOLIDATE_AUCTIONS = f"SELECT * FROM {consolidated_auctions(STAGED_AUCTIONS)}"

LOAD_ODOMETER = f"{_AUCTION_LOAD_CTES} SELECT first_row_id, vin, reading, date_taken FROM sold_new_readings"

LOAD_AUCTION_CATALOG = f"""{_AUCTION_LOAD_CTES}
    SELECT *, 1 AS id_car_type, {RUN_TIME} AS date_created FROM (
        SELECT 'model' AS kind, make, model, id_car_make, id_car_model FROM sold_new_models
        UNION ALL SELECT 'make', make, NULL, id_car_make, NULL FROM sold_new_makes)"""

LOAD_AUCTION_VEHICLES = f"""{_AUCTION_LOAD_CTES}
    SELECT vin, engine_description, exterior_color, frame_damage, fuel_type, has_air_conditioner, int_upholstery,
        interior_color, model_id, make_id, make, model, model_year, prior_paint, salvage_title, transmission,
        {RUN_TIME} AS date_updated, {RUN_TIME} AS date_created
    FROM sold_new_vehicles"""

LOAD_AUCTIONS = (
    f"{_AUCTION_LOAD_CTES} SELECT * EXCLUDE (batch_id) FROM sold_new_auctions"
)


def batch_log(staged: str, cte_prefix: str, *tables: str) -> str:
    """Build a query counting the rows each staged batch added to ``tables``, using the ``cte_prefix`` load CTEs."""
    count_template = f"(SELECT count(*) FROM {cte_prefix}_new_{{0}} WHERE batch_id = b.batch_id) AS {{0}}_added"
    return f"""
        SELECT batch_id, if(batch_id IN (SELECT batch_id FROM {cte_prefix}_rows), 'loaded', 'rejected') AS status,
            rows_in, {format_each(count_template, tables)}
        FROM (SELECT batch_id, count(*) AS rows_in FROM {staged} GROUP BY batch_id) b"""


RESUME_LISTING_LOAD = _LISTING_LOAD_CTES + batch_log(
    STAGED_LISTINGS, "listed", "makes", "models", "vehicles", "views"
)

RESUME_AUCTION_LOAD = _AUCTION_LOAD_CTES + batch_log(
    STAGED_AUCTIONS, "sold", "readings", "makes", "models", "vehicles", "auctions"
)


def _table_growth_sql(table: str, *insert_ctes: str, again: str = "false") -> str:
    initial_count_sql = format_each("(SELECT count(*) FROM {0})", insert_ctes, " + ")
    replay_count_sql = format_each(
        f"(SELECT count(*) FROM {{0}} WHERE {again})", insert_ctes, " + "
    )
    return f"""
        SELECT '{table}' AS table_name, count(*) AS rows_before, {initial_count_sql} AS added_first, {replay_count_sql} AS added_second
        FROM {table}"""


_VIEW_KEY_IS_NULL = "vin IS NULL OR date_occurred IS NULL"

REPLAY_WAREHOUSE_LOADS = f"""{_LISTING_LOAD_CTES}, {auction_load_ctes(STAGED_AUCTIONS, before="listed")},
    stats_views AS {added_views(STAGED_VIN_STATS, "vin_stats")}
    SELECT *, rows_before + added_first + added_second AS rows_after FROM (
        {_table_growth_sql("car_make", "listed_new_makes", "sold_new_makes")}
        UNION ALL {_table_growth_sql("car_model", "listed_new_models", "sold_new_models")}
        UNION ALL {_table_growth_sql("vehicles", "listed_new_vehicles", "sold_new_vehicles")}
        UNION ALL {_table_growth_sql("vehicle_views", "listed_new_views", "stats_views", again=_VIEW_KEY_IS_NULL)}
        UNION ALL {_table_growth_sql("odometer", "sold_new_readings", again="date_taken IS NULL")}
        UNION ALL {_table_growth_sql("auctions", "sold_new_auctions")})"""
