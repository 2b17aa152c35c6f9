"""Shared DuckDB SQL fragments for the ``*_sql`` modules: value validation, cleaned views and load logic.

These favor readability over performance, using self-joins and correlated subqueries, and are meant for test-sized data.
"""

from feedhouse.feeds import (
    AUCTION_LEAF_COLUMNS,
    AUCTION_FIELD_GROUPS,
    LISTING_DETAILS,
    LISTING_KEYS,
    LISTING_LEAF_COLUMNS,
    LISTING_FIELD_GROUPS,
)

RUN_TIME = "TIMESTAMP '2024-02-01 00:00:00'"
RUN_DATE = "DATE '2024-02-01'"
SENTINEL_TIME = "TIMESTAMP '2020-01-01 00:00:00'"
JANUARY = "(SELECT DATE '2024-01-01' + CAST(range AS INT) AS day FROM range(31))"


def format_each(template: str, names, separator: str = ", ") -> str:
    """Format the template with each name and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def normalize(text: str) -> str:
    return f"upper(replace(trim({text}, ' '), 'ß', 'SS'))"


def scrub(text: str, delimiter: str) -> str:
    return rf"nullif(replace(regexp_replace({text}, '\\n|\\r|\n|\r|\\', ' ', 'g'), '{delimiter}', '_'), '')"


def _if_matches(text: str, pattern: str, value: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, ' *{pattern} *') THEN {value} END)"


def integer(text: str, sql_type: str = "INT") -> str:
    return _if_matches(text, "[+-]?[0-9]+", f"TRY_CAST({text} AS {sql_type})")


def amount(text: str) -> str:
    return _if_matches(
        text,
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        f"TRY_CAST({text} AS DECIMAL(19,2))",
    )


def price(text: str) -> str:
    return f"(CASE WHEN {amount(text)} > 0 THEN {amount(text)} END)"


def boolean(text: str) -> str:
    token = f"nullif(lower(trim({text}, ' ')), '')"
    return f"""(CASE WHEN {token} IN ('1', 'on') OR starts_with('true', {token}) OR starts_with('yes', {token}) THEN true
        WHEN {token} IN ('0', 'of', 'off') OR starts_with('false', {token})
            OR starts_with('no', {token}) THEN false END)"""


def time(text: str) -> str:
    date_re = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time_re = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
    local_timestamp = (
        f"TRY_CAST(regexp_extract({text}, '{date_re}({time_re})?') AS TIMESTAMP)"
    )
    return _if_matches(
        text, f"{date_re}({time_re}(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?", local_timestamp
    )


def day(text: str) -> str:
    return f"CAST({time(text)} AS DATE)"


def sale_date(text: str) -> str:
    return _if_matches(
        text,
        "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
        f"CAST(try_strptime(trim({text}), '%m/%d/%Y') AS DATE)",
    )


def valid_vin(vin: str) -> str:
    normalized = normalize(vin)
    is_valid = f"regexp_full_match({normalized}, '[0-9A-HJ-NPR-Z]{{17}}') AND {normalized} != repeat(left({normalized}, 1), 17)"
    return f"(CASE WHEN {is_valid} THEN {normalized} END)"


def week_start(date: str) -> str:
    return f"CAST(date_trunc('week', {date}) AS DATE)"


def total(value: str) -> str:
    return f"CAST(coalesce(sum({value}), 0) AS BIGINT)"


def first_non_null(value: str) -> str:
    return f"first({value} ORDER BY row_id) FILTER (WHERE {value} IS NOT NULL)"


def to_miles(mileage: str, units: str) -> str:
    reading = integer(mileage, "BIGINT")
    return f"""(CASE WHEN {units} IS NULL OR trim({units}, ' ') IN ('mi', 'hr') THEN {reading}
        ELSE CAST(round({reading} * 0.621371) AS BIGINT) END)"""


_EMPTY_TO_NULL = "nullif({0}, '') AS {0}"
_SELECT_STAGING_METADATA = "SELECT row_id, batch_id, staged_at"
STAGED_LISTINGS = f"({_SELECT_STAGING_METADATA}, {format_each(_EMPTY_TO_NULL, ('dealer_id', 'report_date', *LISTING_LEAF_COLUMNS))} FROM staged_listings)"
STAGED_VIN_STATS = f"""({_SELECT_STAGING_METADATA}, {format_each(_EMPTY_TO_NULL, ("dealer_id", "report_date", "vin", "vdps", "srps"))}, extras
    FROM staged_vin_stats)"""
STAGED_AUCTIONS = f"({_SELECT_STAGING_METADATA}, {format_each(_EMPTY_TO_NULL, AUCTION_LEAF_COLUMNS)} FROM staged_auctions)"
STAGED_BY_FEED = {
    "listings": STAGED_LISTINGS,
    "vin_stats": STAGED_VIN_STATS,
    "auctions": STAGED_AUCTIONS,
}

# Each feed's typed columns, mapped to (type name, cast expression).
TYPED_COLUMNS = {
    "listings": {
        "report_date": ("time", time("report_date")),
        **{
            name: ("integer", integer(name))
            for name in ("vehicleyear", "searchviews", "detailviews")
        },
    },
    "vin_stats": {
        "report_date": ("time", time("report_date")),
        **{name: ("integer", integer(name)) for name in ("vdps", "srps")},
    },
    "auctions": {
        **{
            name: ("boolean", boolean(name))
            for name in ("as_is", "certified", "has_air_conditioning", "salvage")
        },
        "buy_now_price": ("amount", amount("buy_now_price")),
        "mileage": ("integer", integer("mileage", "BIGINT")),
        **{name: ("integer", integer(name)) for name in ("model_year", "sale_year")},
        **{
            name: ("time", time(name))
            for name in ("auction_start_date", "auction_end_date")
        },
        "sale_date": ("sale date", sale_date("sale_date")),
    },
}


def valid_batch_rows(rows: str, feed: str) -> str:
    """Select rows from batches in which every non-null value casts to its column's type."""
    has_cast_error = " OR ".join(
        f"({name} IS NOT NULL AND {value} IS NULL)"
        for name, (_, value) in TYPED_COLUMNS[feed].items()
    )
    return f"(SELECT * FROM {rows} QUALIFY NOT bool_or({has_cast_error}) OVER (PARTITION BY batch_id))"


CATALOG = f"""(SELECT m.id_car_make, d.id_car_model, {normalize("m.name")} AS make, {normalize("d.name")} AS model
    FROM car_model d JOIN car_make m ON m.id_car_make = d.id_car_make)"""

VEHICLES = f"""(SELECT v.* REPLACE ({valid_vin("v.vin")} AS vin), c.make, c.model
    FROM vehicles v LEFT JOIN {CATALOG} c ON c.id_car_model = v.model_id
    WHERE {valid_vin("v.vin")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {valid_vin("v.vin")} ORDER BY v.vin) = 1)"""

DAILY_VIEWS = f"""(SELECT * FROM (
        SELECT id, {valid_vin("vin")} AS vin, source, CAST(date_occurred AS DATE) AS view_day, vdp, srp FROM vehicle_views)
    WHERE vin IS NOT NULL AND view_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vin, source, view_day ORDER BY id) = 1)"""

DATED_LISTINGS = f"""(SELECT *, {day("report_date")} AS report_day, {price("listingprice")} AS price,
        coalesce(vehiclestatus = 'Deleted', false) AS deleted, {valid_vin("vin")} AS car
    FROM {STAGED_LISTINGS} WHERE {day("report_date")} IS NOT NULL)"""

DATED_STATS = f"""(SELECT *, {day("report_date")} AS report_day, {valid_vin("vin")} AS car
    FROM {STAGED_VIN_STATS} WHERE {day("report_date")} IS NOT NULL)"""

DAILY_LISTINGS = f"""(SELECT * FROM {DATED_LISTINGS} WHERE classifiedadid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dealer_id, classifiedadid, report_day ORDER BY row_id) = 1)"""

OFFERS = f"""(SELECT {valid_vin("vin")} AS vin, sale_date, min(buy_now_price) FILTER (WHERE buy_now_price > 0) AS price
    FROM auctions WHERE {valid_vin("vin")} IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2)"""

READINGS = f"""(SELECT {valid_vin("vin")} AS vin, date_taken, max(reading) AS reading
    FROM odometer WHERE {valid_vin("vin")} IS NOT NULL AND date_taken IS NOT NULL GROUP BY 1, 2)"""

# CTEs that parse feed pages into `requests`, `usable_pages` and `records`.
PAGE_CTES = """
    documents AS (
        SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document,
            CASE feed WHEN 'listings' THEN '$.TotalMetricsResult.vehicleDetailsResult'
                WHEN 'vin_stats' THEN '$.vin_stats' ELSE '$.listings' END AS path
        FROM feed_pages WHERE feed IN ('listings', 'vin_stats', 'auctions')),
    answers AS MATERIALIZED (
        FROM documents QUALIFY row_number() OVER (PARTITION BY feed, batch_id, page ORDER BY page_id DESC) = 1),
    expected AS (SELECT feed, batch_id, unnest(range(1, count(*) + 2)) AS page FROM answers GROUP BY feed, batch_id),
    judged AS MATERIALIZED (
        SELECT *, coalesce(json_array_length(document, path), 0) AS entries, CASE
            WHEN page_id IS NULL THEN 'incomplete'
            WHEN status = 404 AND feed != 'auctions' THEN CASE page WHEN 1 THEN 'not_available' ELSE 'ok' END
            WHEN status = 401 AND feed = 'listings' THEN 'unauthorized'
            WHEN feed = 'auctions' AND (document ->> '$.totalListings') IS NULL THEN 'bad_body'
            WHEN feed != 'auctions' AND json_type(document, path) IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
            WHEN feed = 'vin_stats' OR (feed = 'auctions' AND entries = 0) THEN 'ok' END AS verdict
        FROM expected LEFT JOIN answers USING (feed, batch_id, page)),
    requests AS (
        SELECT feed, batch_id, arg_min(verdict, page) AS outcome, CAST(min(page) AS INT) AS last_page
        FROM judged WHERE verdict IS NOT NULL GROUP BY feed, batch_id),
    usable_pages AS (
        SELECT * FROM judged JOIN requests USING (feed, batch_id)
        WHERE outcome = 'ok' AND page <= last_page AND (feed = 'auctions' OR status IS DISTINCT FROM 404)),
    records AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY page_id, "position") AS row_id FROM (
            SELECT feed, page_id, batch_id, dealer_id, request_date,
                CAST(unnest(range(CAST(entries AS BIGINT))) AS INT) AS "position",
                unnest(json_extract(json_extract(document, path), '$[*]')) AS entry
            FROM usable_pages)
        WHERE json_type(entry) = 'OBJECT')"""


def _extract_leaf(path: str, column: str, delimiter: str) -> str:
    array_paths = {"images": f"{path}[*].largeUrl", "seller_types": f"{path}[*]"}
    text = (
        f"array_to_string(entry ->> '$.{array_paths[column]}', '||||')"
        if column in array_paths
        else f"entry ->> '$.{path}'"
    )
    return f"{scrub(text, delimiter)} AS {column}"


_LINEAGE_COLUMNS = 'row_id, page_id, "position", batch_id'
_LISTING_LEAVES = [
    _extract_leaf(f"{group}.{field}", field.lower(), ",")
    for group, fields in LISTING_FIELD_GROUPS.items()
    for field in fields
]
_AUCTION_LEAVES = [
    _extract_leaf(f"{group}.{field}", column, "^")
    for group, columns in AUCTION_FIELD_GROUPS.items()
    for field, column in columns.items()
]

LISTING_RECORDS = f"""(SELECT {_LINEAGE_COLUMNS}, dealer_id, request_date || ' 00:00:00' AS report_date,
    {", ".join(_LISTING_LEAVES)}
    FROM records WHERE feed = 'listings' AND json_type(entry, '$.vehicleInfo') = 'OBJECT')"""

STATS_RECORDS = f"""(SELECT {_LINEAGE_COLUMNS}, dealer_id, CAST(request_date AS VARCHAR) AS report_date,
        {", ".join(_extract_leaf(name, name, ",") for name in ("vin", "vdps", "srps"))}
    FROM records WHERE feed = 'vin_stats')"""

AUCTION_RECORDS = f"""(SELECT {_LINEAGE_COLUMNS}, {", ".join(_AUCTION_LEAVES)} FROM records WHERE feed = 'auctions')"""


def added_views(rows: str, feed: str) -> str:
    """Select the rows of a retail feed to insert into ``vehicle_views``."""
    vdp, srp = (
        ("detailviews", "searchviews") if feed == "listings" else ("vdps", "srps")
    )
    date_occurred = (
        time("report_date")
        if feed == "listings"
        else f"CAST({day('report_date')} AS TIMESTAMP)"
    )
    return f"""(WITH reported AS MATERIALIZED (
            SELECT *, {integer(vdp)} AS vdp, {integer(srp)} AS srp, '{feed}' AS source, {date_occurred} AS date_occurred,
                {RUN_TIME} AS date_created
            FROM {valid_batch_rows(rows, feed)})
        SELECT * FROM reported r
        WHERE NOT EXISTS (SELECT 1 FROM vehicle_views v
                WHERE v.source = r.source AND v.vin = r.vin AND v.date_occurred = r.date_occurred)
            AND NOT EXISTS (SELECT 1 FROM reported e
                WHERE e.vin = r.vin AND e.date_occurred = r.date_occurred AND e.batch_id < r.batch_id))"""


def consolidated_auctions(reports: str) -> str:
    """Consolidate auction reports into one typed row per listing and batch."""
    detail_aggs = ", ".join(
        f"{first_non_null(name)} AS {name}" for name in LISTING_DETAILS
    )
    return f"""(SELECT first_row_id, batch_id, vin, {boolean("as_is")} AS as_is, auction_id,
            {amount("buy_now_price")} AS buy_now_price, {boolean("certified")} AS certified, comments,
            {time("auction_end_date")} AS end_date, string_split(images, '||||') AS images,
            auction_location AS location, location_zip, pickup_region, pickup_location_state AS pickup_state,
            pickup_location_zip AS pickup_zip, channel AS sale_channel, {sale_date("sale_date")} AS sale_date,
            sale_type, {integer("sale_year")} AS sale_year, seller_name, seller_types AS seller_type,
            {time("auction_start_date")} AS start_date, title_status, vehicle_sale_url AS url,
            {to_miles("mileage", "odometer_units")} AS reading, engine AS engine_description, exterior_color,
            CASE WHEN trim(frame_damage, ' ') = '1' THEN {RUN_DATE} END AS frame_damage, fuel_type,
            {boolean("has_air_conditioning")} AS has_air_conditioner, interior_type AS int_upholstery, interior_color,
            make_id AS make, model_id AS model, {integer("model_year")} AS model_year,
            coalesce(trim(prior_paint, ' ') = '1', false) AS prior_paint,
            CASE WHEN {boolean("salvage")} THEN {RUN_DATE} END AS salvage_title, transmission
        FROM (SELECT batch_id, {", ".join(LISTING_KEYS)}, min(row_id) AS first_row_id, {detail_aggs}
            FROM {valid_batch_rows(reports, "auctions")} GROUP BY ALL))"""


def same_listing(left: str, right: str) -> str:
    """Build a predicate matching two auction rows on the listing key, coalescing nulls to sentinel values."""
    null_sentinels = dict.fromkeys(
        ("auction_id", "vin", "sale_channel", "location"), "''"
    )
    null_sentinels |= dict.fromkeys(("start_date", "end_date"), SENTINEL_TIME)
    return " AND ".join(
        f"coalesce({left}.{name}, {sentinel}) = coalesce({right}.{name}, {sentinel})"
        for name, sentinel in null_sentinels.items()
    )


# The initial warehouse state. Each load below reads the CTEs prefixed with `before` and defines the next state.
WAREHOUSE_CTES = f"""
    stored_makes AS (SELECT id_car_make, {normalize("name")} AS make FROM car_make),
    stored_catalog AS {CATALOG},
    stored_vehicles AS (SELECT vin, model_id, model_year FROM vehicles)"""


def _catalog_load_ctes(state: str, before: str) -> str:
    return f"""
    {state}_new_makes AS MATERIALIZED (
        SELECT make, min(batch_id) AS batch_id, row_number() OVER (ORDER BY make) + greatest(0,
            (SELECT max(id_car_make) FROM {before}_makes), (SELECT max(id_car_make) FROM car_model)) AS id_car_make
        FROM {state}_names WHERE make IS NOT NULL AND make NOT IN (SELECT make FROM {before}_makes) GROUP BY make),
    {state}_makes AS (FROM {before}_makes UNION ALL SELECT id_car_make, make FROM {state}_new_makes),
    {state}_new_models AS MATERIALIZED (
        SELECT make, model, min(batch_id) AS batch_id, min(id_car_make) AS id_car_make,
            row_number() OVER (ORDER BY make, model) + greatest(0, (SELECT max(id_car_model) FROM {before}_catalog),
                (SELECT max(id_car_model) FROM car_model), (SELECT max(model_id) FROM vehicles)) AS id_car_model
        FROM {state}_names JOIN {state}_makes USING (make) ANTI JOIN {before}_catalog USING (make, model)
        WHERE model IS NOT NULL GROUP BY make, model),
    {state}_catalog AS (
        FROM {before}_catalog UNION ALL SELECT id_car_make, id_car_model, make, model FROM {state}_new_models),
    {state}_ids AS (
        SELECT make, model, arg_min(id_car_make, id_car_model) AS make_id, min(id_car_model) AS model_id
        FROM {state}_catalog GROUP BY make, model)"""


def listing_load_ctes(rows: str, before: str = "stored") -> str:
    """Build CTEs for the rows a listings load inserts and the resulting ``listed`` warehouse state."""
    return f"""
    listed_rows AS MATERIALIZED {valid_batch_rows(rows, "listings")},
    listed_names AS (SELECT batch_id, {normalize("vehiclemake")} AS make, {normalize("vehiclemodel")} AS model FROM listed_rows),
    {_catalog_load_ctes("listed", before)},
    listed_new_vehicles AS MATERIALIZED (
        SELECT * FROM (
            SELECT vin, batch_id, {normalize(first_non_null("vehiclemake"))} AS make,
                {normalize(first_non_null("vehiclemodel"))} AS model,
                {first_non_null(integer("vehicleyear"))} AS model_year
            FROM listed_rows WHERE vin IS NOT NULL AND vin NOT IN (SELECT vin FROM {before}_vehicles)
            GROUP BY vin, batch_id) JOIN listed_ids USING (make, model)
        QUALIFY row_number() OVER (PARTITION BY vin ORDER BY batch_id) = 1),
    listed_vehicles AS (FROM {before}_vehicles UNION ALL SELECT vin, model_id, model_year FROM listed_new_vehicles),
    listed_new_views AS MATERIALIZED {added_views(rows, "listings")}"""


SALE_COLUMNS = """vin, as_is, auction_id, buy_now_price, certified, comments, end_date, images, location,
    location_zip, pickup_region, pickup_state, pickup_zip, sale_channel, sale_date, sale_type, sale_year,
    seller_name, seller_type, start_date, title_status, url"""

VEHICLE_ATTRIBUTES = """engine_description exterior_color frame_damage fuel_type has_air_conditioner int_upholstery
    interior_color model_year prior_paint salvage_title transmission""".split()


def auction_load_ctes(reports: str, before: str = "stored") -> str:
    """Build CTEs for the rows an auction load inserts and the resulting ``sold`` warehouse state."""
    return f"""
    sold_rows AS MATERIALIZED {consolidated_auctions(reports)},
    sold_names AS (SELECT * REPLACE ({normalize("make")} AS make, {normalize("model")} AS model) FROM sold_rows),
    {_catalog_load_ctes("sold", before)},
    sold_new_readings AS MATERIALIZED (
        SELECT first_row_id, batch_id, vin, reading, sale_date AS date_taken FROM sold_rows r
        WHERE vin IS NOT NULL AND reading IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM odometer o WHERE upper(o.vin) = upper(r.vin) AND o.date_taken = r.sale_date)
            AND NOT EXISTS (SELECT 1 FROM sold_rows e WHERE upper(e.vin) = upper(r.vin) AND e.sale_date = r.sale_date
                AND e.reading IS NOT NULL AND e.batch_id < r.batch_id)),
    sold_cars AS MATERIALIZED (FROM sold_names JOIN sold_ids USING (make, model) WHERE vin IS NOT NULL),
    sold_new_vehicles AS MATERIALIZED (
        SELECT vin, batch_id, max(model_id) AS model_id, {format_each("max({0}) AS {0}", VEHICLE_ATTRIBUTES)},
            {format_each("arg_max({0}, model_id) AS {0}", ("make_id", "make", "model"))}
        FROM sold_cars r
        WHERE upper(vin) NOT IN (SELECT upper(vin) FROM {before}_vehicles)
            AND NOT EXISTS (SELECT 1 FROM sold_cars e WHERE upper(e.vin) = upper(r.vin) AND e.batch_id < r.batch_id)
        GROUP BY vin, batch_id),
    sold_vehicles AS (FROM {before}_vehicles UNION ALL SELECT vin, model_id, model_year FROM sold_new_vehicles),
    sold_new_auctions AS MATERIALIZED (
        SELECT DISTINCT batch_id, {SALE_COLUMNS}, {RUN_TIME} AS created_at FROM sold_rows r
        WHERE NOT EXISTS (SELECT 1 FROM auctions a WHERE {same_listing("a", "r")})
            AND NOT EXISTS (SELECT 1 FROM sold_rows e WHERE {same_listing("e", "r")} AND e.batch_id < r.batch_id))"""
