"""DuckDB SQL equivalents of the steps in :mod:`feedhouse.plans.steps.values`."""

from feedhouse.plans.terms_sql import (
    AUCTION_RECORDS,
    STAGED_LISTINGS,
    PAGE_CTES,
    STAGED_AUCTIONS,
    RUN_DATE,
    RUN_TIME,
    TYPED_COLUMNS,
    SENTINEL_TIME,
    boolean,
    format_each,
    to_miles,
    normalize,
    scrub,
    valid_batch_rows,
)

SCRUB_TEXT = (
    f"SELECT page_id, coalesce({scrub('body', ',')}, body) AS body FROM feed_pages"
)

NORMALIZE_NAME = f"SELECT row_id, {normalize('vehiclemake')} AS make, {normalize('vehiclemodel')} AS model FROM {STAGED_LISTINGS}"

JOIN_IMAGE_URLS = (
    f'WITH {PAGE_CTES} SELECT page_id, "position", images FROM {AUCTION_RECORDS}'
)

JOIN_SELLER_TYPES = (
    f'WITH {PAGE_CTES} SELECT page_id, "position", seller_types FROM {AUCTION_RECORDS}'
)

SPLIT_IMAGES = (
    f"SELECT row_id, string_split(images, '||||') AS images FROM {STAGED_AUCTIONS}"
)

ARRAY_FIRST_NON_NULL = (
    "SELECT auction_id, vin, list_any_value(images) AS cover_image FROM auctions"
)


def _typed(target_type: str) -> str:
    columns = [
        f"{cast_expr} AS {name}"
        for name, (type_name, cast_expr) in TYPED_COLUMNS["auctions"].items()
        if type_name == target_type
    ]
    return f"SELECT row_id, {', '.join(columns)} FROM {valid_batch_rows(STAGED_AUCTIONS, 'auctions')}"


CAST_INTEGER = _typed("integer")

CAST_BOOLEAN = _typed("boolean")

CAST_MONEY = _typed("amount")

CAST_DATETIME = _typed("time")

PARSE_SALE_DATE = _typed("sale date")

REQUEST_DATE_PARTS = f"""
    SELECT page_id, {format_each("CAST({0}(request_date) AS INT) AS {0}", ("day", "month", "year"))},
        strftime(request_date, '%m%%2F%d%%2F%Y') AS encoded_date
    FROM feed_pages"""

ODOMETER_MILES = f"SELECT row_id, odometer_units, {to_miles('mileage', 'odometer_units')} AS reading FROM {STAGED_AUCTIONS}"

FLAG_TO_DATE = f"""
    SELECT row_id, if(trim(frame_damage, ' ') = '1', {RUN_DATE}, NULL) AS frame_damage,
        if({boolean("salvage")}, {RUN_DATE}, NULL) AS salvage_title
    FROM {STAGED_AUCTIONS}"""

FLAG_TO_BOOLEAN = f"SELECT row_id, coalesce(trim(prior_paint, ' ') = '1', false) AS prior_paint FROM {STAGED_AUCTIONS}"

COALESCE_SENTINEL = f"""
    SELECT {format_each("coalesce({0}, '') AS {0}", ("auction_id", "vin", "sale_channel", "location"))},
        coalesce(start_date, {SENTINEL_TIME}) AS start_date, coalesce(end_date, {SENTINEL_TIME}) AS end_date
    FROM auctions"""

RUN_CLOCK = f"""
    SELECT row_id, {RUN_TIME} AS loaded_at, {RUN_DATE} AS load_day,
        CAST({RUN_DATE} - CAST(staged_at AS DATE) AS INT) AS days_waited
    FROM staged_auctions"""
