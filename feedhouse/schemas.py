"""Schemas of the input and warehouse tables."""

from collections.abc import Mapping

from feedhouse.feeds import (
    AUCTION_LEAF_COLUMNS,
    LISTING_LEAF_COLUMNS,
    VIN_STATS_LEAF_COLUMNS,
)
from feedhouse.functions.casts import MONEY
from feedhouse.functions.text import quoted

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())


def string_columns(*names: str) -> dict[str, str]:
    """Return a schema with a string column for each name."""
    return dict.fromkeys(names, "string")


_STAGING_COLUMNS = {
    "row_id": "bigint",
    "batch_id": "bigint",
    "staged_at": "timestamp_ntz",
}
_CATALOG_COLUMNS = {
    "name": "string",
    "id_car_type": "int",
    "date_created": "timestamp_ntz",
    "date_updated": "timestamp_ntz",
}

INPUT_TABLES: dict[str, Schema] = {
    "dealers": {
        "dealer_seq": "bigint",
        **string_columns("feed", "dealer_id", "dealer_name"),
    },
    "feed_pages": {
        "page_id": "bigint",
        "batch_id": "bigint",
        **string_columns("feed", "dealer_id"),
        "request_date": "date",
        "page": "int",
        "status": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "staged_listings": {
        **_STAGING_COLUMNS,
        **string_columns("dealer_id", "report_date", *LISTING_LEAF_COLUMNS),
    },
    "staged_vin_stats": {
        **_STAGING_COLUMNS,
        **string_columns("dealer_id", "report_date", *VIN_STATS_LEAF_COLUMNS),
        "extras": "array<struct<field_name:string,field_value:string>>",
    },
    "staged_auctions": {**_STAGING_COLUMNS, **string_columns(*AUCTION_LEAF_COLUMNS)},
    "dropped_files": {
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "field_delimiter": "string",
        "content": "binary",
    },
}

WAREHOUSE_TABLES: dict[str, Schema] = {
    "car_make": {"id_car_make": "bigint", **_CATALOG_COLUMNS},
    "car_model": {
        "id_car_model": "bigint",
        "id_car_make": "bigint",
        **_CATALOG_COLUMNS,
    },
    "vehicles": {
        **string_columns("vin", "engine_description", "exterior_color"),
        "frame_damage": "date",
        "fuel_type": "string",
        "has_air_conditioner": "boolean",
        **string_columns("int_upholstery", "interior_color"),
        "model_id": "bigint",
        "make_id": "bigint",
        "model_year": "int",
        "prior_paint": "boolean",
        "salvage_title": "date",
        "transmission": "string",
        "date_updated": "timestamp_ntz",
        "date_created": "timestamp_ntz",
    },
    "vehicle_views": {
        "id": "bigint",
        "vdp": "int",
        "srp": "int",
        **string_columns("source", "vin"),
        "date_occurred": "timestamp_ntz",
        "date_created": "timestamp_ntz",
    },
    "odometer": {"vin": "string", "reading": "bigint", "date_taken": "date"},
    "auctions": {
        "vin": "string",
        "as_is": "boolean",
        "auction_id": "string",
        "buy_now_price": MONEY,
        "certified": "boolean",
        "comments": "string",
        "end_date": "timestamp_ntz",
        "images": "array<string>",
        **string_columns(
            "location", "location_zip", "pickup_region", "pickup_state", "pickup_zip"
        ),
        "sale_channel": "string",
        "sale_date": "date",
        "sale_type": "string",
        "sale_year": "int",
        **string_columns("seller_name", "seller_type"),
        "start_date": "timestamp_ntz",
        **string_columns("title_status", "url"),
        "created_at": "timestamp_ntz",
    },
}

TABLES = INPUT_TABLES | WAREHOUSE_TABLES
