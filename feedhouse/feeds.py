"""Definitions of the three vendor feeds: their fields and their staging, history and landing settings."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from feedhouse.functions.casts import (
    AMOUNT,
    BOOLEAN,
    INTEGER,
    LONG,
    SALE_DATE,
    TIME,
    TextType,
)

# Fields of a listing report entry, grouped by nested object. Column names are the lowercased field names.
LISTING_FIELD_GROUPS = {
    "vehicleInfo": (
        "classifiedAdId",
        "stockNumber",
        "vehicleYear",
        "vehicleMake",
        "vehicleModel",
        "vin",
        "stockType",
        "vehicleStatus",
        "listingPrice",
        "numberOfPhotos",
        "sellerNotes",
        "currentAge",
        "deletedAge",
        "deletedLastLeadType",
        "deletedLastLeadDateTime",
    ),
    "contactSummary": ("searchViews", "detailViews", "conversionRate", "totalContacts"),
}

# Field-to-column mapping for an auction entry, grouped by nested object. make_id and model_id hold names, not ids.
AUCTION_FIELD_GROUPS = {
    "vehicleInformation": {
        "asIs": "as_is",
        "buyNowPrice": "buy_now_price",
        "certified": "certified",
        "comments": "comments",
        "engine": "engine",
        "exteriorColor": "exterior_color",
        "frameDamage": "frame_damage",
        "fuelType": "fuel_type",
        "hasAirConditioning": "has_air_conditioning",
        "images": "images",
        "interiorColor": "interior_color",
        "interiorType": "interior_type",
        "locationZip": "location_zip",
        "make": "make_id",
        "mileage": "mileage",
        "model": "model_id",
        "odometerUnits": "odometer_units",
        "pickupLocationState": "pickup_location_state",
        "pickupLocationZip": "pickup_location_zip",
        "pickupRegion": "pickup_region",
        "priorPaint": "prior_paint",
        "salvage": "salvage",
        "sellerTypes": "seller_types",
        "titleStatus": "title_status",
        "transmission": "transmission",
        "vin": "vin",
        "year": "model_year",
    },
    "saleInformation": {
        "auctionEndDate": "auction_end_date",
        "auctionId": "auction_id",
        "auctionLocation": "auction_location",
        "auctionStartDate": "auction_start_date",
        "channel": "channel",
        "saleDate": "sale_date",
        "saleType": "sale_type",
        "saleYear": "sale_year",
        "vehicleSaleURL": "vehicle_sale_url",
    },
    "sellerInformation": {"sellerName": "seller_name"},
}

LISTING_LEAF_COLUMNS = tuple(
    name.lower() for fields in LISTING_FIELD_GROUPS.values() for name in fields
)
VIN_STATS_LEAF_COLUMNS = ("vin", "vdps", "srps")
AUCTION_LEAF_COLUMNS = tuple(
    column for fields in AUCTION_FIELD_GROUPS.values() for column in fields.values()
)

# Natural key of an auction listing, compared as raw strings. The remaining columns are the listing's details.
LISTING_KEYS = (
    "auction_id",
    "vin",
    "auction_start_date",
    "auction_end_date",
    "channel",
    "sale_date",
    "auction_location",
)
LISTING_DETAILS = tuple(
    column for column in AUCTION_LEAF_COLUMNS if column not in LISTING_KEYS
)


@dataclass(frozen=True, eq=False)
class Feed:
    """Per-feed configuration for the generic pipeline steps.

    A ``per_dealer`` feed is a retail site's daily report: it is requested and archived separately for each dealer,
    its rows have a ``report_date``, and a source column is added on landing. ``history_scope`` is the subset of
    the history key used to find the stored rows that a batch could duplicate.
    """

    name: str
    per_dealer: bool
    delimiter: str
    leaves: tuple[str, ...]
    typed: Mapping[str, TextType]
    history_key: tuple[str, ...]
    history_scope: tuple[str, ...]
    landing_columns: tuple[str, ...]
    landing_names: Mapping[str, str] = field(default_factory=dict)
    keeps_landing: bool = True

    @property
    def staged_columns(self) -> tuple[str, ...]:
        """The columns required in every staged file of the feed."""
        return ("report_date", *self.leaves) if self.per_dealer else self.leaves

    @property
    def landing_types(self) -> dict[str, TextType]:
        """The expected type of each typed column, keyed by landing column name."""
        return {
            self.landing_names.get(column, column): text_type
            for column, text_type in self.typed.items()
        }


LISTINGS = Feed(
    name="listings",
    per_dealer=True,
    delimiter=",",
    leaves=LISTING_LEAF_COLUMNS,
    typed={
        "report_date": TIME,
        "vehicleyear": INTEGER,
        "searchviews": INTEGER,
        "detailviews": INTEGER,
    },
    history_key=("dealer_id", "report_date", *LISTING_LEAF_COLUMNS),
    history_scope=("dealer_id", "report_date"),
    landing_columns=(
        "date_occurred",
        "classifiedadid",
        "source",
        "stocknumber",
        "vehicleyear",
        "date_entered",
        "vehiclemake",
        "vehiclemodel",
        "vin",
        "stocktype",
        "vehiclestatus",
        "listingprice",
        "numberofphotos",
        "sellernotes",
        "currentage",
        "deletedage",
        "deletedlastleadtype",
        "deletedlastleaddatetime",
        "srp",
        "vdp",
        "conversionrate",
        "totalcontacts",
    ),
    landing_names={
        "report_date": "date_occurred",
        "detailviews": "vdp",
        "searchviews": "srp",
    },
)

VIN_STATS = Feed(
    name="vin_stats",
    per_dealer=True,
    delimiter=",",
    leaves=VIN_STATS_LEAF_COLUMNS,
    typed={"report_date": TIME, "vdps": INTEGER, "srps": INTEGER},
    history_key=("dealer_id", "report_date", "vin"),
    history_scope=("dealer_id", "report_date"),
    landing_columns=("vdp", "srp", "source", "vin", "date_occurred", "date_entered"),
    landing_names={"report_date": "date_occurred", "vdps": "vdp", "srps": "srp"},
    keeps_landing=False,
)

AUCTIONS = Feed(
    name="auctions",
    per_dealer=False,
    delimiter="^",
    leaves=AUCTION_LEAF_COLUMNS,
    typed={
        "as_is": BOOLEAN,
        "certified": BOOLEAN,
        "has_air_conditioning": BOOLEAN,
        "salvage": BOOLEAN,
        "buy_now_price": AMOUNT,
        "mileage": LONG,
        "model_year": INTEGER,
        "sale_year": INTEGER,
        "auction_start_date": TIME,
        "auction_end_date": TIME,
        "sale_date": SALE_DATE,
    },
    history_key=(
        "auction_id",
        "auction_start_date",
        "auction_end_date",
        "vin",
        "channel",
    ),
    history_scope=("auction_end_date",),
    landing_columns=AUCTION_LEAF_COLUMNS,
)

FEEDS = {feed.name: feed for feed in (LISTINGS, VIN_STATS, AUCTIONS)}


def arrival_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify feed rows and define their arrival order.

    Staged rows use ``row_id``; rows parsed from vendor pages use ``page_id`` and their position in the page.
    """
    return ["row_id"] if "row_id" in df.columns else ["page_id", "position"]
