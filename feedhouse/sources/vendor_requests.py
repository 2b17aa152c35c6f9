"""Vendor request planning: one request per configured dealer and day, and one per auction sale date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.feeds import AUCTIONS, LISTINGS, VIN_STATS
from feedhouse.functions.dates import explode_date_range
from feedhouse.operators.columns import stack
from feedhouse.operators.ordered import number_rows

# Templates for the listing report query string (dealer, day, month, year, page) and the auction search
# form body (page, sale date).
_LISTING_QUERY = "customerId=%s&day=%d&month=%d&year=%d&start=%s&pageSize=100"
_AUCTION_FORM = "pageSize=1000&pageNumber=%s&SALE_DATE=%s"


def request_date_fields(request_date: Column | str) -> dict[str, Column]:
    """Return the date parts and the URL-encoded date that the vendor APIs expect."""
    return {
        "day": F.dayofmonth(request_date),
        "month": F.month(request_date),
        "year": F.year(request_date),
        "encoded_date": F.url_encode(F.date_format(request_date, "MM/dd/yyyy")),
    }


def request_text(page: str = "1") -> Column:
    """Build the request text for one page from the ``feed``, ``dealer_id`` and ``request_date`` columns.

    Credentials are excluded. The transport adds them, so they are never stored in a table.
    """
    fields = request_date_fields("request_date")
    listing_query = F.format_string(
        _LISTING_QUERY,
        "dealer_id",
        fields["day"],
        fields["month"],
        fields["year"],
        F.lit(page),
    )
    stats_body = F.format_string(
        '{"start_date": "%1$s", "end_date": "%1$s"}',
        F.col("request_date").cast("string"),
    )
    auction_form = F.format_string(_AUCTION_FORM, F.lit(page), fields["encoded_date"])
    feed = F.col("feed")
    return (
        F.when(feed == LISTINGS.name, listing_query)
        .when(feed == VIN_STATS.name, stats_body)
        .otherwise(auction_form)
    )


def plan_requests(dealers_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Build all requests for a date range. ``run_order`` starts at 1 per feed, ordered by date, then ``dealer_seq``."""
    feed_dealers_df = dealers_df.filter(
        F.col("feed").isin(LISTINGS.name, VIN_STATS.name)
    )
    numbered_df = number_rows(
        feed_dealers_df.select("feed", "dealer_seq", "dealer_id"),
        "place",
        ["feed", "dealer_seq"],
    )
    offsets_df = numbered_df.groupBy("feed").agg(
        F.min("place").alias("top"), F.count("*").alias("per_day")
    )
    per_dealer_df = numbered_df.join(F.broadcast(offsets_df), "feed").withColumn(
        "place", F.expr("place - top + 1")
    )
    per_sale_date_df = dealers_df.sparkSession.range(1, 2, numPartitions=1).select(
        F.lit(AUCTIONS.name).alias("feed"),
        F.col("id").alias("place"),
        F.col("id").alias("per_day"),
    )
    day_offset = F.datediff("request_date", F.lit(start_date))
    return (
        stack([per_dealer_df, per_sale_date_df])
        .withColumn("request_date", explode_date_range(start_date, end_date))
        .select(
            "feed",
            (day_offset * F.col("per_day") + F.col("place")).alias("run_order"),
            "request_date",
            "dealer_seq",
            "dealer_id",
            request_text().alias("request_text"),
        )
    )
