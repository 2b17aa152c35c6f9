"""Validate vendor requests from their response pages and explode the usable pages into entries."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import getitem
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.feeds import AUCTIONS, FEEDS, LISTINGS, VIN_STATS, Feed
from feedhouse.operators.collapse import aggregate_by_key, total
from feedhouse.operators.joins import join_summary
from feedhouse.session import shuffle_partitions
from feedhouse.sources.nested_leaves import JSON_STRING, quote_nested_leaves
from feedhouse.storage.scratch import materialize

REQUEST_KEY = ["feed", "batch_id"]

# Path to the array of entries in each feed's response.
_ENTRY_PATHS = {
    LISTINGS: "TotalMetricsResult.vehicleDetailsResult",
    VIN_STATS: "vin_stats",
    AUCTIONS: "listings",
}
_AUCTION_TOTAL_FIELD = "totalListings"

# The objects and arrays expected inside an entry. Any others are treated as leaves and read as raw JSON text.
_ENTRY_SHAPES = {
    LISTINGS: {"vehicleInfo": {}, "contactSummary": {}},
    VIN_STATS: {},
    AUCTIONS: {
        "vehicleInformation": {"images": [{}], "sellerTypes": []},
        "saleInformation": {},
        "sellerInformation": {},
    },
}

# Randomized so that it cannot collide with a field in a response body.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Spark's JSON reader normalizes some numbers (12.50 to 12.5, 1e3 to 1000.0), so they are quoted before parsing.
# A cheap prefilter finds the few bodies that may contain one; the exact pattern also skips string literals.
_LOSSLESS_NUMBER_PATTERN = r"(?:-?[1-9]\d*+|0|-?\d{1,7}\.(?:\d{0,2}[1-9]|0))(?![\d.eE])"
_MAYBE_LOSSY_NUMBER_PATTERN = rf'"\s*+:\s*+(?=[-\d])(?!{_LOSSLESS_NUMBER_PATTERN})'
_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{JSON_STRING}|{_LOSSLESS_NUMBER_PATTERN})*+)(-?\d[\d.eE+-]*+)'
)


def _nested_field_ddl(path: str, sql_type: str) -> str:
    """Build the DDL for a field of type ``sql_type``, nested in structs along the dotted ``path``."""
    field, _, subpath = path.partition(".")
    return (
        f"{field}:struct<{_nested_field_ddl(subpath, sql_type)}>"
        if subpath
        else f"{field}:{sql_type}"
    )


def _parse_json_field(path: str, sql_type: str, body: Column | str = "body") -> Column:
    """Extract a field from ``body``, or null if it is missing, has the wrong type, or the body is not strict JSON.

    The parser stops after the first value and ignores trailing content. To detect this, the body is wrapped in an
    array and followed by a unique sentinel, which is the second of two elements only if the body is a single value.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        body,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    element_type = (
        f"struct<{_nested_field_ddl(path, sql_type)},{_SENTINEL_FIELD}:boolean>"
    )
    parsed = F.array(
        F.from_json(
            wrapped,
            f"{_SENTINEL_FIELD} array<{element_type}>, fault string",
            _STRICT_JSON_OPTIONS,
        )
    )

    def is_valid(page: Column) -> Column:
        return (
            page["fault"].isNull()
            & (F.array_size(page[_SENTINEL_FIELD]) == 2)
            & F.get(page[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD]
        )

    return reduce(
        getitem,
        path.split("."),
        F.get(F.get(F.filter(parsed, is_valid), 0)[_SENTINEL_FIELD], 0),
    )


def with_entry_counts(
    pages: DataFrame, feeds: Collection[Feed] = FEEDS.values()
) -> DataFrame:
    """Filter pages to ``feeds`` and add an ``entries`` count, which is null if the body lacks its feed's envelope.

    Entries are parsed as empty structs to skip their contents, falling back to strings if any is not an object.
    """

    def count_entries(feed: Feed) -> Column:
        sizes = [
            F.array_size(_parse_json_field(_ENTRY_PATHS[feed], f"array<{entry_type}>"))
            for entry_type in ("struct<>", "string")
        ]
        if feed is AUCTIONS:
            return F.when(
                _parse_json_field(_AUCTION_TOTAL_FIELD, "string").isNotNull(),
                F.coalesce(*sizes, F.lit(0)),
            )
        return F.coalesce(*sizes)

    counts = {
        feed.name: F.when(F.col("feed") == feed.name, count_entries(feed))
        for feed in feeds
    }
    return pages.filter(F.col("feed").isin(*counts)).withColumn(
        "entries", F.coalesce(*counts.values())
    )


# The request outcome implied by a page, using the first matching rule; null if pagination continues.
_PAGE_OUTCOME_EXPR = """
    CASE
        WHEN page_id IS NULL THEN 'incomplete'
        WHEN status = 404 AND feed != 'auctions' THEN IF(page = 1, 'not_available', 'ok')
        WHEN status = 401 AND feed = 'listings' THEN 'unauthorized'
        WHEN entries IS NULL THEN 'bad_body'
        WHEN feed = 'vin_stats' OR (feed = 'auctions' AND entries = 0) THEN 'ok'
    END
"""


@dataclass(frozen=True)
class ValidationResult:
    """Vendor pages and the outcomes of their requests.

    ``read`` has a row for page 1 of every request and for each later page that was received or is missing.
    """

    pages: DataFrame
    read: DataFrame

    def outcomes(self) -> DataFrame:
        """Return one row per request with its ``outcome``, the ``last_page`` read and its number of ``entries``."""
        return self.read.groupBy(*REQUEST_KEY, "outcome", "last_page").agg(
            total("entries").alias("entries")
        )

    def successful(self) -> DataFrame:
        """Return the feed and batch id of each request that completed with no missing or failed pages."""
        return self.read.filter("page = last_page AND outcome = 'ok'").select(
            *REQUEST_KEY
        )

    def usable_pages(self) -> DataFrame:
        """Return the pages of successful requests, excluding superseded attempts, out-of-range pages and final 404s.

        Bodies compress well but are slow to parse, so they are repartitioned by the join key across all tasks.
        """
        repartitioned = self.pages.repartition(
            shuffle_partitions(self.pages.sparkSession), "page_id"
        )
        return repartitioned.join(
            self.read.filter("entries IS NOT NULL").select("page_id"),
            "page_id",
            "left_semi",
        )

    def failed_pages(self) -> DataFrame:
        """Return all pages of unsuccessful requests, with their status, body and the request's ``outcome``.

        The join key includes the page number to avoid skew from requests with many pages. Pages without a valid
        number are joined as page 1.
        """
        failures = self.read.filter("outcome != 'ok'").select(
            *REQUEST_KEY, F.col("page").alias("_page"), "outcome"
        )
        keyed_pages = self.pages.withColumn("_page", F.greatest("page", F.lit(1)))
        return keyed_pages.join(failures, [*REQUEST_KEY, "_page"]).drop("_page")


def validate_requests(
    pages: DataFrame, feeds: Collection[Feed] = FEEDS.values()
) -> ValidationResult:
    """Derive each request's outcome from its first terminal or failed page, using the latest response per page.

    Every page emits placeholder rows for page 1 and for the next page. A placeholder with no matching response
    marks a missing page, so gaps are detected by aggregation, without sorting a request or holding it in one task.
    The bodies are not shuffled.
    """
    expected_pages = with_entry_counts(pages, feeds).selectExpr(
        *REQUEST_KEY,
        "status",
        "entries",
        "stack(3, page, page_id, try_add(page, 1), NULL, 1, NULL) AS (page, page_id)",
    )
    page_outcomes = materialize(
        expected_pages.filter("page >= 1")
        .groupBy(*REQUEST_KEY, "page")
        .agg(
            *[
                F.max_by(name, "page_id").alias(name)
                for name in ("page_id", "status", "entries")
            ]
        )
        .withColumn("verdict", F.expr(_PAGE_OUTCOME_EXPR))
    )
    outcome_aggs = F.min("page").alias("last_page"), F.min_by("verdict", "page").alias(
        "outcome"
    )
    request_outcomes = aggregate_by_key(
        page_outcomes.filter("verdict IS NOT NULL"), REQUEST_KEY, *outcome_aggs
    )
    joined = join_summary(page_outcomes, request_outcomes, REQUEST_KEY)
    is_usable = (
        "outcome = 'ok' AND IF(feed = 'listings', page < last_page, page <= last_page)"
    )
    feed_pages = pages.filter(F.col("feed").isin([feed.name for feed in feeds]))
    return ValidationResult(
        feed_pages,
        materialize(
            joined.withColumn("entries", F.expr(f"IF({is_usable}, entries, NULL)"))
        ),
    )


def _collect_field_names(shape: dict | list) -> list[str]:
    fields = shape.items() if isinstance(shape, dict) else ()
    return [
        field_name
        for name, child in fields
        for field_name in (name, *_collect_field_names(child))
    ]


def _preserve_leaf_literals(pages: DataFrame, feed: Feed) -> DataFrame:
    """Quote leaf values that Spark would normalize. Only bodies that may have nested leaves go to the Python UDF."""
    body = F.col("body")
    path = _ENTRY_PATHS[feed].split(".")
    field_names = _collect_field_names(_ENTRY_SHAPES[feed])
    shape = reduce(
        lambda acc, field: {field: acc}, reversed(path), [_ENTRY_SHAPES[feed]]
    )

    @F.arrow_udf("string")
    def quote_leaves(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [text and quote_nested_leaves(text, shape) for text in bodies.to_pylist()],
            pa.string(),
        )

    # Match an object or array in an unexpected field or inside sellerTypes. The envelope accounts for a few matches.
    unexpected_field = "".join(f'(?<!"{name}")' for name in field_names)
    nested_array_pattern = rf'\s*+\[(?:[^"\[\]{{]++|{JSON_STRING})*+[\[{{]'
    nested_leaf_pattern = rf'"(?=\s*+:\s*+[\[{{]){unexpected_field}|"sellerTypes"\s*+:{nested_array_pattern}'

    # Most bodies have no nested leaves or lossy numbers; rule them out in a single pass anchored on colons.
    after_unexpected_field = "".join(f'(?<!"{name}":)' for name in field_names)
    prefilter_pattern = (
        rf':(?!")(?:(?=\s*+[-\d])(?<=["\s]:)(?!\s*+{_LOSSLESS_NUMBER_PATTERN})'
        rf'|(?=\s*+[\[{{])(?:{after_unexpected_field}|(?<="sellerTypes":)(?={nested_array_pattern})))'
    )
    flagged_pages = pages.withColumn(
        "_is_odd", F.regexp_count(body, F.lit(prefilter_pattern)) > len(path)
    )
    may_have_nested_leaf = F.col("_is_odd") & (
        F.regexp_count(body, F.lit(nested_leaf_pattern)) > len(path)
    )
    quoted_pages = flagged_pages.withColumn(
        "body", F.coalesce(quote_leaves(F.when(may_have_nested_leaf, body)), body)
    )
    may_have_lossy_number = F.col("_is_odd") & body.rlike(_MAYBE_LOSSY_NUMBER_PATTERN)
    quoted_body = F.regexp_replace(body, _LOSSY_NUMBER_PATTERN, '$1"$2"')
    return quoted_pages.withColumn(
        "body", F.when(may_have_lossy_number, quoted_body).otherwise(body)
    ).drop("_is_odd")


def explode_page_entries(pages: DataFrame, feed: Feed, entry_type: str) -> DataFrame:
    """Explode a feed's usable pages into one row per JSON object ``entry``, with its zero-based ``position``.

    Each page is parsed in a single pass. If an entry does not match ``entry_type``, the page's entries are parsed
    individually instead, so one malformed entry does not affect the others.
    """
    path, body = _ENTRY_PATHS[feed], F.col("body")
    # Read as text, a string containing JSON looks like an object. Mask its opening brace to tell them apart.
    fallback_entries = F.zip_with(
        _parse_json_field(path, "array<string>"),
        _parse_json_field(
            path, "array<string>", F.replace(body, F.lit('"{'), F.lit('"_'))
        ),
        lambda text, masked_text: F.when(
            masked_text.startswith("{"), F.from_json(text, entry_type)
        ),
    )
    entries = F.coalesce(
        _parse_json_field(path, f"array<{entry_type}>"), fallback_entries
    )
    return (
        _preserve_leaf_literals(pages.filter(F.col("feed") == feed.name), feed)
        .select(
            "page_id",
            "batch_id",
            "dealer_id",
            "request_date",
            F.posexplode(entries).alias("position", "entry"),
        )
        .filter("entry IS NOT NULL")
    )
