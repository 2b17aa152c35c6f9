"""DuckDB SQL equivalents of the jobs in :mod:`feedhouse.plans.quality`."""

from feedhouse.feeds import (
    AUCTION_LEAF_COLUMNS,
    LISTING_DETAILS,
    LISTING_KEYS,
    LISTING_LEAF_COLUMNS,
)
from feedhouse.plans.terms_sql import (
    DATED_LISTINGS,
    DATED_STATS,
    STAGED_LISTINGS,
    STAGED_AUCTIONS,
    STAGED_BY_FEED,
    TYPED_COLUMNS,
    SENTINEL_TIME,
    format_each,
    first_non_null,
    integer,
    normalize,
    valid_vin,
    total,
)

QUARANTINE_BAD_VALUES = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, row_id, '{name}' AS column_name, batch_id, {name} AS raw_value,
            '{expected}' AS expected, count(*) OVER (PARTITION BY batch_id) AS batch_rows
        FROM {STAGED_BY_FEED[feed]} QUALIFY {name} IS NOT NULL AND {cast_expr} IS NULL"""
    for feed, columns in TYPED_COLUMNS.items()
    for name, (expected, cast_expr) in columns.items()
)

FIRST_DEALER_WINS = f"""
    WITH places AS (
        SELECT dealer_id, min(dealer_seq) AS place FROM dealers WHERE feed = 'vin_stats' GROUP BY dealer_id),
    reports AS (
        SELECT vin, report_day, dealer_id, {integer("vdps")} AS vdp,
            first_value(dealer_id) OVER (PARTITION BY vin, report_day ORDER BY place NULLS LAST, dealer_id) AS winner
        FROM {DATED_STATS} LEFT JOIN places USING (dealer_id) WHERE vin IS NOT NULL)
    SELECT vin, report_day, winner AS winner_dealer_id, count(DISTINCT dealer_id) AS dealer_count,
        count(*) FILTER (WHERE dealer_id = winner) AS kept_rows,
        count(*) FILTER (WHERE dealer_id != winner) AS dropped_rows,
        {total("if(dealer_id = winner, vdp, 0)")} AS kept_vdp, {total("if(dealer_id = winner, 0, vdp)")} AS dropped_vdp
    FROM reports GROUP BY ALL HAVING dealer_count > 1"""

AUCTION_VALUE_CONFLICTS = f"""
    WITH reports AS (
        SELECT *, min(row_id) OVER (PARTITION BY batch_id, {", ".join(LISTING_KEYS)}) AS first_row_id FROM {STAGED_AUCTIONS})
    SELECT first_row_id, column_name, batch_id, vin, list(text ORDER BY row_id) AS all_values,
        CAST(count(DISTINCT text) AS INT) AS distinct_values, arg_min(text, row_id) AS kept_value
    FROM reports UNPIVOT (text FOR column_name IN ({", ".join(LISTING_DETAILS)}))
    GROUP BY ALL HAVING distinct_values > 1"""

_RECONCILIATION_STATUSES = (
    "staged_only",
    "stored_only",
    "same_counts",
    "different_counts",
)

RECONCILE_STAGED_VIEWS = f"""
    WITH reported AS (
        SELECT 'listings' AS source, vin, report_day AS view_day, row_id, {integer("detailviews")} AS vdp,
            {integer("searchviews")} AS srp FROM {DATED_LISTINGS}
        UNION ALL SELECT 'vin_stats', vin, report_day, row_id, {integer("vdps")}, {integer("srps")} FROM {DATED_STATS}),
    staged AS (
        SELECT * FROM reported WHERE vin IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source, vin, view_day ORDER BY row_id) = 1),
    kept AS (
        SELECT *, CAST(date_occurred AS DATE) AS view_day FROM vehicle_views WHERE vin != '' AND view_day IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source, vin, view_day ORDER BY id) = 1),
    compared AS (
        SELECT source, view_day, CASE WHEN id IS NULL THEN 'staged_only' WHEN row_id IS NULL THEN 'stored_only'
            WHEN s.vdp IS DISTINCT FROM k.vdp OR s.srp IS DISTINCT FROM k.srp THEN 'different_counts'
            ELSE 'same_counts' END AS finding
        FROM staged s FULL JOIN kept k USING (source, vin, view_day))
    SELECT source, view_day,
        {format_each("count(*) FILTER (WHERE finding = '{0}') AS {0}", _RECONCILIATION_STATUSES)}
    FROM compared GROUP BY ALL"""


def _duplicate_key_check_sql(check_name: str, table: str, key: str) -> str:
    return f"""SELECT '{check_name}' AS check_name, count(*) AS checked_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS offending_rows FROM {table}"""


def _foreign_key_check_sql(check_name: str, table: str, violation_sql: str) -> str:
    return f"SELECT '{check_name}', count(*), count(*) FILTER (WHERE {violation_sql}) FROM {table}"


_UNKNOWN_VIN = "vin IS NULL OR vin NOT IN (SELECT vin FROM vehicles)"
_AUCTION_KEY = f"""{format_each("coalesce({0}, '')", ("auction_id", "vin", "sale_channel", "location"))},
    coalesce(start_date, {SENTINEL_TIME}), coalesce(end_date, {SENTINEL_TIME})"""

WAREHOUSE_INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        _duplicate_key_check_sql("repeated_make", "car_make", normalize("name")),
        _duplicate_key_check_sql(
            "repeated_model", "car_model", f"id_car_make, {normalize('name')}"
        ),
        _duplicate_key_check_sql("repeated_vehicle", "vehicles", normalize("vin")),
        _duplicate_key_check_sql(
            "repeated_view", "vehicle_views", "vin, source, date_occurred"
        ),
        _duplicate_key_check_sql(
            "repeated_reading", "odometer", "upper(vin), date_taken"
        ),
        _duplicate_key_check_sql("repeated_auction", "auctions", _AUCTION_KEY),
        _foreign_key_check_sql(
            "model_without_make",
            "car_model",
            "id_car_make NOT IN (SELECT id_car_make FROM car_make)",
        ),
        _foreign_key_check_sql(
            "vehicle_without_model",
            "vehicles",
            "model_id NOT IN (SELECT id_car_model FROM car_model)",
        ),
        _foreign_key_check_sql(
            "vehicle_wrong_make",
            "vehicles",
            "make_id != (SELECT id_car_make FROM car_model WHERE id_car_model = model_id)",
        ),
        _foreign_key_check_sql("view_without_vehicle", "vehicle_views", _UNKNOWN_VIN),
        _foreign_key_check_sql("auction_without_vehicle", "auctions", _UNKNOWN_VIN),
    ]
)

FEED_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{name}' AS column_name, {total("n")} AS row_count,
            {total("if(text IS NULL, n, 0)")} AS null_count, count(text) AS distinct_count,
            CAST(max(length(text)) AS INT) AS max_length,
            first(text ORDER BY n DESC, text) FILTER (WHERE text IS NOT NULL) AS top_value,
            coalesce(max(n) FILTER (WHERE text IS NOT NULL), 0) AS top_count
        FROM (SELECT nullif({name}, '') AS text, count(*) AS n FROM staged_{feed} GROUP BY text)"""
    for feed, columns in {
        "listings": LISTING_LEAF_COLUMNS,
        "auctions": AUCTION_LEAF_COLUMNS,
    }.items()
    for name in columns
)

FEED_VINS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, {normalize('vin')} AS vin FROM {relation} WHERE vin IS NOT NULL"
    for feed, relation in STAGED_BY_FEED.items()
)

VIN_QUALITY = f"""
    WITH counted AS (
        SELECT vin, count(*) FILTER (WHERE feed = 'listings') AS listing_rows,
            count(*) FILTER (WHERE feed = 'vin_stats') AS stats_rows,
            count(*) FILTER (WHERE feed = 'auctions') AS auction_rows
        FROM ({FEED_VINS}) GROUP BY vin),
    remainders AS (
        SELECT vin, sum([8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2][place] * CASE
            WHEN sign <= '9' THEN ascii(sign) - ascii('0') WHEN sign <= 'H' THEN ascii(sign) - ascii('A') + 1
            WHEN sign <= 'R' THEN ascii(sign) - ascii('J') + 1 ELSE ascii(sign) - ascii('S') + 2 END) % 11 AS remainder
        FROM (SELECT vin, range AS place, vin[range] AS sign FROM counted, range(1, 18)) GROUP BY vin)
    SELECT vin, CASE WHEN length(vin) != 17 THEN 'bad_length'
            WHEN regexp_matches(vin, '[^0-9A-Z]|[IOQ]') THEN 'bad_character'
            WHEN vin = repeat(vin[1], 17) THEN 'placeholder'
            WHEN vin[9] != if(remainder = 10, 'X', CAST(remainder AS VARCHAR)) THEN 'bad_check_digit' END AS defect,
        listing_rows, stats_rows, auction_rows
    FROM counted JOIN remainders USING (vin) WHERE defect IS NOT NULL"""

FREQUENT_VINS = f"""
    SELECT feed, vin, count(*) AS row_estimate, CAST(sum(count(*)) OVER (PARTITION BY feed) AS BIGINT) AS feed_rows
    FROM ({FEED_VINS}) GROUP BY feed, vin QUALIFY row_estimate >= 0.0025e0 * feed_rows"""


def _vehicle_description_sql(
    prefix: str, relation: str, make: str, model: str, year: str
) -> str:
    return f"""(SELECT {valid_vin("vin")} AS vin, {first_non_null(normalize(make))} AS {prefix}_make,
        {first_non_null(normalize(model))} AS {prefix}_model, {first_non_null(integer(year))} AS {prefix}_year
        FROM {relation} GROUP BY 1)"""


CROSS_FEED_VEHICLE_CONFLICTS = f"""
    SELECT *, {format_each("if(listing_{0} != auction_{0}, ['{0}'], [])", ("make", "model", "year"), " || ")} AS conflicts
    FROM {_vehicle_description_sql("listing", STAGED_LISTINGS, "vehiclemake", "vehiclemodel", "vehicleyear")}
    JOIN {_vehicle_description_sql("auction", STAGED_AUCTIONS, "make_id", "model_id", "model_year")} USING (vin)
    WHERE len(conflicts) > 0"""

# DuckDB's levenshtein counts bytes, so edit distance 1 is checked with character-based substring comparisons.
MODEL_SPELLING_CANDIDATES = f"""
    WITH spellings AS (
        SELECT make, model, count(*) AS n FROM (
            SELECT {normalize("vehiclemake")} AS make, {normalize("vehiclemodel")} AS model FROM {STAGED_LISTINGS}
            UNION ALL SELECT {normalize("make_id")}, {normalize("model_id")} FROM {STAGED_AUCTIONS})
        WHERE make IS NOT NULL AND model IS NOT NULL GROUP BY ALL)
    SELECT a.make, a.model, a.n AS row_count, b.model AS suggested_model, b.n AS suggested_rows
    FROM (SELECT *, unnest(range(length(model) + 1)) AS cut FROM spellings) a
    JOIN spellings b ON b.make = a.make AND b.n >= 5 * a.n
    WHERE left(a.model, cut) = left(b.model, cut) AND (
        substr(a.model, cut + 2) IN (substr(b.model, cut + 1), substr(b.model, cut + 2))
        OR substr(a.model, cut + 1) = substr(b.model, cut + 2))
    QUALIFY row_number() OVER (PARTITION BY a.make, a.model ORDER BY b.n DESC, b.model) = 1"""
