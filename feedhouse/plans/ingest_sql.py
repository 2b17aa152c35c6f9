"""DuckDB SQL equivalents of the jobs in :mod:`feedhouse.plans.ingest`."""

from feedhouse.plans.terms_sql import (
    JANUARY,
    LISTING_RECORDS,
    STAGED_LISTINGS,
    PAGE_CTES,
    STAGED_VIN_STATS,
    STATS_RECORDS,
    scrub,
    total,
)

REQUEST_FANOUT = f"""
    SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY day, dealer_seq) AS run_order, day AS request_date,
        dealer_seq, dealer_id, CASE feed
            WHEN 'listings' THEN 'customerId=' || dealer_id
                || strftime(day, '&day=%-d&month=%-m&year=%Y&start=1&pageSize=100')
            WHEN 'vin_stats' THEN '{{"start_date": "' || day || '", "end_date": "' || day || '"}}'
            ELSE strftime(day, 'pageSize=1000&pageNumber=1&SALE_DATE=%m%%2F%d%%2F%Y') END AS request_text
    FROM {JANUARY}, (
        SELECT feed, dealer_seq, dealer_id FROM dealers WHERE feed IN ('listings', 'vin_stats')
        UNION ALL SELECT 'auctions', NULL, NULL)"""

VALIDATE_RESPONSES = f"""
    WITH {PAGE_CTES}
    SELECT *,
        (SELECT {total("entries")} FROM usable_pages p WHERE p.feed = r.feed AND p.batch_id = r.batch_id) AS entries
    FROM requests r"""

EXTRACT_LISTING_METRICS = (
    f"WITH {PAGE_CTES} SELECT * EXCLUDE (row_id) FROM {LISTING_RECORDS}"
)


def vin_stats_with_extras(predicate: str) -> str:
    """Build a query for VIN statistics records with the extra fields whose ``text`` satisfies ``predicate``."""
    return f"""
        WITH {PAGE_CTES},
        members AS (
            SELECT row_id, unnest(json_keys(entry)) AS name, {scrub("unnest(entry ->> '$.*')", ",")} AS text
            FROM records WHERE feed = 'vin_stats'),
        further AS (
            SELECT row_id, list(struct_pack(field_name := name, field_value := text) ORDER BY name) AS extras
            FROM members WHERE name NOT IN ('vin', 'vdps', 'srps', 'date') AND {predicate} GROUP BY row_id)
        SELECT * EXCLUDE (row_id) REPLACE (coalesce(extras, []) AS extras)
        FROM {STATS_RECORDS} LEFT JOIN further USING (row_id)"""


EXTRACT_VIN_STATS = vin_stats_with_extras("text IS NOT NULL")

LAND_LISTING_METRICS = f"""
    SELECT row_id, report_date AS date_occurred, classifiedadid, 'listings' AS source, stocknumber, vehicleyear,
        '2024-02-01 00:00:00' AS date_entered, vehiclemake, vehiclemodel, vin, stocktype, vehiclestatus, listingprice,
        numberofphotos, sellernotes, currentage, deletedage, deletedlastleadtype, deletedlastleaddatetime,
        searchviews AS srp, detailviews AS vdp, conversionrate, totalcontacts
    FROM {STAGED_LISTINGS}"""

LAND_VIN_STATS = f"""
    SELECT row_id, vdps AS vdp, srps AS srp, 'vin_stats' AS source, vin, report_date AS date_occurred,
        '2024-02-01 00:00:00' AS date_entered
    FROM {STAGED_VIN_STATS}"""

FILE_MANIFEST = """
    SELECT *,
        CASE WHEN size_bytes = 0 THEN 'empty' WHEN first_copy = file_name THEN 'new' ELSE 'resent' END AS file_state
    FROM (
        SELECT file_name, octet_length(content) AS size_bytes, modified_at,
            first_value(file_name) OVER (PARTITION BY content ORDER BY modified_at, file_name) AS first_copy
        FROM dropped_files)"""
