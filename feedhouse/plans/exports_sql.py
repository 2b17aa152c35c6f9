"""DuckDB SQL reference queries for :mod:`feedhouse.plans.exports`."""

from feedhouse.feeds import FEEDS, Feed
from feedhouse.plans.terms_sql import STAGED_BY_FEED

JSON_RECORD_SINK = """
    WITH documents AS (
        SELECT vin, CAST(to_json(v) AS VARCHAR) AS payload FROM (
            SELECT * REPLACE (strftime(date_updated, '%Y-%m-%dT%H:%M:%S.%f') AS date_updated,
                strftime(date_created, '%Y-%m-%dT%H:%M:%S.%f') AS date_created)
            FROM vehicles) v)
    SELECT vin, payload, CAST(count(*) AS INT) AS member_count,
        coalesce(list(name ORDER BY name) FILTER (WHERE (payload ->> name) IS NULL), []) AS null_members
    FROM (SELECT *, unnest(json_keys(payload)) AS name FROM documents) GROUP BY vin, payload"""

DATABASE_QUERY_SCAN = "SELECT vin, reading, date_taken FROM odometer"


def _landing_sql(feed: Feed) -> str:
    source_exprs = {new: old for old, new in feed.landing_names.items()}
    source_exprs |= {
        "source": f"'{feed.name}'",
        "date_entered": "'2024-02-01 00:00:00'",
    }
    values_sql = ", ".join(
        source_exprs.get(name, name) for name in feed.landing_columns
    )
    return f"""SELECT '{feed.name}' AS feed, true AS is_header, {list(feed.landing_columns)} AS cells
        UNION ALL SELECT '{feed.name}', false, [{values_sql}] FROM {STAGED_BY_FEED[feed.name]}"""


LAND_IN_DATABASE = " UNION ALL ".join(map(_landing_sql, FEEDS.values()))
