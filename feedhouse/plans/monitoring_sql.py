"""DuckDB SQL equivalents of the jobs in :mod:`feedhouse.plans.monitoring`."""

from feedhouse.feeds import FEEDS
from feedhouse.plans.terms_sql import DATED_LISTINGS, DATED_STATS, STAGED_BY_FEED

DELIVERY_DELAYS = f"""
    WITH days AS (
        SELECT feed, dealer_id, report_day, CAST(min(CAST(staged_at AS DATE) - report_day) AS INT) AS delay
        FROM (
            SELECT 'listings' AS feed, dealer_id, report_day, staged_at FROM {DATED_LISTINGS}
            UNION ALL SELECT 'vin_stats', dealer_id, report_day, staged_at FROM {DATED_STATS})
        GROUP BY ALL)
    SELECT feed, dealer_id, count(*) AS days_delivered, max(report_day) AS last_day,
        count(*) FILTER (WHERE delay > 0) AS late_days, avg(delay) AS mean_delay, max(delay) AS longest_delay
    FROM days GROUP BY ALL"""

_BATCH_CONTENTS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, batch_id, list(cells ORDER BY cells) AS content
        FROM (
            SELECT batch_id, CAST(json_array(*COLUMNS(* EXCLUDE (row_id, batch_id, staged_at))) AS VARCHAR) AS cells
            FROM {staged})
        GROUP BY ALL""" for feed, staged in STAGED_BY_FEED.items()
)

RESENT_BATCHES = f"""
    SELECT feed, batch_id, min(batch_id) OVER (PARTITION BY feed, content) AS original_batch_id,
        len(content) AS batch_rows
    FROM ({_BATCH_CONTENTS}) QUALIFY batch_id != original_batch_id"""

_DAILY_NON_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{name}' AS column_name, CAST(staged_at AS DATE) AS staged_day,
        count(*) AS day_rows, count({name}) AS filled FROM {staged} GROUP BY ALL"""
    for feed, staged in STAGED_BY_FEED.items()
    for name in FEEDS[feed].leaves
)

FEED_FIELD_DRIFT = f"""
    WITH fills AS MATERIALIZED ({_DAILY_NON_NULL_COUNTS}),
    compared AS (
        SELECT d.*, sum(e.day_rows) AS usual_rows, sum(e.filled) AS usual_filled
        FROM fills d JOIN fills e USING (feed, column_name) WHERE d.staged_day - e.staged_day BETWEEN 1 AND 7
        GROUP BY ALL)
    SELECT feed, column_name, staged_day, day_rows, filled / day_rows AS filled_share,
        usual_filled / usual_rows AS usual_share,
        (filled_share - usual_share) / nullif(sqrt(p * (1 - p) * (1 / day_rows + 1 / usual_rows)), 0) AS z_score
    FROM (SELECT *, (filled + usual_filled) / (day_rows + usual_rows) AS p FROM compared)"""
