"""DuckDB SQL reference queries for :mod:`feedhouse.llm.jobs`, written for readability and meant for test-sized data."""

import string

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
    WITH items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS} AS words FROM benchmark),
    windows AS MATERIALIZED (
        SELECT item_id, least(len(words), 10) AS width, unnest(list_transform(
            range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
        FROM items WHERE len(words) > 0),
    texts AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
    passages AS (
        SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
            range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
        FROM texts, (SELECT DISTINCT width FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
        FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
            FROM passages JOIN windows USING (width, passage))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
        sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""
