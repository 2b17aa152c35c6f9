"""Test the generic operators against brute-force implementations on skewed data."""

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from feedhouse.operators.collapse import (
    first_non_null_aggs,
    max_aggs,
    keep_first,
    collect_ordered_values,
)
from feedhouse.operators.columns import (
    drop_repeated_columns,
    select_and_rename,
    with_non_null_column,
)
from feedhouse.operators.graph import (
    connected_components,
    count_partners,
    deduplicate_groups,
)
from feedhouse.operators.intervals import with_overlaps
from feedhouse.operators.joins import (
    as_of_join,
    filter_first_inserts,
    join_summary,
    filter_new_records,
    prune_by_dates,
    prune_by_date_strings,
)
from feedhouse.operators.ordered import (
    exact_median,
    number_rows,
    running_totals,
    with_day_sessions,
    with_unique_ids,
)
from feedhouse.operators.spelling import find_spelling_corrections
from feedhouse.storage.scratch import materialize
from tests.compare import assert_same_rows

KEYS = ["hot"] * 4 + ["a", "b", "", None]


@pytest.fixture
def draw():
    return random.Random(7)


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregates_skip_nulls_and_keep_first_preserves_whole_rows(spark):
    records = [
        (None, 2, "V6", "blue", True),
        (None, 1, None, "red", False),
        ("x", 3, None, None, None),
    ]
    records = spark.createDataFrame(
        records, "key string, n int, engine string, colour string, flag boolean"
    )
    assert_same_rows(
        keep_first(records, ["key"], ["n"]).select("n", "engine").collect(),
        [(1, None), (3, None)],
    )
    aggregated_df = records.groupBy("key").agg(
        *first_non_null_aggs(["engine", "colour"], ["n"]),
        *max_aggs(["flag"]),
        collect_ordered_values("colour", "n"),
    )
    assert_same_rows(
        aggregated_df.collect(),
        [(None, "V6", "red", True, ["red", "blue"]), ("x", None, None, None, [])],
    )


def test_selects_columns_by_case_insensitive_name(spark):
    df = spark.sql("SELECT 1 AS Vin, 2 AS `a.b`, 3 AS vin")
    deduplicated_df = drop_repeated_columns(df)
    assert select_and_rename(deduplicated_df, ["A.B", "VIN"]).first().asDict() == {
        "a.b": 2,
        "vin": 1,
    }
    with pytest.raises(ValueError, match="missing columns: price"):
        select_and_rename(deduplicated_df, ["vin", "price"])


def test_filter_first_inserts_matches_sequential_inserts(spread_out, draw):
    rows = [
        (draw.choice(KEYS), draw.choice([1, 2, 3, None]), draw.randrange(6))
        for _ in range(300)
    ]
    existing_keys = [("hot", 1), ("hot", 1), ("", 2), (None, 3)]
    seen_keys, expected = set(existing_keys), []
    for insert_order in range(6):
        inserted = [
            row
            for row in rows
            if row[2] == insert_order and (None in row[:2] or row[:2] not in seen_keys)
        ]
        seen_keys |= {row[:2] for row in inserted}
        expected += inserted
    batch_df = spread_out.createDataFrame(rows, "vin string, day int, turn int")
    existing_df = spread_out.createDataFrame(existing_keys, "vin string, day int")
    assert_same_rows(
        filter_first_inserts(batch_df, ["vin", "day"], "turn", existing_df).collect(),
        expected,
    )
    new_rows = [row for row in rows if None in row[:2] or row[:2] not in existing_keys]
    assert_same_rows(
        filter_new_records(batch_df, existing_df, ["vin", "day"]).collect(), new_rows
    )


def test_joins_split_skewed_partitions(spread_out):
    spread_out.conf.set("spark.sql.shuffle.partitions", "32")
    spread_out.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    spread_out.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ids_df = spread_out.range(60_000, numPartitions=8)
    skewed_df = materialize(
        ids_df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "uuid() AS text", "1 AS turn")
    )
    assert "skew=true" in get_executed_plan(
        join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )
    assert "skew=true" in get_executed_plan(
        filter_first_inserts(skewed_df, ["key"], "turn")
    )


def test_keep_first_applies_group_limit_before_shuffle(spark):
    df = spark.range(9).selectExpr("id % 2 AS key", "id")
    assert "row_number(), 1, Partial" in get_executed_plan(
        keep_first(df, ["key"], ["id"])
    )


def test_batch_date_filter_is_pushed_down_to_scan(spark):
    batch_dates = [
        "1999-01-01",
        "2024-01-05",
        "2024-01-05 09:00:00",
        "N/A",
        "01/05/2024",
        None,
    ]
    existing_df, batch_df = (
        materialize(
            spark.createDataFrame([(value,) for value in date_strings], "day string")
        )
        for date_strings in ([*batch_dates, "2024-01-04", "2024-01-06"], batch_dates)
    )
    pruned_df = prune_by_date_strings(existing_df, batch_df, "day")
    assert_same_rows(pruned_df.collect(), batch_df.collect())
    assert "GreaterThanOrEqual(day,01/05/2024)" in get_executed_plan(pruned_df)


@pytest.mark.parametrize("wanted", [[], [3, 4, 5, 900], list(range(0, 1000, 5))])
def test_date_pruning_isolates_outliers_and_keeps_all_requested_dates(spark, wanted):
    existing_df = spark.range(1000).selectExpr(
        "id", "TIMESTAMP_NTZ '1970-01-01 23:59:59' + make_dt_interval(id) AS seen"
    )
    dates_df = spark.createDataFrame(
        [(n,) for n in [*wanted, None]], "n int"
    ).selectExpr("date_from_unix_date(n)")
    actual = [row.id for row in prune_by_dates(existing_df, dates_df, "seen").collect()]
    assert (
        actual == wanted
        or len(wanted) > 64
        and set(wanted) < set(actual) < set(range(1000))
    )


def test_with_non_null_column_evaluates_expression_once(spark):
    non_null_df = with_non_null_column(
        spark.range(3), "root", F.cbrt(F.try_divide(F.lit(8), "id"))
    )
    assert [row.id for row in non_null_df.collect()] == [1, 2]
    assert get_executed_plan(non_null_df).count("CBRT") == 1


def test_as_of_join(spread_out, draw):
    left, right = (
        {(draw.choice("abc"), day(draw.randrange(30))) for _ in range(size)}
        for size in (50, 15)
    )
    expected = [
        (
            key,
            as_of,
            max(
                (
                    seen
                    for right_key, seen in right
                    if right_key == key and seen <= as_of
                ),
                default=None,
            ),
        )
        for key, as_of in left
    ]
    left_df = spread_out.createDataFrame(list(left), "k string, asked date")
    right_df = spread_out.createDataFrame(list(right), "k string, seen date")
    assert_same_rows(
        as_of_join(left_df, right_df, "k", "asked", "seen").collect(), expected
    )


def test_assigns_consecutive_row_numbers_and_unique_ids(spread_out):
    skewed_df = spread_out.range(1000, numPartitions=7).filter(
        "id % 3 > 0 AND id NOT BETWEEN 100 AND 500"
    )
    df = skewed_df.selectExpr("-id AS n")
    values = sorted(n for (n,) in df.collect())
    assert_same_rows(
        number_rows(df, "id", ["n"], 50).collect(),
        [(n, row_id) for row_id, n in enumerate(values, 50)],
    )
    ids = {row.id for row in with_unique_ids(df, "id", 50).collect()}
    assert len(ids) == len(values) and 50 <= min(ids) < max(ids) < 1000


def test_running_totals_accumulate_across_partitions(spread_out, draw):
    rows = [
        (draw.choice(KEYS), position, draw.randint(-5, 50)) for position in range(400)
    ]
    expected = []
    for key, position, value in rows:
        group = [row for row in rows if row[0] == key]
        preceding = [row[2] for row in group if row[1] < position]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                sum(row[2] for row in group),
                max(preceding, default=None),
            )
        )
    df = spread_out.createDataFrame(rows, "key string, place int, x int").withColumn(
        "y", F.col("x")
    )
    totals_df = running_totals(df, ["key"], "place", sums=["x"], maxima=["y"])
    assert_same_rows(
        totals_df.select(
            "key", "place", "x", "x_before", "x_total", "y_before"
        ).collect(),
        expected,
    )


def test_exact_median(spread_out, draw):
    rows = [
        (draw.choice([*KEYS, *"cdefgh"]), Decimal(draw.randrange(60)) / 4)
        for _ in range(150)
    ]
    expected = [
        (
            key,
            float(
                statistics.median(price for row_key, price in rows if row_key == key)
            ),
        )
        for key in dict(rows)
    ]
    counts_df = (
        spread_out.createDataFrame(rows, "key string, price decimal(19,2)")
        .groupBy("key", "price")
        .count()
    )
    assert_same_rows(
        exact_median(counts_df, ["key"], "price", "median").collect(), expected
    )


def test_day_sessions_split_when_max_gap_is_exceeded(spark):
    df = spark.createDataFrame(
        [("a", day(offset)) for offset in (0, 0, 3, 7, 8)], "key string, day date"
    )
    sessions_df = with_day_sessions(df, ["key"], "day", 3).select(
        "first_day", "last_day", "days_seen"
    )
    assert_same_rows(
        sessions_df.collect(), [(day(0), day(3), 2)] * 3 + [(day(7), day(8), 2)] * 2
    )


def test_connected_components_handles_long_chain_and_large_group(spread_out, draw):
    chain = draw.sample(range(300), 300)
    large_group = range(1000, 1500)
    memberships = [
        (member, link) for link in range(299) for member in chain[link : link + 2]
    ]
    memberships += [(member, -1) for member in large_group] + [(2000, -2), (2000, -2)]
    components_df = connected_components(
        spread_out.createDataFrame(memberships, "member int, link int"),
        "member",
        ["link"],
    )
    assert_same_rows(
        components_df.collect(),
        [(n, 0) for n in range(1, 300)] + [(n, 1000) for n in large_group[1:]],
    )


def test_deduplicate_groups_preserves_all_links(spread_out):
    groups = ["ab", "ba", "aab", "c", "cc", "bcd", "dcb", "bd"]
    rows = [
        (member, group_id) for group_id, group in enumerate(groups) for member in group
    ]
    deduplicated_df = deduplicate_groups(
        spread_out.createDataFrame(rows, "member string, club int"), "member", ["club"]
    )
    members = (
        deduplicated_df.groupBy("link")
        .agg(F.sort_array(F.collect_list("member")))
        .collect()
    )
    assert sorted("".join(group) for _, group in members) == ["ab", "bcd", "bd"]


def test_counts_partners_across_bitmap_blocks(spread_out, draw):
    groups = [draw.sample(range(2500), size) for size in (1500, 700, 1, *[3] * 400)]
    partners = defaultdict(set)
    for group in groups:
        for member in group:
            partners[member].update(group)
    rows = [
        (member, group_id) for group_id, group in enumerate(groups) for member in group
    ]
    counts_df = count_partners(
        spread_out.createDataFrame(rows, "member int, club int"), "member", ["club"]
    )
    assert_same_rows(
        counts_df.collect(),
        [(member, len(co_members) - 1) for member, co_members in partners.items()],
    )


def test_interval_overlaps(spread_out, draw):
    starts = [draw.randrange(200) for _ in range(400)]
    keys = [*KEYS[:-1], *"cdefgh"]
    rows = [
        (n, draw.choice(keys), start, start + draw.choice([1, 2, 5, 9, 40]))
        for n, start in enumerate(starts)
    ]
    expected = []
    for n, key, opens, closes in rows:
        overlaps = [
            min(closes, end) - max(opens, start)
            for m, other_key, start, end in rows
            if other_key == key and m != n
        ]
        if max(overlaps) > 0:
            expected.append(
                (
                    n,
                    key,
                    opens,
                    closes,
                    sum(length > 0 for length in overlaps),
                    max(overlaps),
                )
            )
    intervals_df = spread_out.createDataFrame(
        rows, "n int, key string, opens bigint, closes bigint"
    )
    assert_same_rows(with_overlaps(intervals_df, "key").collect(), expected)


def test_spelling_corrections_use_most_frequent_word_within_one_edit(spread_out, draw):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé🚗", repeat=length)
    ]
    rows = [
        ("make", word, draw.choice([1, 2, 5, 10, 50]))
        for word in draw.sample(words, 70)
    ]
    spellings_df = spread_out.createDataFrame(
        rows, "scope string, word string, count bigint"
    )
    pairs_df = spellings_df.join(
        spellings_df.toDF("scope", "other", "other_count"), "scope"
    )
    candidate_pairs = pairs_df.filter(
        "levenshtein(word, other) = 1 AND other_count >= 5 * count"
    ).collect()
    ranked = sorted(
        candidate_pairs, key=lambda pair: (pair.word, -pair.other_count, pair.other)
    )
    expected = [
        next(candidates) for _, candidates in groupby(ranked, lambda pair: pair.word)
    ]
    assert_same_rows(
        find_spelling_corrections(spellings_df, "scope", "word", 5).collect(), expected
    )


def test_filter_first_inserts_avoids_shuffle_when_nearly_all_keys_exist(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    df = session.range(100_000).selectExpr("string(id) AS vin", "id % 7 AS turn")
    new_df = filter_first_inserts(df, ["vin"], "turn", df.filter("vin != '9'"))
    assert new_df.collect() == [("9", 2)]
    assert (
        "Exchange hashpartitioning"
        not in new_df._jdf.queryExecution().executedPlan().toString()
    )
