"""Tests for the URL filter. All URLs in this file are synthetic."""

import random
from collections import Counter
from math import exp, log2

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedhouse.llm.boosting import Settings, fit_boosted_trees
from feedhouse.llm.jobs import URL_RULES, read_corpus_table, url_verdicts
from feedhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_by_rules,
    url_features,
)
from tests.llm.samples import get_executed_plan, with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs where each blocked URL has one signal: digits, query parameters or domain."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        signal = rng.choice(["digits", "parameters", "domain", None, None, None])
        page_name = "".join(
            rng.choices(
                "0123456789" if signal == "digits" else "abcdefghij",
                k=rng.randint(6, 12),
            )
        )
        domain = rng.choice(
            ["elm", "fir"] if signal == "domain" else ["ash", "oak", "yew", "box"]
        )
        query = "&".join(
            "p=q"
            for _ in range(
                rng.randint(4, 6) if signal == "parameters" else rng.randint(0, 2)
            )
        )
        rows.append(
            (
                f"https://www.{domain}.example/{page_name}.html?{query}",
                signal is not None,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    train_df = spark.createDataFrame(
        [*generate_labelled_urls(0, 1500), (None, False), ("https://x.example/", None)],
        LABELLED_URL_SCHEMA,
    )
    return fit_url_model(
        with_conflicting_columns(train_df, "host", "fold", "length"), Settings(trees=4)
    )


def test_tree_selects_best_split_and_applies_newton_step(spark):
    df = spark.range(8).selectExpr(
        "id % 2 AS noise", "id AS `a.b`", "id AS twin", "id >= 4 AS label"
    )
    ensemble = fit_boosted_trees(
        df,
        ["noise", "a.b", "twin"],
        "label",
        Settings(trees=1, depth=1, learning_rate=1),
    )
    assert ensemble.trees[0].splits == {1: ("a.b", 3)}
    expected = [1 / (1 + exp(margin)) for margin in [1] * 4 + [-1] * 4]
    assert [
        probability for (probability,) in df.select(ensemble.probability()).collect()
    ] == pytest.approx(expected)


def test_classifies_held_out_urls_without_python_udfs(spark, model, tmp_path):
    spark.createDataFrame(
        generate_labelled_urls(1, 500), LABELLED_URL_SCHEMA
    ).write.parquet(str(tmp_path / "urls"))
    classified_df = classify_urls(spark.read.parquet(str(tmp_path / "urls")), model)
    assert not any(
        op in get_executed_plan(classified_df)
        for op in ("Python", "Arrow", "RDD", "NestedLoop", "Cartesian")
    )
    assert (
        sum(row.blocked == (row.verdict == BLOCK) for row in classified_df.collect())
        >= 490
    )


def test_model_learns_host_and_path_interactions(spark, large_dir):
    labelled_df = label_by_rules(
        read_corpus_table(spark, large_dir, "pages"), URL_RULES
    )
    model = fit_url_model(labelled_df.filter("crc32(url) % 5 != 1"))
    results = classify_urls(labelled_df.filter("crc32(url) % 5 = 1"), model).collect()
    assert (
        sum(row.blocked == (row.verdict == BLOCK) for row in results)
        >= 0.98 * len(results)
        > 100
    )


def test_url_features_match_hand_computed_values(spark, model):
    url = "http://a-1.elm.example/x//y.php?a=1&b=2#c&d"
    features, null_url_features = url_features(
        spark.createDataFrame([(url,), (None,)], "url string"), model
    ).collect()
    entropy = -sum(
        count / len(url) * log2(count / len(url)) for count in Counter(url).values()
    )
    assert features[1:9] == pytest.approx((43, 15, 3, 1, 2, 3 / 43, 2, entropy))
    assert features.domain_block_rate > 0.95 and features.top_level_share > 0.99
    assert (features.extension_block_rate, features.extension_share) == (
        pytest.approx(model.block_rate),
        0,
    )
    assert null_url_features[1:9] == (0,) * 8


def test_rules_override_model_and_other_columns_are_preserved(spark, model):
    urls = ["https://www.elm.example/abcdefgh.html"] * 2 + [
        "https://www.oak.example/abcdefgh.html"
    ]
    rules = [
        Rule(BLOCK, "example"),
        Rule(ALLOW, "elm.example"),
        Rule(BLOCK, "elm.example"),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"),
        "verdict",
        "affix",
    )
    results = classify_urls(df, model, rules).collect()
    expected = [("elm.example/", ALLOW, True)] * 2 + [("example/", BLOCK, False)]
    assert [
        (row.rule, row.verdict, row.block_score > 0.5) for row in results
    ] == expected
    assert all(row.affix == row["row"] == row["a.b"] == "mine" for row in results)
    assert classify_urls(df.limit(0), model, rules).collect() == []


def test_model_fitted_without_labels_allows_all_urls(spark):
    df = spark.createDataFrame([("https://x.example/", None)], LABELLED_URL_SCHEMA)
    classified_df = classify_urls(df, fit_url_model(df))
    assert classified_df.select("rule", "block_score", "verdict").collect() == [
        (None, 0.5, ALLOW)
    ]


def test_url_verdicts_parses_edge_case_urls_and_selects_longest_matching_rule(
    spark, tmp_path
):
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.net/en/", "", "", None),
        (
            "HTTP://WWW.Example.NET/en/Page?q=/de/#x",
            "www.example.net",
            "/en/Page",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
        ("http://example.net?next=/en/", "example.net", "", None),
        ("http://net/", "net", "/", "net/"),
        ("http://intranet/", "intranet", "/", None),
        ("http://example.net:80/", "example.net:80", "/", None),
        (
            "x\n://É.example.com/de/a\nb://org/fr/",
            "É.example.com",
            "/de/a\nb://org/fr/",
            "example.com/de/",
        ),
        ("://a.org/fr/" + "x" * 100_000, "a.org", "/fr/" + "x" * 100_000, "org/fr/"),
    ]
    pq.write_table(
        pa.table({"page_id": range(12), "url": [case[0] for case in cases]}),
        tmp_path / "pages.parquet",
    )
    results = sorted(url_verdicts(spark, str(tmp_path)).collect())
    assert [row[1:4] for row in results] == [case[1:] for case in cases]
    verdict_by_rule = {
        "net/": BLOCK,
        "example.net/en/": ALLOW,
        "example.com/de/": BLOCK,
        "org/fr/": ALLOW,
    }
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, BLOCK if row.block_score > 0.5 else ALLOW)
        for row in results
    )
