"""Allow or block pages by URL using rules, with a fallback to boosted trees trained on URL features.

All logic uses DataFrame expressions; no Python runs on the executors.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.boosting import BoostedTrees, Settings, fit_boosted_trees
from feedhouse.llm.frames import column
from feedhouse.session import in_background
from feedhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Affix statistics are computed out of fold during training to prevent target leakage.
_FOLDS = 5

# Target encoding smoothing: the number of pseudo-examples at the global block rate added to each affix.
_SMOOTHING = 5.0

# URL parts to encode: the last host label, the last two host labels, the file extension and the first directory.
_AFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": r"regexp_extract(path, '[.]([A-Za-z0-9]{1,8})\\z', 1)",
    "section": "regexp_extract(path, '^/([^/]*)/', 1)",
}

_LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '[^&]+')",
    "entropy": """aggregate(
        transform(array_remove(array_distinct(split(url, '')), ''), c -> 1 - length(replace(url, c)) / length(url)),
        0D, (bits, share) -> bits - share * log2(share))""",
}

FEATURES = (
    *_LEXICAL_FEATURES,
    *(f"{kind}_{stat}" for kind in _AFFIXES for stat in ("block_rate", "share")),
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees plus materialized counts of labelled and blocked URLs for each affix type."""

    trees: BoostedTrees
    affix_counts: Mapping[str, DataFrame]
    n_examples: int
    block_rate: float


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if missing."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment; empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Ties go to the first rule listed."""
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def label_by_rules(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url"
) -> DataFrame:
    """Return (``url``, ``blocked``) training examples for URLs that match a rule."""
    verdict = matching_rule(F.col("host"), F.col("path"), rules)["verdict"]
    return (
        _parse_urls(pages, url)
        .select("url", (verdict == BLOCK).alias("blocked"))
        .filter("blocked IS NOT NULL")
    )


def _parse_urls(df: DataFrame, url: str, *extra_cols: Column) -> DataFrame:
    url_col = F.coalesce(column(url).cast("string"), F.lit(""))
    return df.select(
        url_col.alias("url"),
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
        *extra_cols,
    )


def _with_features(
    urls: DataFrame, model: UrlModel, holdout_fold: Column | None = None
) -> DataFrame:
    """Add ``FEATURES``. Spark broadcasts the counts only if their stored size allows, and splits skewed join keys."""
    urls = urls.withColumns(
        {name: F.expr(sql).cast("double") for name, sql in _LEXICAL_FEATURES.items()}
    )
    n_train = model.n_examples * (1 if holdout_fold is None else 1 - 1 / _FOLDS)

    def sum_folds(counts_col: str) -> Column:
        total = sum(F.col(counts_col)[fold] for fold in range(_FOLDS))
        return F.coalesce(
            total if holdout_fold is None else total - F.col(counts_col)[holdout_fold],
            F.lit(0),
        )

    for kind, sql in _AFFIXES.items():
        counts = model.affix_counts[kind]
        affix_features = {
            f"{kind}_block_rate": (
                sum_folds("n_blocked") + _SMOOTHING * model.block_rate
            )
            / (sum_folds("n") + _SMOOTHING),
            f"{kind}_share": sum_folds("n") / max(n_train, 1),
        }
        urls = urls.withColumn("affix", F.expr(sql)).join(counts, "affix", "left")
        urls = urls.withColumns(affix_features).drop(*counts.columns)
    return urls


def fit_url_model(
    labelled: DataFrame,
    settings: Settings = Settings(),
    url: str = "url",
    label: str = "blocked",
) -> UrlModel:
    """Fit the model on all rows with a non-null label, including duplicates. Null URLs are treated as empty."""
    examples = _parse_urls(
        labelled, url, column(label).cast("boolean").alias("blocked")
    ).filter("blocked IS NOT NULL")
    examples = materialize(
        examples.withColumn("fold", F.pmod(F.xxhash64("url"), _FOLDS).cast("int"))
    )
    n_examples, n_blocked = examples.agg(F.count("*"), F.count_if("blocked")).first()

    def count_by_fold(condition: str) -> Column:
        return F.array(
            *[
                F.expr(f"count_if(fold = {fold} AND {condition})")
                for fold in range(_FOLDS)
            ]
        )

    def count_by_affix(sql: str) -> DataFrame:
        aggregates = count_by_fold("true").alias("n"), count_by_fold("blocked").alias(
            "n_blocked"
        )
        return materialize(
            examples.groupBy(F.expr(sql).alias("affix")).agg(*aggregates)
        )

    with in_background(labelled.sparkSession) as submit:
        futures = {kind: submit(count_by_affix, sql) for kind, sql in _AFFIXES.items()}
    counts = {kind: future.result() for kind, future in futures.items()}
    base_model = UrlModel(
        BoostedTrees(0.0), counts, n_examples, (n_blocked + 1) / (n_examples + 2)
    )
    trees = fit_boosted_trees(
        _with_features(examples, base_model, F.col("fold")),
        FEATURES,
        "blocked",
        settings,
    )
    return replace(base_model, trees=trees)


def url_features(pages: DataFrame, model: UrlModel, url: str = "url") -> DataFrame:
    """Return ``url`` and the model's input ``FEATURES`` for each row."""
    return _with_features(_parse_urls(pages, url), model).select("url", *FEATURES)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``.

    A matching rule takes precedence. Otherwise a URL is blocked if its score exceeds ``threshold``, so an untrained
    model allows it by default. Null URLs and URLs without ``://`` have an empty host and path. Duplicate rows are
    preserved, and empty input produces empty output. Rows may be shuffled, so drop unneeded wide columns first.
    """
    scored = _with_features(
        _parse_urls(pages, url, F.struct("*").alias("row")), model
    ).withColumns(
        {
            "block_score": model.trees.probability(),
            "fit": matching_rule(F.col("host"), F.col("path"), rules),
        }
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    new_cols = {name: F.col(name) for name in ("host", "path")}
    new_cols |= {
        "rule": F.col("fit.name"),
        "block_score": F.col("block_score"),
        "verdict": verdict,
    }
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in pages.drop(*new_cols).columns
    ]
    return scored.select(
        *passthrough_cols, *[value.alias(name) for name, value in new_cols.items()]
    )
