"""Test helpers for running DuckDB queries, comparing unordered results and inspecting scan metrics."""

import math
from collections import Counter
from pathlib import Path

import duckdb

from feedhouse.schemas import TABLES


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def _normalize_value(value):
    """Recursively convert lists, structs and rows to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _mask_floats(row: tuple) -> tuple:
    return tuple("a float" if isinstance(value, float) else value for value in row)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and duplicate counts match, ignoring order. Floats are compared with a tolerance."""
    actual, expected = (
        [_normalize_value(row) for row in rows] for rows in (actual, expected)
    )
    actual_counts, expected_counts = (
        Counter(map(_mask_floats, rows)) for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}; {len(missing)} missing: {missing[:2]}"

    def sort_key(row: tuple) -> tuple:
        return repr(_mask_floats(row)), [
            value for value in row if isinstance(value, float)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        float_pairs = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if isinstance(pair[0], float)
        ]
        assert all(
            math.isclose(*pair, rel_tol=1e-9, abs_tol=1e-12) for pair in float_pairs
        ), f"{actual_row} is not {expected_row}"


def sum_scan_metric(df, dir_name: str, metric: str) -> int:
    """Collect the DataFrame and sum ``metric`` across file scans of directories named ``dir_name``."""

    def iter_scans(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            yield node
        elif node_type == "AdaptiveSparkPlanExec" or node_type.endswith(
            "QueryStageExec"
        ):
            yield from iter_scans(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        for index in range(node.children().size()):
            yield from iter_scans(node.children().apply(index))

    df.collect()
    scans = iter_scans(df._jdf.queryExecution().executedPlan())
    matching_scans = [
        scan
        for scan in scans
        if f"/{dir_name}/" in scan.relation().location().rootPaths().toString()
    ]
    return sum(scan.longMetric(metric).value() for scan in matching_scans)
