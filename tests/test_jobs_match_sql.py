"""Check that every job with reference SQL matches it exactly, on both generated and edge-case tables."""

import importlib
import importlib.util
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter

from feedhouse.plans.directory import Job, all_jobs
from feedhouse.session import in_background
from tests.compare import assert_same_rows, run_sql

JOBS = all_jobs()


def get_reference_sql(job: Job) -> str | None:
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
CASES = [
    (name, tables) for name in JOBS_WITH_SQL for tables in ("small_dir", "odd_dir")
]


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir):
    """Map each selected case to a future of its result columns, rows and physical plans.

    On the edge-case tables, the plan of every write is captured too. The jobs run concurrently because they spend
    most of their time in query planning.
    """
    captured_plans = ContextVar("noted_plans", default=None)
    original_init = DataFrameWriter.__init__

    def get_physical_plan(df) -> str:
        return df._jdf.queryExecution().sparkPlan().toString()

    def spy_writer_init(writer, df):
        if captured_plans.get() is not None:
            captured_plans.get().append(get_physical_plan(df))
        original_init(writer, df)

    def run_job(name: str, data_dir: str):
        plans = []
        captured_plans.set(plans if data_dir == odd_dir else None)
        result_df = JOBS[name](spark, data_dir)
        return (
            result_df.columns,
            result_df.collect(),
            "\n".join([*plans, get_physical_plan(result_df)]),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, in_background(spark) as submit:
        patch.setattr(DataFrameWriter, "__init__", spy_writer_init)
        yield {
            (case["name"], case["tables"]): submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_reference_sql(request, outcomes, name, tables):
    columns, rows, plan = outcomes[name, tables].result()
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(tables), get_reference_sql(JOBS[name])
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert (
        rows or tables != "odd_dir"
    ), "the awkward tables should give every job something to find"
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
