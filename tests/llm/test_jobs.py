"""Check that each job returns one row per input record, on empty tables and synthetic data with nulls and duplicates."""

from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedhouse.llm import jobs
from feedhouse.session import in_background

COLUMN_VALUES = {
    "documents": {"doc_id": [1, 2], "text": ["", "Some words"]},
    "labels": {"doc_id": [1, 2], "quality": [0, 1]},
    "benchmark": {"item_id": [1], "text": ["", "some words"]},
    "embeddings": {"vec_id": [1], "embedding": [[1.0, 0.0], []], "label": [0]},
    "pages": {"page_id": [1], "url": ["", "http://a.net/"]},
    "conversations": {
        "conv_id": [1],
        "turn": [0],
        "role": ["assistant"],
        "text": ["hi"],
    },
}

CONFLICTING_NAMES = (
    "id",
    "row",
    "count",
    "score",
    "shard",
    "slot",
    "size",
    "statistics",
    "secrets",
    "host",
    "node",
)

# Maps each job to the input table whose row count it must preserve. None means one output row per conversation.
JOBS = {
    jobs.encode_documents: "documents",
    jobs.shard_documents: "documents",
    jobs.benchmark_overlap: "documents",
    jobs.language_model_scores: "documents",
    jobs.secret_findings: "documents",
    jobs.near_duplicate_documents: "documents",
    jobs.quality_scores: "documents",
    jobs.near_duplicate_embeddings: "embeddings",
    jobs.url_verdicts: "pages",
    jobs.format_conversations: None,
}


def all_combinations(table_name: str) -> pa.Table:
    """Return the Cartesian product of a table's column values and nulls, with each row duplicated."""
    combinations = product(
        *[[*values, None] for values in COLUMN_VALUES[table_name].values()]
    )
    rows = [
        dict(zip(COLUMN_VALUES[table_name], row, strict=True))
        | dict.fromkeys(CONFLICTING_NAMES, "mine")
        for row in combinations
    ]
    return pa.Table.from_pylist(rows * 2)


@pytest.fixture(scope="module", params=["odd", "empty"])
def results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp(request.param)
    is_empty = request.param == "empty"
    for table_name in COLUMN_VALUES:
        pq.write_table(
            all_combinations(table_name)[: 0 if is_empty else None],
            data_dir / f"{table_name}.parquet",
        )
    with in_background(spark) as submit:
        return is_empty, {
            job: submit(lambda job: job(spark, str(data_dir)).collect(), job)
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_does_not_drop_or_duplicate_rows(results, job):
    is_empty, futures = results
    expected_count = len(all_combinations(JOBS[job])) if JOBS[job] else 2
    rows = futures[job].result()
    assert len(rows) == (0 if is_empty else expected_count)
    nullable_columns = {
        "doc_id",
        "vec_id",
        "page_id",
        "conv_id",
        "component_id",
        "rule",
    }
    assert {
        name for row in rows for name, value in row.asDict().items() if value is None
    } <= nullable_columns
