"""The injected duplicates, low-quality text and credential in this file are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from feedhouse.llm.jobs import load_piece_model
from feedhouse.session import run_concurrently
from tests.llm.samples import EDGE_CASE_TEXTS, prose, with_conflicting_columns

CLEAN, COPY, JUNK, LEAK, SECRET = range(-5, 0)


@pytest.fixture(scope="module")
def planted(data_root) -> dict[int, str]:
    """Build five test documents from high-quality ones, reversing the word order so they don't match the corpus."""
    data_dir = data_root / "sf0.01"
    labeled_docs = pq.read_table(data_dir / "documents.parquet").join(
        pq.read_table(data_dir / "labels.parquet"), "doc_id"
    )
    rows = labeled_docs.sort_by("doc_id").to_pylist()
    texts = [
        row["text"] for row in rows if row["quality"] and 1500 < row["n_chars"] < 4000
    ]
    reversed_texts = [
        " ".join(text.split(" ")[::-1])
        for text in texts
        if not any(map(str.isdigit, text))
    ]
    return {
        CLEAN: reversed_texts[0],
        COPY: reversed_texts[0].replace(" ", "  ", 3),
        JUNK: "$$$ ".join(reversed_texts[1].split()),
        LEAK: f"{reversed_texts[2]} {pq.read_table(data_dir / 'benchmark.parquet')['text'][0]}",
        SECRET: f"{reversed_texts[3]} password: madeupforthistest",
    }


@pytest.fixture(scope="module")
def corpus_dir(data_root, planted, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        if name == "documents":
            rows = [
                {"doc_id": doc_id, "text": text, "n_chars": len(text)}
                for doc_id, text in planted.items()
            ]
            table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, corpus_dir, planted
):
    rows_by_id = {
        row.doc_id: row for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert rows_by_id.keys() & planted.keys() == {CLEAN, SECRET}
    assert 700 < len(rows_by_id) < 850 and all(
        row.round_trip for row in rows_by_id.values()
    )
    clean, redacted = (
        load_piece_model()
        .decode(pa.array([rows_by_id[doc_id].piece_ids for doc_id in (CLEAN, SECRET)]))
        .to_pylist()
    )
    assert clean == planted[CLEAN]
    assert redacted == planted[SECRET].replace("madeupforthistest", "[REDACTED]")
    assert rows_by_id[SECRET].n_chars == len(redacted)


def test_stages_handle_edge_case_rows_and_task_retries(spark, corpus_dir, planted):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, prose(1, 30_000)]] + [
        (CLEAN, planted[CLEAN])
    ] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "CAST(NULL AS long) AS n_chars"
    )
    df = with_conflicting_columns(
        df.coalesce(2).mapInArrow(fail_on_first_attempt, df.schema),
        "score",
        "fingerprint",
    )

    def make_stage_runner(stage):
        return lambda: stage(spark, df, corpus_dir).collect()

    stage_outputs = run_concurrently(
        spark, *[make_stage_runner(stage) for _, stage in corpus_pipeline.STAGES]
    )
    assert [sum(row.doc_id == CLEAN for row in output) for output in stage_outputs] == [
        2,
        1,
        2,
        2,
        2,
    ]
    assert all(list(output[0].asDict()) == df.columns for output in stage_outputs[:-1])
    assert all(
        row.score == row.fingerprint == "mine"
        for output in stage_outputs
        for row in output
    )


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_redaction_updates_n_chars_only_for_modified_texts(spark):
    # The password is a dummy test value.
    rows = [
        (1, "password=made-up-for-a-test", 27, "mine"),
        (2, "counted otherwise", 3, None),
        (3, None, 0, "mine"),
    ]
    df = spark.createDataFrame(
        rows, "doc_id long, text string, n_chars long, row string"
    )
    redacted_df = corpus_pipeline.redact(spark, df, "")
    assert redacted_df.dtypes == df.dtypes
    assert redacted_df.collect() == [(1, "password=[REDACTED]", 19, "mine"), *rows[1:]]
