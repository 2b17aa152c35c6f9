from feedhouse.llm.__main__ import main
from feedhouse.llm.sharding import read_shards
from tests.compare import assert_same_rows


def test_cli_passes_job_options_and_writes_output(spark, small_dir, tmp_path):
    shards_dir = str(tmp_path / "shards")
    report_dir = str(tmp_path / "report")
    main(
        [
            "shard_documents",
            small_dir,
            "--shards-dir",
            shards_dir,
            "--n-shards",
            "2",
            "--output",
            report_dir,
        ]
    )
    assignments = (
        read_shards(spark, shards_dir).select("doc_id", "shard", "slot").collect()
    )
    assert len(assignments) == 200 and {row.shard for row in assignments} == {0, 1}
    assert_same_rows(
        spark.read.parquet(report_dir).select("doc_id", "shard", "slot").collect(),
        assignments,
    )
