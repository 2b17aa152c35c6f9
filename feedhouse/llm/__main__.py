"""Run a corpus job on a data directory, and show or write its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedhouse.llm import jobs
from feedhouse.session import build_session

_JOBS = (
    jobs.quality_scores,
    jobs.url_verdicts,
    jobs.near_duplicate_documents,
    jobs.near_duplicate_embeddings,
    jobs.benchmark_overlap,
    jobs.secret_findings,
    jobs.language_model_scores,
    jobs.format_conversations,
    jobs.encode_documents,
    jobs.shard_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m feedhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
        if job is jobs.shard_documents:
            subparser.add_argument(
                "--shards-dir", required=True, help="a new folder for the shards"
            )
            subparser.add_argument("--n-shards", type=int, default=jobs.SHARDS)
        if job is jobs.encode_documents:
            subparser.add_argument(
                "--model-path", help="a SentencePiece model with byte fallback"
            )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


if __name__ == "__main__":
    main()
