"""Corpus pipeline from raw documents to token ids: quality filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.decontamination import drop_contaminated
from feedhouse.llm.jobs import (
    QUALITY_THRESHOLD,
    load_piece_model,
    read_corpus_table,
    read_documents,
    train_quality_model,
)
from feedhouse.llm.pieces import encode_pieces
from feedhouse.llm.quality import drop_low_quality, compute_document_statistics
from feedhouse.llm.secret_scan import redact_secrets
from feedhouse.llm.simhash import drop_near_duplicates
from feedhouse.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = train_quality_model(
        spark, sf_dir, compute_document_statistics(read_documents(spark, sf_dir))
    )
    return drop_low_quality(docs, model, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. Rows without secrets are unchanged."""
    redacted = redact_secrets(docs.select("text", F.struct("*").alias("row")))
    n_chars = F.expr("IF(text != row.text, length(text), row.n_chars)")
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece token ids, verified by a round-trip decode."""
    return encode_pieces(docs, load_piece_model()).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
