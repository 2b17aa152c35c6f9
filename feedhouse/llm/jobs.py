"""Jobs that apply the operators to the tables in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url) and ``conversations``
(conv_id, turn, role, text). The reports hash texts and arrays into digests, so that two runs are cheap to compare.
"""

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.chat_format import ChatTemplate, format_reply_trees
from feedhouse.llm.decontamination import find_contamination
from feedhouse.llm.language_model import score_documents, train_language_model
from feedhouse.llm.pieces import PieceModel, encode_pieces, read_pieces
from feedhouse.llm.pivot_index import cluster_embeddings
from feedhouse.llm.quality import (
    QualityModel,
    fit_quality_model,
    compute_document_statistics,
)
from feedhouse.llm.reply_trees import turns_to_messages
from feedhouse.llm.secret_scan import BASE_RULES, find_secrets
from feedhouse.llm.sharding import rendezvous_shard, write_shards
from feedhouse.llm.simhash import cluster_by_simhash
from feedhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_by_rules,
)
from feedhouse.sources.tables import repartition_if_small, table_path
from feedhouse.storage.scratch import materialize, new_scratch_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
SHARDS = 24

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Per-record overhead in a shard, in addition to the text.
_KEY_BYTES = 8


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _digest(parts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(parts, separator), 256)


@cache
def _read_piece_model(path: str) -> PieceModel:
    return PieceModel(read_pieces(path))


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model from a local path, defaulting to ``PIECE_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    return _read_piece_model(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def encode_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and report its piece ids, their score and whether they decode to the original text."""
    encoded_df = encode_pieces(
        read_documents(spark, data_dir), load_piece_model(model_path)
    )
    n_pieces = F.size("piece_ids").cast("long").alias("n_pieces")
    return encoded_df.select(
        "doc_id", "piece_ids", n_pieces, "n_byte_pieces", "log_score", "round_trip"
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = SHARDS,
    shards_dir: str | None = None,
) -> DataFrame:
    """Write the documents to equally weighted shards and return a manifest of the written records.

    ``grown_shard`` is the document's shard if one more shard were added. ``law`` is the placement strategy, always
    ``key``: assignment depends only on the id and the shard count. ``shards_dir`` defaults to a scratch path.
    """
    documents_df = read_corpus_table(spark, data_dir, "documents")
    sharded_df = write_shards(
        documents_df,
        shards_dir or new_scratch_path(spark, "shards"),
        "doc_id",
        [1] * n_shards,
    )
    text = F.coalesce("text", F.lit(""))
    return sharded_df.select(
        "doc_id",
        (F.octet_length(text).cast("long") + _KEY_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(F.col("doc_id"), [1] * (n_shards + 1)).alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match the benchmark, with a count and digest of the matched items."""
    documents_df = read_documents(spark, data_dir)
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        documents_df.select("doc_id", "text"), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids"), ",").alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven folds and return the log10 probability of every document."""
    documents_df = read_documents(spark, data_dir)
    is_held_out = _in_fold(2, 7)
    model = train_language_model(documents_df.filter(~is_held_out))
    return score_documents(documents_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Report counts and a digest for the base rules, and spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        _digest(format_spans(filter_by_kind(*base_kinds)), ",").alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text with its loss mask spans."""
    formatted_df = format_reply_trees(
        turns_to_messages(read_corpus_table(spark, data_dir, "conversations"))
    )
    return formatted_df.select(
        F.col("tree_id").alias("conv_id"), "formatted", "loss_spans"
    )


def chat_digests(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format flat conversations, parse them back, and hash the parsed turns and the text in the loss spans."""
    parsed_df = format_reply_trees(turns_to_messages(turns_df), template).select(
        F.col("tree_id").alias("conv_id"),
        template.parse(F.col("formatted")).alias("turns"),
        F.array_join(
            template.loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("learnt"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _digest(lines, "").alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters_df = cluster_by_simhash(read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate edges within its label, its cluster and whether deduplication keeps it."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def train_quality_model(
    spark: SparkSession, data_dir: str, stats_df: DataFrame
) -> QualityModel:
    """Train the quality classifier on the statistics of the labeled documents, holding out one of five folds."""
    return fit_quality_model(
        stats_df, read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at ``QUALITY_THRESHOLD``."""
    stats_df = materialize(compute_document_statistics(read_documents(spark, data_dir)))
    score = train_quality_model(spark, data_dir, stats_df).probability(
        F.col("statistics")
    )
    scored_df = stats_df.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. Boosted trees trained on the URLs labeled by ``URL_RULES`` classify the rest."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(
        pages_df, fit_url_model(label_by_rules(pages_df, URL_RULES)), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )
