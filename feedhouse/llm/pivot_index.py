"""Find near-duplicate embeddings with a pivot-permutation index.

See Chavez, Figueroa and Navarro, "Effective Proximity Retrieval by Ordering Permutations" (2008), and Tellez, Chavez
and Navarro, "Succinct Nearest Neighbor Search" (2013). A vector's signature is its nearest pivots, sorted by distance.
The vector is added to the posting lists of the first few. Two vectors are a candidate pair if they share a posting
list and enough signature pivots; candidates are then verified by exact cosine similarity.

Identical vectors are deduplicated before indexing. Long posting lists are split into blocks, and each pair of blocks
(a tile) is processed separately, so a task holds at most two blocks at a time. A tile emits a link count and at most
one edge per vector, rather than every matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, cos, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from feedhouse.llm.components import with_component_ids, compute_star_edges
from feedhouse.llm.frames import column, map_column
from feedhouse.operators.joins import join_summary
from feedhouse.session import shuffle_partitions
from feedhouse.storage.scratch import materialize

_POSTING_LIST_KEYS = ["label", "width", "pivot"]
_DOT_PRODUCTS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Settings:
    """Index parameters.

    A signature has ``signature_pivots`` pivots, and the vector is indexed under the first ``posted_pivots``.
    Candidate pairs share at least ``shared_pivots``. The target pivot count is ``pivots_per_root`` times the square
    root of the largest label's vector count, and pivots are chosen from a sample of at most ``sample_size`` vectors.
    Each posting list block holds about ``block_size`` vectors.
    """

    signature_pivots: int = 8
    posted_pivots: int = 3
    shared_pivots: int = 3
    pivots_per_root: float = 2.0
    sample_size: int = 32_768
    block_size: int = 512
    seed: int = 0


def _normalize_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return the vectors as matrix rows, truncated or zero-padded to ``dim`` and L2-normalized without overflow."""
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    rows = offsets_to_row_indices(offsets)
    cols = np.arange(len(rows)) - offsets[rows]
    in_bounds = cols < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[rows[in_bounds], cols[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    for norm_order in (np.inf, 2):
        norms = np.linalg.norm(matrix, norm_order, axis=1, keepdims=True)
        matrix /= np.where(norms > 0, norms, 1)
    return matrix


def _choose_pivots(
    nodes: DataFrame, threshold: float, settings: Settings
) -> np.ndarray:
    """Sample pivots separated by at least three times the threshold angle, capped at 60 degrees.

    Pivots within one near-duplicate cluster would be ranked by noise, giving its members inconsistent signatures.
    """
    largest_group = (
        nodes.groupBy("label", "width")
        .count()
        .agg(F.max(F.struct("count", "width")))
        .first()[0]
    )
    if largest_group is None:
        return np.ones((1, 1))
    max_pivots = min(
        ceil(settings.pivots_per_root * sqrt(largest_group["count"])),
        settings.sample_size,
    )
    n_samples = min(4 * max_pivots, settings.sample_size)
    sample_key = F.pmod(F.xxhash64("upper", F.lit(settings.seed)), 1 << 40) / (1 << 40)
    oversampled = nodes.filter(sample_key < (2 * n_samples + 50) / nodes.count())
    sample = (
        oversampled.orderBy(sample_key)
        .limit(n_samples)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )

    max_similarity = cos(min(3 * acos(threshold), pi / 3))
    pivots = np.empty((max_pivots, largest_group["width"]))
    n_chosen = 0
    for vector in _normalize_vectors(sample, largest_group["width"]):
        if (
            n_chosen < max_pivots
            and not (pivots[:n_chosen] @ vector > max_similarity).any()
        ):
            pivots[n_chosen] = vector
            n_chosen += 1
    return pivots[:n_chosen]


def _signature(vector: Column, pivots: np.ndarray, length: int) -> Column:
    def iter_nearest_pivots(vectors: pa.ListArray) -> Iterator[np.ndarray]:
        batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(pivots))
        for start in range(0, len(vectors), batch_size):
            distances = (
                -_normalize_vectors(
                    vectors[start : start + batch_size], pivots.shape[1]
                )
                @ pivots.T
            )
            top_k = np.argpartition(distances, length - 1, axis=1)[:, :length]
            yield np.take_along_axis(
                top_k,
                np.argsort(np.take_along_axis(distances, top_k, 1), 1, kind="stable"),
                1,
            )

    def compute_signatures(vectors: pa.ListArray) -> pa.Array:
        pivot_ids = (
            np.concatenate(list(iter_nearest_pivots(vectors))).astype(np.int32).ravel()
        )
        return pa.FixedSizeListArray.from_arrays(pivot_ids, length).cast(
            pa.list_(pa.int32())
        )

    return map_column(vector, compute_signatures, "array<int>")


def _tile_postings(nodes: DataFrame, settings: Settings) -> DataFrame:
    """Assign each posting to a ``block`` and replicate it to every tile (``left``, ``right``) containing that block."""
    postings = nodes.withColumn(
        "pivot", F.explode(F.slice("signature", 1, settings.posted_pivots))
    )
    sizes = postings.groupBy(*_POSTING_LIST_KEYS).count().filter("count > 1")
    joined = join_summary(
        postings,
        sizes.select(
            *_POSTING_LIST_KEYS, F.ceil(F.col("count") / settings.block_size).alias("n")
        ),
        _POSTING_LIST_KEYS,
    )
    replicated = joined.selectExpr(
        "*",
        "pmod(xxhash64(node, pivot), n) AS block",
        "explode(sequence(0L, n - 1)) AS other",
    )
    tile_exprs = "least(block, other) AS left", "greatest(block, other) AS right"
    return replicated.selectExpr(
        *_POSTING_LIST_KEYS,
        *tile_exprs,
        "block",
        "node",
        "copies",
        "signature",
        "vector",
    )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = np.inf
) -> np.ndarray:
    """Count the shared pivot ids less than ``below`` for each (left, right) row pair, using posting list bitmaps."""
    pivots, inverse = np.unique(np.vstack([left, right]), return_inverse=True)
    left, right = np.split(inverse.reshape(-1, left.shape[1]), [len(left)])
    bitmaps = np.zeros((len(pivots), len(right)), np.uint8)
    bitmaps[right, np.arange(len(right))[:, None]] = 1
    bitmaps[pivots >= below] = 0
    return sum(bitmaps[pivot] for pivot in left.T)


def _link_tile(
    tile: pa.RecordBatch, threshold: float, n_posted: int, min_shared: int
) -> pa.Table:
    """Return each linked node's link count within the tile, and the root of its local component as ``low``.

    A pair that shares several posting lists is counted only in the list with the lowest pivot id.
    """
    dim, pivot, left_block, right_block = (
        tile[name][0].as_py() for name in ("width", "pivot", "left", "right")
    )
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)

    is_candidate = (
        _count_shared_pivots(signatures[left], signatures[right]) >= min_shared
    )
    is_candidate &= (
        _count_shared_pivots(
            signatures[left, :n_posted], signatures[right, :n_posted], below=pivot
        )
        == 0
    )
    if left_block == right_block:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    vectors = _normalize_vectors(tile["vector"], dim)
    src, dst = np.nonzero(
        is_candidate[np.ix_(row_mask, col_mask)]
        & (vectors[left] @ vectors[right].T >= threshold)
    )
    src, dst = left[src], right[dst]

    n_links = np.zeros(len(tile), np.int64)
    root_indices = np.arange(len(tile))
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    members, roots = compute_star_edges(src, dst)
    root_indices[members] = roots
    return pa.table(
        {"node": nodes, "n_links": n_links, "low": nodes[root_indices]}
    ).filter(n_links > 0)


def _link_nodes(nodes: DataFrame, threshold: float, settings: Settings) -> DataFrame:
    pivots = _choose_pivots(nodes, threshold, settings)
    signature_length = min(settings.signature_pivots, len(pivots))
    n_posted = settings.posted_pivots
    min_shared = min(settings.shared_pivots, signature_length)

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(
            tile.combine_chunks().to_batches()[0], threshold, n_posted, min_shared
        )

    with_signatures = materialize(
        nodes.withColumn(
            "signature", _signature(F.col("vector"), pivots, signature_length)
        )
    )
    tile_keys = [*_POSTING_LIST_KEYS, "left", "right"]
    # A tile's compute cost is not proportional to its size in bytes, so small partitions must not be coalesced.
    tiles = _tile_postings(with_signatures, settings).repartition(
        shuffle_partitions(nodes.sparkSession), *tile_keys
    )
    return tiles.groupBy(*tile_keys).applyInArrow(
        find_links, "node long, n_links long, low long"
    )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: Settings = Settings(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return each input row's key, ``n_links``, ``component_id`` (its connected component's lowest key) and ``kept``.

    Rows are linked if they have the same label (unless ``label`` is None) and dimension, and their double-precision
    cosine similarity is at least ``threshold``. The index may miss links but has no false positives. Identical
    vectors are always linked, including duplicate rows. Rows are never linked if the label is null, or if the vector
    is null, empty, all zeros or has a null or non-finite element. ``component_id`` is null only if all keys in the
    component are null. Other columns are ignored, and empty input gives empty output.
    """
    rows = embeddings.select(
        column(key).alias("id"),
        (column(label) if label else F.lit(0)).alias("label"),
        column(vector).alias("vector"),
    )
    max_abs = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    can_link = (
        F.col("label").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    # Join rows back to their nodes on a 128-bit digest to avoid shuffling the vectors a second time.
    digest_cols = [
        F.xxhash64(F.lit(half), "label", "vector").alias(half)
        for half in ("upper", "lower")
    ]

    deduped = (
        rows.filter(can_link)
        .groupBy(*digest_cols, "label", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    nodes = materialize(
        deduped.withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("vector")}
        )
    )
    tile_links = materialize(
        _link_nodes(nodes.drop("lower", "first_id"), threshold, settings)
    )

    edges = tile_links.filter("node != low").select(F.col("node").alias("high"), "low")
    components = with_component_ids(
        nodes.select("node", "upper", "lower", "first_id", "copies"), edges
    )
    node_stats = components.join(
        tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
        "node",
        "left",
    )
    row_digests = rows.select("id", can_link.alias("can_link"), *digest_cols)
    return join_summary(row_digests, node_stats, ["upper", "lower"], "left").select(
        F.col("id").alias(key),
        F.expr("IF(can_link, coalesce(n_links, 0) + copies - 1, 0L) AS n_links"),
        F.expr("IF(can_link, component_id, id) AS component_id"),
        F.expr("id <=> IF(can_link, component_id, id) AS kept"),
    )
