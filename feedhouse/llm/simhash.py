"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Pagh, "Locality-sensitive
Hashing without False Negatives" (2016). Clustering reads each text once and shuffles only fingerprints and IDs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_batch_slices,
    split_words,
    utf8_bytes,
)
from feedhouse.llm.components import (
    EDGES_PER_TASK,
    with_component_ids,
    compute_star_edges,
)
from feedhouse.llm.frames import column, map_column
from feedhouse.operators.collapse import keep_first
from feedhouse.operators.columns import stack
from feedhouse.operators.joins import join_summary
from feedhouse.storage.scratch import materialize

BUCKET_SIZE = 512

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle as a ragged array (values, offsets) with one row per text."""
    words, offsets = split_words(texts)
    empty, space = (pa.scalar(value, words.type) for value in (b"", b" "))
    data, word_starts = utf8_bytes(pc.binary_join_element_wise(words, empty, space))
    n_words = np.diff(offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_words = concat_ranges(offsets[:-1], n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(width, n_shingles)] - 1

    buffer = data.tobytes()
    hashes = np.empty(len(starts), "<u8")
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        spans = zip(
            starts[batch_slice].tolist(), ends[batch_slice].tolist(), strict=True
        )
        hashes[batch_slice] = [
            xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans
        ]
    return hashes, lengths_to_offsets(n_shingles)


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, offsets = _shingle_hashes(texts, shingle_words)
    bin_offsets = offsets_to_row_indices(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash fingerprint as a long. A bit is set if over half of the shingle hashes set it.

    Text is split on whitespace and ASCII-lowercased. Every occurrence of a shingle counts. Text with fewer than
    ``shingle_words`` words forms a single shingle; null or blank text has fingerprint 0.
    """
    return map_column(
        text.cast("string"), partial(_fingerprints, shingle_words=shingle_words), "long"
    )


def covering_masks(bits: int, radius: int) -> list[int]:
    """Return submasks of ``bits`` such that any ``radius`` of these bits are all excluded by at least one mask.

    Each bit and each mask is assigned a nonzero binary vector of length ``radius + 1``. A mask contains the bits
    whose vectors are not orthogonal to its own. Since ``radius`` vectors cannot span the space, some mask is
    orthogonal to all of them. The first bits are assigned basis vectors, so no mask is empty if there are more
    than ``radius`` bits. Masks are signed to match Spark's long type.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    set_bits = [
        1 << pos if pos < 63 else -1 << pos for pos in range(64) if bits >> pos & 1
    ]
    return [
        sum(
            bit
            for index, bit in enumerate(set_bits)
            if (vectors[index % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _split_buckets(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Split each bucket by applying covering masks to the bits in which its members can still differ."""
    refined = {
        mask: sorted(
            {mask | extra_bits for extra_bits in covering_masks(~mask, radius)}
        )
        for mask in masks
    }
    map_args = ", ".join(
        f"{mask}L, array({', '.join(f'{child}L' for child in refined[mask])})"
        for mask in sorted(masks)
    )
    exploded = entries.select(
        "node", F.explode(F.expr(f"map({map_args})[mask]")).alias("mask")
    )
    return exploded.withColumn("key", F.expr("node & mask"))


def _build_candidate_buckets(
    nodes: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Build buckets of at most ``bucket_size`` fingerprints so that every pair within ``radius`` shares a bucket.

    Oversized buckets are split repeatedly. Their members are distinct, so they shrink as fewer bits are left to vary.
    """
    entries = _split_buckets(
        nodes.select("node", F.lit(0).cast("long").alias("mask")), [0], radius
    )
    levels = []
    while True:
        bucket_counts = materialize(
            entries.groupBy("key", "mask").count().filter("count > 1")
        )
        within_limit = F.col("count") <= bucket_size
        levels.append(
            entries.join(
                bucket_counts.filter(within_limit), ["key", "mask"], "left_semi"
            )
        )
        if bucket_counts.filter(~within_limit).isEmpty():
            break
        oversized = entries.join(
            bucket_counts.filter(~within_limit), ["key", "mask"], "left_semi"
        )
        masks = [
            mask
            for (mask,) in bucket_counts.filter(~within_limit)
            .select("mask")
            .distinct()
            .collect()
        ]
        entries = materialize(_split_buckets(oversized, masks, radius).distinct())
    return stack(
        level.groupBy("key", "mask").agg(F.collect_list("node").alias("nodes"))
        for level in levels
    )


def _find_near_pairs(
    buckets: pa.ListArray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs within Hamming distance ``radius``. Each pass compares bucket members ``gap`` positions apart."""
    nodes = buckets.flatten().to_numpy()
    offsets = lengths_to_offsets(buckets.value_lengths().to_numpy())
    bits = nodes.view(np.uint64)
    positions = np.arange(len(nodes))
    n_following = offsets[1:][offsets_to_row_indices(offsets)] - positions - 1
    left_nodes, right_nodes = [], []
    for gap in range(1, n_following.max() + 1):
        positions = positions[n_following[positions] >= gap]
        matches = positions[
            np.bitwise_count(bits[positions] ^ bits[positions + gap]) <= radius
        ]
        left_nodes.append(nodes[matches])
        right_nodes.append(nodes[matches + gap])
    return np.concatenate(left_nodes), np.concatenate(right_nodes)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    bucket_size: int = BUCKET_SIZE,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add ``component_id``, the minimum ID in the connected component, to each (``id``, ``fingerprint``) row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, with no false negatives.
    Identical fingerprints are first merged into one node, and each task emits only a spanning forest of the edges
    it finds. ``fingerprints`` is read twice.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["nodes"], 1 << 19):
                star_edges = compute_star_edges(
                    *_find_near_pairs(batch["nodes"][batch_slice], max_distance)
                )
                yield pa.record_batch(list(star_edges), ["high", "low"])

    if bucket_size < 2**max_distance:
        raise ValueError(
            f"a distance of {max_distance} needs buckets of {2**max_distance} or more"
        )
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("id").alias("first_id")
        )
    )
    buckets = _build_candidate_buckets(nodes, max_distance, bucket_size).select("nodes")
    edges = materialize(buckets.mapInArrow(generate_edges, "high long, low long"))
    components = with_component_ids(nodes, edges, links_per_task).select(
        F.col("node").alias("fingerprint"), "component_id"
    )
    return join_summary(fingerprints, components, ["fingerprint"])


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's key, ``fingerprint`` and ``component_id`` (the minimum key in its cluster).

    Null and blank texts form one cluster, along with any text whose fingerprint is near 0. Duplicate rows are
    preserved. Rows with null keys are clustered normally, but ``component_id`` is null only if every key in the
    cluster is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = documents.select(
        column(key).alias("id"),
        simhash(column(text), shingle_words).alias("fingerprint"),
    )
    clustered = group_fingerprints(materialize(fingerprints), max_distance)
    return clustered.select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one full row per :func:`cluster_by_simhash` cluster: the one with the lowest key, nulls last.

    Ties on the key are broken deterministically.
    """
    row_id = F.struct(
        column(key).isNull().alias("unnamed"),
        column(key).alias("key"),
        F.xxhash64(column(text)).alias("digest"),
    ).alias("id")
    fingerprints = materialize(
        documents.select(
            row_id, simhash(column(text), shingle_words).alias("fingerprint")
        )
    )
    id_counts = (
        group_fingerprints(fingerprints, max_distance)
        .groupBy("id", F.expr("id = component_id AS stays"))
        .count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT stays OR count > 1"))

    packed = documents.select(row_id, F.struct("*").alias("row"))
    deduped = join_summary(packed, duplicate_ids, ["id"], "left_anti")
    if not duplicate_ids.filter("stays").isEmpty():
        tied_rows = join_summary(
            packed, duplicate_ids.filter("stays"), ["id"], "left_semi"
        )
        deduped = stack(
            [
                deduped,
                keep_first(
                    tied_rows.withColumn("spelled", F.to_json("row")),
                    ["id"],
                    ["spelled"],
                ),
            ]
        )
    return deduped.select("row.*")
