import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedhouse.llm.jobs import near_duplicate_documents
from feedhouse.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    group_fingerprints,
    simhash,
    cluster_by_simhash,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    prose,
    split_on_whitespace,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], radius: int) -> list[int]:
    nodes = range(len(fingerprints))
    edges = (
        (a, b)
        for a, b in combinations(nodes, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    components = connected_components(nodes, edges)
    return [min(components[node]) for node in nodes]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    masks = covering_masks(-1, radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert all((mask % 2**64).bit_count() >= 32 for mask in masks)
    assert all(
        covering_masks(2 ** (radius + 1) - 1, radius)
    ), "a full bucket always gets smaller"
    for flipped_bits in combinations(range(64), radius):
        difference = sum(1 << bit for bit in flipped_bits)
        assert any(mask & difference == 0 for mask in masks)


def test_simhash_of_single_shingle_equals_xxhash64(spark):
    row = (
        spark.range(1)
        .select(simhash(F.lit(" One\ttwo  É ")), F.xxhash64(F.lit("one two É")))
        .first()
    )
    assert row[0] == row[1]


def test_near_duplicate_job_matches_brute_force_reference(spark, tmp_path):
    edited_texts = [
        f"{prose(seed % 2, 1200)} {prose(seed, seed)}" for seed in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
        *edited_texts,
        prose(7, 40_000),
        prose(7, 40_000) + " more",
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = reference_components(fingerprints, 2)
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in enumerate(expected)
    )
    assert_same_rows(
        near_duplicate_documents(spark, str(tmp_path)).collect(),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
            for doc_id, component_id in enumerate(expected)
        ],
    )


def test_splitting_oversized_buckets_preserves_components(spread_out):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [0, 7, 14, 21, 28, 35, 63, 1, 8, 15, 2, 9, 3, 4]
    fingerprints = [
        base_fingerprint ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.5)
        for _ in range(300)
    ]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spread_out.createDataFrame(
        list(enumerate(signed_fingerprints)), "id long, fingerprint long"
    )
    components_df = group_fingerprints(df, bucket_size=8, links_per_task=200).select(
        "id", "component_id"
    )
    expected = reference_components(fingerprints, 2)
    assert 10 < len(set(expected)) < 200
    assert_same_rows(components_df.collect(), enumerate(expected))


def test_rejects_bucket_size_below_minimum():
    with pytest.raises(ValueError, match="buckets of 4"):
        group_fingerprints(None, bucket_size=3)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (None, "a b c"),
        (5, "A b  c"),
        (4, "a b c"),
        (4, "a b c"),
        (4, "the same id with another text"),
        (5, "an id that another group drops"),
        (None, "only rows without an id"),
        (None, "only rows without an id"),
        (8, None),
        (9, " "),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "stays"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.collect(), [input_df.collect()[i] for i in (2, 4, 5, 6, 8)]
    )
    clusters = cluster_by_simhash(input_df).select("doc_id", "component_id").collect()
    assert_same_rows(
        clusters,
        zip(
            [doc_id for doc_id, _ in rows],
            [4, 4, 4, 4, 4, 5, None, None, 8, 8],
            strict=True,
        ),
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
