import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedhouse.llm.arrays import slice_by_size, list_array, split_words
from feedhouse.llm.components import with_component_ids, compute_star_edges
from feedhouse.llm.frames import VECTOR_CHUNK_SCHEMA, sum_vectors, chunk_vector
from tests.llm.samples import connected_components, split_on_whitespace

fast_settings = settings(deadline=None, database=None, derandomize=True)


@fast_settings
@given(st.lists(st.none() | st.text("aZé \t\n\x85😀", max_size=8), max_size=6))
def test_split_words_respects_text_boundaries(texts):
    sliced = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    actual = list_array(*split_words(sliced)).to_pylist()
    assert actual == [
        [word.encode() for word in split_on_whitespace(text)] for text in texts
    ]


def test_slices_are_bounded_and_cover_all_rows():
    assert list(slice_by_size(np.array([4, 6, 50, 1, 9, 1]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
    assert not list(slice_by_size(np.array([], int), 10))


@fast_settings
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), max_size=15))
def test_star_edges_point_to_minimum_node_in_component(edges):
    components = connected_components(range(-9, 10), edges)
    members, roots = compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(members, roots, strict=True)) == {
        n: min(nodes) for n, nodes in components.items() if n != min(nodes)
    }


def test_chain_across_partitions_forms_single_component(spark):
    nodes_df = spark.range(62).selectExpr(
        "xxhash64(id) AS node", "100 - id AS first_id"
    )
    edges_df = spark.range(59, numPartitions=6).selectExpr(
        "xxhash64(id) AS high", "xxhash64(id + 1) AS low"
    )
    actual = (
        with_component_ids(nodes_df, edges_df, links_per_task=10)
        .select("first_id", "component_id")
        .collect()
    )
    assert dict(actual) == {**dict.fromkeys(range(41, 101), 41), 40: 40, 39: 39}


def test_sums_vectors_across_partitions(spark):
    def generate_vector_chunks(batches):
        for batch in batches:
            yield from (
                chunk_vector(np.arange(2500.0) * factor)
                for factor in batch["id"].to_pylist()
            )

    chunks_df = spark.range(5, numPartitions=3).mapInArrow(
        generate_vector_chunks, VECTOR_CHUNK_SCHEMA
    )
    assert np.array_equal(sum_vectors(chunks_df, 2500), np.arange(2500.0) * 10)
