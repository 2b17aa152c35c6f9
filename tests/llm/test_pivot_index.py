import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from feedhouse.llm.jobs import near_duplicate_embeddings
from feedhouse.llm.pivot_index import Settings, cluster_embeddings
from tests.compare import assert_same_rows
from tests.llm.samples import connected_components, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
NAN, INFINITY = float("nan"), float("inf")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_adjacency(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    normalized = l2_normalize(vectors.astype(np.float64))
    return (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


def test_high_recall_and_no_false_positives_near_similarity_threshold(spark, tmp_path):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(1200, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_to_cosine(originals, 0.9801, rng),
            rotate_to_cosine(originals, 0.9799, rng),
        ]
    )
    vectors, labels = (
        vectors.astype(np.float32),
        np.arange(len(vectors), dtype=np.int32) % 2,
    )
    table = pa.table(
        {"vec_id": range(len(vectors)), "embedding": list(vectors), "label": labels}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")

    actual = sorted(near_duplicate_embeddings(spark, str(tmp_path)).collect())
    n_links = np.array([row.n_links for row in actual])
    expected = reference_adjacency(vectors, labels).sum(axis=1)
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.97 * expected.sum() == 0.97 * 2400
    assert all(
        row.component_id == (row.vec_id % 1200 if row.n_links else row.vec_id)
        for row in actual
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_dense_cluster_split_into_blocks_counts_each_edge_once(spread_out):
    rng = np.random.default_rng(1)
    random_vectors = l2_normalize(rng.normal(size=(300, 16)))
    dense_cluster = rotate_to_cosine(
        np.repeat(random_vectors[:1], 200, axis=0), 0.988, rng
    )
    angles = np.arange(12)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]
    vectors = np.vstack(
        [random_vectors, dense_cluster, np.repeat(dense_cluster[:2], 40, axis=0), chain]
    )

    adjacency = reference_adjacency(vectors, np.zeros(len(vectors)))
    components = connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency), strict=True)
    )
    df = spread_out.createDataFrame(
        [(n, vector, None) for n, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )
    actual_df = cluster_embeddings(
        df, settings=Settings(block_size=50), label=None
    ).drop("kept")
    assert_same_rows(
        actual_df.collect(),
        [
            (vec_id, adjacency[vec_id].sum(), min(members))
            for vec_id, members in components.items()
        ],
    )


def test_clustering_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INFINITY],
        [-INFINITY, 1.0],
    ]
    valid_cases = [
        ((1, [1.0, 0.0], 0), (1, 5, 1, True)),
        ((1, [1.0, 0.0], 0), (1, 5, 1, True)),
        ((2, [1.0, -0.0], 0), (2, 5, 1, False)),
        ((3, [1e300, 1e290], 0), (3, 5, 1, False)),
        ((4, [1e-300, 0.0], 0), (4, 5, 1, False)),
        ((None, [2.0, 0.0], 0), (None, 5, 1, False)),
        ((5, [1.0, 0.0], 1), (5, 0, 5, True)),
        ((6, [1.0, 0.0], None), (6, 0, 6, True)),
        ((7, [1.0, 0.0], None), (7, 0, 7, True)),
        ((8, [-1.0, 0.0], 0), (8, 0, 8, True)),
        ((9, [1.0], 0), (9, 0, 9, True)),
        ((10, [0.0, 0.0, 1.0], 0), (10, 1, 10, True)),
        ((11, [0.0, 0.0, 2.0], 0), (11, 1, 10, False)),
    ]
    cases = valid_cases + [
        ((vec_id, vector, 0), (vec_id, 0, vec_id, True))
        for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([row for row, _ in cases], EMBEDDING_SCHEMA),
        "vector",
        "node",
        "kept",
    )
    assert_same_rows(
        cluster_embeddings(df).collect(), [expected for _, expected in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_embeddings(spark.createDataFrame([], EMBEDDING_SCHEMA)).collect() == []
    )
