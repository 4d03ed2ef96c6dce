import math

import numpy as np

from holdfast.llm.embedding_dedup import PivotIndex
from tests.llm import corpus
from tests.llm.graphs import connected_component_ids

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def vector_with_similarity(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def expected_adjacency(vectors, labels):
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def embeddings(spark, vectors, labels):
    return corpus.table(
        spark,
        [(n, list(row[0]), row[1]) for n, row in enumerate(zip(vectors, labels))],
        EMBEDDING_SCHEMA,
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    originals = list(rng.normal(size=(900, 64)))
    vectors = originals + [
        vector_with_similarity(v, 0.931 if n % 3 else 0.929, rng)
        for n, v in enumerate(originals)
    ]
    labels = [n % 2 for n in range(900)] * 2
    embeddings_df = embeddings(spark, vectors, labels)
    index = PivotIndex()
    result_df = index.near_duplicates(embeddings_df)
    actual = np.array([row.n_links for row in sorted(result_df.collect())])
    expected = expected_adjacency(vectors, labels).sum(axis=1)
    assert expected.sum() == 1200 and np.all(actual <= expected)
    assert actual.sum() / expected.sum() >= 0.95
    assert (
        index.recall(embeddings_df, result_df, probes=2000)
        == actual.sum() / expected.sum()
    )


def test_dense_cluster_link_counts_are_exact_across_blocks(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=64)
    vectors = [
        *rng.normal(size=(300, 64)),
        *(vector_with_similarity(centre, 0.999, rng) for _ in range(150)),
        *[centre] * 30,
    ]
    vectors = list(rng.permutation(vectors))
    labels = [int(n % 10 == 0) for n in range(len(vectors))]
    adjacency = expected_adjacency(vectors, labels)
    roots = connected_component_ids(range(len(vectors)), zip(*np.nonzero(adjacency)))
    result_df = PivotIndex(block_rows=40).near_duplicates(
        embeddings(spark, vectors, labels)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_dense_clusters_and_boundary_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = list(rng.normal(size=(100, 64)))
    for centre in rng.normal(size=(2, 64)):
        vectors += [vector_with_similarity(centre, 0.99999, rng) for _ in range(300)]
        # Reflect each boundary vector about the centre. Those just past half the threshold angle do not match their reflection.
        boundary = [
            vector_with_similarity(centre, cosine, rng)
            for cosine in np.linspace(0.975, 0.99, 20)
        ]
        vectors += boundary + [
            2 * (vector @ centre) / (centre @ centre) * centre - vector
            for vector in boundary
        ]
    labels = [0] * len(vectors)
    adjacency = expected_adjacency(vectors, labels)
    roots = connected_component_ids(range(len(vectors)), zip(*np.nonzero(adjacency)))
    result_df = PivotIndex(block_rows=50).near_duplicates(
        embeddings(spark, vectors, labels)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_similarities_within_rounding_error_of_threshold_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    vectors = [
        centre,
        *(
            vector_with_similarity(centre, 0.93 + delta, rng)
            for delta in np.linspace(-2e-6, 2e-6, 60)
        ),
    ]
    labels = [0] * len(vectors)
    adjacency = expected_adjacency(vectors, labels)
    exhaustive_index = PivotIndex(
        max_pivots=2, posted_in=2, min_shared=1, block_rows=16
    )
    result_df = exhaustive_index.near_duplicates(embeddings(spark, vectors, labels))
    assert 25 < adjacency[0].sum() < 35
    assert [row.n_links for row in sorted(result_df.collect())] == adjacency.sum(
        axis=1
    ).tolist()


def test_dense_cluster_members_are_paired_only_with_blocks_outside_cluster(spark):
    postings = [(n, 0, 0, -1 if n < 10 else 3 if n < 30 else 5) for n in range(1030)]
    postings += [(n, 0, 1, 5) for n in range(30, 1030)]
    postings_df = corpus.table(
        spark, postings, "node long, space int, pivot int, crowd int"
    )
    tile_counts = dict(
        PivotIndex(block_rows=10)
        ._in_tiles(postings_df)
        .groupBy("node")
        .count()
        .collect()
    )
    assert tile_counts == {
        n: 103 if n < 10 else 101 if n < 30 else 3 for n in range(1030)
    }


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    rows.append((None, [1.0, 2.0], 1))
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e30, 2e30], 1),
        (32, [1e-30, 2e-30], 1),
    ]
    expected_duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    embeddings_df = corpus.with_conflicting_columns(
        corpus.table(spark, rows, EMBEDDING_SCHEMA), "vector", "node", "kept", "space"
    )
    actual = PivotIndex().near_duplicates(embeddings_df).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        expected_singletons + expected_duplicates, key=str
    )


def test_empty_table(spark):
    empty_df = corpus.table(spark, [], EMBEDDING_SCHEMA)
    result_df = PivotIndex().near_duplicates(empty_df)
    assert result_df.collect() == [] and PivotIndex().recall(empty_df, result_df) == 1
