import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.components import connected_components
from holdfast.llm.incidence import IncidenceMatrix, count_overlaps
from holdfast.llm.jaccard import JaccardJoin, _candidate_block_pairs
from holdfast.llm.shingles import build_shingle_sets
from tests.llm import corpus
from tests.llm.graphs import connected_component_ids


def plain_shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_clusters(rows):
    sets = {doc_id: plain_shingles(text) for doc_id, text in rows}
    pairs = combinations(sets, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    roots = connected_component_ids(sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(shingles), roots[doc_id], degrees[doc_id])
        for doc_id, shingles in sets.items()
    )


def near_duplicate_rows():
    """Build rows with exact duplicates, edits on both sides of the threshold, sliding windows and a shared passage."""
    rng = random.Random(5)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "one two three",
        "É x",
        "é x",
    ]
    for _ in range(160):
        edited_words = corpus.words(100, seed=1)
        for _ in range(rng.choice((0, 1, 1, 1, 2, 3, 4))):
            edited_words[rng.randrange(100)] = rng.choice(("x", "y"))
        texts.append(" ".join(edited_words))
    source_words = corpus.words(400, seed=2)
    texts += [
        " ".join(source_words[start : start + 74])
        for start in (*range(0, 200, 10), *range(211, 300, 11))
    ]
    texts += [
        f"{corpus.make_text(60, seed=3)} {corpus.make_text(suffix_length, seed=100 + suffix_length)}"
        for suffix_length in range(1, 40)
    ]
    texts += [
        corpus.make_text(30_000, seed=4),
        corpus.make_text(23_000, seed=4),
        corpus.make_text(17_000, seed=4),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_components_match_brute_force_across_many_small_blocks(spark):
    rows = near_duplicate_rows()
    components_df = JaccardJoin(block_rows=40).components(
        corpus.documents(spark, rows, partitions=3)
    )
    assert sorted(map(tuple, components_df.collect())) == [
        row[:3] for row in brute_force_clusters(rows)
    ]


def test_link_counts_match_brute_force(spark):
    rows = near_duplicate_rows()
    components_df = JaccardJoin(block_rows=40).components(
        corpus.documents(spark, rows), count_links=True
    )
    assert sorted(map(tuple, components_df.collect())) == brute_force_clusters(rows)


def test_skips_block_pairs_within_largest_component(spark):
    root_ranges = {block: (7, 7) for block in range(500)} | {500: (7, 9), 501: (3, 3)}
    rows = [
        (
            1,
            block,
            {"min_root": min_root, "max_root": max_root},
            {"n_rows": 500 if min_root == 7 else 1, "root": min_root},
            [block],
        )
        for block, (min_root, max_root) in root_ranges.items()
    ]
    schema = (
        "column long, block long, own struct<min_root: long, max_root: long>, "
        "largest struct<n_rows: long, root: long>, holders array<long>"
    )
    actual = (
        _candidate_block_pairs(corpus.table(spark, rows, schema))
        .select("block", "other_block")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (a, b) for a in root_ranges for b in root_ranges if max(a, b) >= 500
    ]


def test_deduplicate_removes_duplicates_and_preserves_columns_and_null_ids(spark):
    text = corpus.make_text(50, seed=1)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (3, None),
        (4, None),
        (5, "a"),
        (5, "b"),
    ]
    documents = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "node", "size", "component_id"
    )
    documents = documents.select("node", "text", "doc_id", "size", "component_id")
    deduplicated_df = JaccardJoin().deduplicate(documents)
    assert deduplicated_df.columns == documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        1: 1,
        None: 1,
        3: 1,
        4: 1,
        5: 2,
    }


def test_empty_table(spark):
    assert JaccardJoin().components(corpus.documents(spark, [])).collect() == []


def test_chain_spanning_partitions_forms_one_component(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "3")
    nodes = random.Random(1).sample(range(1000), 40)
    edges = [*pairwise(nodes[:30]), *pairwise(nodes[30:]), (nodes[0], nodes[0])]
    actual = dict(
        connected_components(
            corpus.table(spark, edges, "node long, root long")
        ).collect()
    )
    assert actual == {
        node: root
        for node, root in connected_component_ids(nodes, edges).items()
        if node != root
    }


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\x0b\x1c", max_size=40), max_size=6))
def test_shingle_overlap_counts_match_set_intersections(texts):
    shingle_sets = build_shingle_sets(pa.array(texts, pa.string()), 5)
    reference_sets = list(map(plain_shingles, texts))
    assert count_overlaps(shingle_sets, shingle_sets).tolist() == [
        [len(a & b) for b in reference_sets] for a in reference_sets
    ]


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(1)
    left, right = (
        rng.random((n_rows, 3000)) < np.geomspace(0.001, 0.9, 3000)
        for n_rows in (150, 90)
    )
    product = count_overlaps(
        *(
            IncidenceMatrix(np.nonzero(matrix)[1], matrix.sum(axis=1))
            for matrix in (left, right)
        )
    )
    assert np.array_equal(product, left.astype(float) @ right.T)


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)
