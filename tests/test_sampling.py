from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit, xxhash64

from holdfast.operators.sampling import (
    ClassCounts,
    assign_splits,
    compute_split_sizes,
    with_class_weights,
)
from holdfast.plans.train import split_customers
from holdfast.queries import sampling
from holdfast.runtime import create_small_df


def make_labelled_df(spark, negatives, positives):
    rows = [
        (f"k{index:05}", int(index < positives))
        for index in range(negatives + positives)
    ]
    return create_small_df(spark, rows, "row_key string, label int")


@given(st.integers(0, 10**13), st.integers(0, 10**13), st.integers(1, 10))
def test_split_sizes_are_exact_and_folds_are_balanced(negatives, positives, n_folds):
    total = negatives + positives
    sizes = compute_split_sizes(ClassCounts(negatives, positives), 0.2, n_folds)
    test_size = sizes[0][0] + sizes[1][0]
    assert [sum(class_sizes) for class_sizes in sizes] == [negatives, positives]
    assert test_size == (total + 4) // 5
    assert (
        -total < 2 * (sizes[1][0] * total - test_size * positives) <= total or not total
    )
    for fold_sizes in (
        sizes[0][1:],
        sizes[1][1:],
        [a + b for a, b in zip(sizes[0][1:], sizes[1][1:])],
    ):
        assert 0 <= min(fold_sizes) >= max(fold_sizes) - 1


@pytest.mark.parametrize("counts", [(8, 3), (1, 0), (0, 4), (0, 0), (1460, 541)])
def test_splits_are_assigned_in_hash_order(spark, counts):
    df = make_labelled_df(spark, *counts).withColumn(
        "draw", xxhash64(lit(42).cast("bigint"), "row_key")
    )
    assigned_rows = sorted(
        assign_splits(df).collect(), key=lambda row: (row.label, row.draw)
    )
    expected = [
        (
            label,
            "train" if split_index else "test",
            split_index - 1 if split_index else None,
        )
        for label, sizes in enumerate(compute_split_sizes(ClassCounts(*counts), 0.2, 5))
        for split_index, size in enumerate(sizes)
        for _ in range(size)
    ]
    assert [(row.label, row.split, row.fold) for row in assigned_rows] == expected


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark, set_conf):
    df = make_labelled_df(spark, 1500, 500)
    baseline = sorted(assign_splits(df).collect())
    set_conf("spark.sql.shuffle.partitions", "1")
    assert (
        sorted(
            assign_splits(
                df.repartition(3).sortWithinPartitions(desc("row_key"))
            ).collect()
        )
        == baseline
    )
    assert sorted(assign_splits(df, seed=1).collect()) != baseline
    test_counts_by_quartile = Counter(
        index // 500 for index, row in enumerate(baseline) if row.split == "test"
    )
    assert all(70 < count < 130 for count in test_counts_by_quartile.values())


def test_queries_and_jobs_use_the_same_split(spark, awkward_tables):
    query_folds = sorted(sampling.stratified_folds(spark, awkward_tables).collect())
    job_split_df = split_customers(spark, f"{awkward_tables}/subscribers.parquet")
    assert (
        sorted(job_split_df.select("row_key", "label", "split", "fold").collect())
        == query_folds
    )
    assert sorted(sampling.stratified_split(spark, awkward_tables).collect()) == [
        row[:3] for row in query_folds
    ]


@pytest.mark.parametrize(
    ("counts", "weights"),
    [
        ((6, 2), {(0, 2 / 3, 1), (1, 2, 3)}),
        ((0, 3), {(1, 0.5, 0)}),
        ((3, 0), {(0, 0.5, 1)}),
    ],
)
def test_class_weights(spark, counts, weights):
    assert {
        row[1:]
        for row in with_class_weights(make_labelled_df(spark, *counts)).collect()
    } == weights


def test_reading_split_does_not_recompute_hashes(spark, capsys):
    split_df = assign_splits(make_labelled_df(spark, 30, 20))
    split_df.explain()
    assert "xxhash64" not in capsys.readouterr().out
    assert split_df.columns == ["row_key", "label", "split", "fold"]
