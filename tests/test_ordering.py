import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from holdfast.operators.ordering import OrderedGroups
from holdfast.runtime import create_small_df
from tests.comparing import assert_same_rows

SCHEMA = "key string, place int, amount int"


def make_skewed_rows():
    rng = random.Random(4)
    return [
        (rng.choice(["hot"] * 14 + [None, None, "a", "z"]), position, rng.randrange(5))
        for position in range(300)
    ]


def by_hand(rows, group_by_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: -row[1]):
        groups[row[0] if group_by_key else None].append(row)
    for group in groups.values():
        amounts, odd_amounts = [row[2] for row in group], [
            None,
            *(row[2] if row[2] % 2 else None for row in group),
            None,
        ]
        nonzero_indices = [index for index, amount in enumerate(amounts) if amount]
        for row_number, i in enumerate(nonzero_indices, 1):
            yield *group[i], sum(amounts[: i + 1]), sum(amounts), odd_amounts[
                i
            ], odd_amounts[i + 2], row_number


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("in_several_slices", [True, False])
def test_window_operations_match_reference_implementation(
    spark, request, keys, in_several_slices
):
    if in_several_slices:
        request.getfixturevalue("sliced")
    odd_amount = when(col("amount") % 2 == 1, col("amount"))
    result = (
        OrderedGroups.sort(
            create_small_df(spark, make_skewed_rows(), SCHEMA), keys, [desc("place")]
        )
        .with_running_sums(so_far="amount")
        .with_totals(total="amount")
        .with_previous("before", odd_amount)
        .with_next("after", odd_amount)
        .where(col("amount") > 0)
        .with_row_number("number")
    )
    assert_same_rows(result.rows.collect(), by_hand(make_skewed_rows(), bool(keys)))


def test_hot_key_is_distributed_across_partitions(spark, sliced):
    ordered = OrderedGroups.sort(
        create_small_df(spark, make_skewed_rows(), SCHEMA), ["key"], ["place"]
    )
    row_counts = Counter(
        row[0]
        for row in ordered.rows.where("key = 'hot'")
        .select(spark_partition_id())
        .collect()
    )
    assert len(row_counts) == 3
    assert max(row_counts.values()) < 0.6 * row_counts.total()
