"""Check that physical plans and data distribution scale to large tables."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from holdfast import runtime, skew
from holdfast.models.terms import TermModel
from holdfast.operators import cleaning, metrics, retention, serving
from holdfast.sources.tables import load_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cleaning_shuffles_once_after_partial_aggregation(spark, small_tables, plan_of):
    plan = plan_of(
        cleaning.clean_customers(load_table(spark, small_tables, "subscribers"))
    )
    assert count_shuffles(plan) == 1
    assert "partial_min(customer_id" in plan


def test_score_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_tables, plan_of
):
    plan = plan_of(
        metrics.count_labels_by_score(
            metrics.filter_valid_scores(
                load_table(spark, small_tables, "holdout_scores")
            )
        )
    )
    assert "ReadSchema: struct<model:string,label:int,score:double>" in plan
    assert (
        "In(label, [0,1]), GreaterThanOrEqual(score,0.0), LessThanOrEqual(score,1.0)"
        in plan
    )


def test_scoring_uses_no_shuffle_join_or_python_udf(spark, small_tables, plan_of):
    model = TermModel.current(load_table(spark, small_tables, "model_terms"))
    plans = [
        plan_of(
            retention.customer_scores(
                load_table(spark, small_tables, "subscribers"), model
            )
        ),
        plan_of(
            retention.prediction_reasons(
                load_table(spark, small_tables, "subscribers"), model
            )
        ),
        plan_of(
            serving.predict_valid_requests(
                load_table(spark, small_tables, "score_requests"), model
            )
        ),
        plan_of(
            serving.build_message_responses(
                load_table(spark, small_tables, "request_messages"), model
            )
        ),
    ]
    for plan in plans:
        assert not re.search("Exchange|Join|Python", plan)
        assert plan.count("EXP(") == 1


def test_large_duplicate_group_is_spread_across_partitions(
    spark, awkward_tables, sliced, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicates_df = cleaning.find_duplicate_groups(
        load_table(spark, awkward_tables, "subscribers"), "total_charges"
    )
    rows = duplicates_df.select("group_size", spark_partition_id()).collect()
    assert (
        len({partition_id for group_size, partition_id in rows if group_size >= 40})
        == 3
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, sliced, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(900).selectExpr(
        "id", "if(id < 600, 0, nullif(id, 899)) AS key"
    )
    joined_df = skew.join_salted(
        skewed_df,
        spark.range(700).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "id",
        "left",
    )
    aggregated_df = skew.with_group_aggregates(
        skewed_df, ["key"], "id", n=(F.sum, lit(1)), last=(F.max, "id")
    )
    expected = [(n, 0 if n < 600 else -n if n < 700 else None) for n in range(900)]
    assert sorted(joined_df.select("id", "value").collect()) == expected
    expected = [(n, 600, 599) if n < 600 else (n, 1, n) for n in range(899)]
    assert sorted(aggregated_df.select("id", "n", "last").collect()) == expected
    for df in (joined_df, aggregated_df):
        hot_key_counts = Counter(
            row.task
            for row in df.withColumn("task", spark_partition_id()).collect()
            if row.key == 0
        )
        assert max(hot_key_counts.values()) < 0.75 * hot_key_counts.total()


def test_only_small_tables_are_broadcast(spark, set_conf, monkeypatch, plan_of):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(runtime, "BROADCAST_ROW_LIMIT", 5)
    small_join, large_join = (
        spark.range(99).join(runtime.broadcast_if_small(spark.range(0, n, 1, 2)), "id")
        for n in (5, 6)
    )
    assert "BroadcastHashJoin" in plan_of(small_join)
    assert "Broadcast" not in plan_of(large_join)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.new_scratch_path(
        spark, "anything"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
