from pyspark.sql.functions import spark_partition_id

from holdfast.models.scans import Blocks


def test_blocks_are_repartitioned_evenly_from_skewed_input(spark):
    skewed_df = spark.range(0, 28, 1, 1).union(spark.range(28, 30, 1, 2))
    blocks_df = skewed_df.selectExpr(
        "id div 15 AS key", "cast(cast(id AS string) AS binary) AS block"
    )
    balanced_df = Blocks(blocks_df, 3).evenly_spread().frame
    assert [
        n for _, n in balanced_df.groupBy(spark_partition_id()).count().collect()
    ] == [10, 10, 10]
    assert balanced_df.collect() == blocks_df.collect()
