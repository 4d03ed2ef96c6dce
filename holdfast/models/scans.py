"""Shared scans for fitting many models at once.

MLlib fits one model at a time, so a grid search would rescan the data for every fold and grid point. Here the
rows of all folds stay in their partitions as blocks of NumPy arrays. In a single scan, each task computes partial
sums for every model. The partial sums are then merged, so only aggregates are collected to the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
)

from holdfast.frames import union_all
from holdfast.functions.numbers import floor_divide
from holdfast.models.kernels.blocks import (
    BLOCK_SCHEMA,
    sum_by_key,
    deserialize_blocks,
    coalesce_batches,
    serialize_blocks,
)
from holdfast.models.learner import TrainingSet
from holdfast.models.stages import FEATURES_COLUMN
from holdfast.operators.ordering import OrderedGroups
from holdfast.runtime import checkpointed

# Maximum number of partitions merged by one task or the driver. Above this, partial sums are tree-aggregated.
FAN_IN = 32

Batches = Iterable[pa.RecordBatch]
BlockFunction = Callable[[int, tuple], Iterable[tuple[int, object]]]


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with one serialized block per row. Functions passed to its methods run on the executors."""

    frame: DataFrame
    partitions: int

    @classmethod
    def of(
        cls,
        sources: Sequence[DataFrame],
        convert: Callable[[int, pa.RecordBatch], tuple],
        n_partitions: int,
    ) -> Blocks:
        """Split each source into blocks keyed by source index, and checkpoint them."""

        def to_blocks(key: int, df: DataFrame) -> DataFrame:
            def convert_batches(batches: Batches) -> Batches:
                return serialize_blocks(
                    (key, convert(key, batch)) for batch in coalesce_batches(batches)
                )

            return df.mapInArrow(convert_batches, BLOCK_SCHEMA)

        blocks_df = union_all(to_blocks(key, df) for key, df in enumerate(sources))
        return cls(blocks_df.coalesce(n_partitions), n_partitions).checkpointed()

    def checkpointed(self) -> Blocks:
        return replace(self, frame=checkpointed(self.frame))

    def evenly_spread(self) -> Blocks:
        """Rebalance blocks evenly across partitions, preserving order, so that skew does not slow every scan."""
        if self.partitions == 1:
            return self
        indexed_df = self.frame.withColumn("serial", monotonically_increasing_id())
        balanced_df = indexed_df.repartitionByRange(
            self.partitions, "key", "serial"
        ).sortWithinPartitions("key", "serial")
        return replace(self, frame=balanced_df.drop("serial")).checkpointed()

    def flat_map(self, func: BlockFunction) -> Blocks:
        """Apply ``func`` to each block and flatten the resulting ``(key, block)`` pairs."""

        def map_partition(batches: Batches) -> Batches:
            return serialize_blocks(
                pair for block in deserialize_blocks(batches) for pair in func(*block)
            )

        return replace(self, frame=self.frame.mapInArrow(map_partition, BLOCK_SCHEMA))

    def sum(self, func: BlockFunction) -> dict[int, np.ndarray]:
        """Apply ``func`` to each block and sum the resulting arrays by key, in a single scan."""

        def sum_partition(batches: Batches) -> Batches:
            return serialize_blocks(
                sum_by_key(
                    pair
                    for block in deserialize_blocks(batches)
                    for pair in func(*block)
                ).items()
            )

        def merge_sums(batches: Batches) -> Batches:
            return serialize_blocks(sum_by_key(deserialize_blocks(batches)).items())

        sums, n_partitions = (
            self.frame.mapInArrow(sum_partition, BLOCK_SCHEMA),
            self.partitions,
        )
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            sums = sums.repartitionById(
                n_partitions, spark_partition_id() % n_partitions
            ).mapInArrow(merge_sums, BLOCK_SCHEMA)
        return sum_by_key((key, pickle.loads(block)) for key, block in sums.collect())


def compute_bin_edges(
    datasets: Sequence[TrainingSet], max_bins: int
) -> list[list[list[float]]]:
    """Compute distinct quantile edges for at most ``max_bins`` bins, per training set and numeric feature.

    Quantiles are exact, because an approximate sketch would make the edges, and so the model, depend on partitioning.
    """
    n_numeric = len(datasets[0].encoding.scales)
    values = posexplode(F.slice(FEATURES_COLUMN, 1, n_numeric)).alias("slot", "value")
    values_df = union_all(
        data.rows.select(lit(index).alias("set"), values)
        for index, data in enumerate(datasets)
    )
    sorted_counts = OrderedGroups.sort(
        values_df.groupBy("set", "slot", "value").count(), ["set", "slot"], ["value"]
    )
    n_rows = get(lit([data.counts.total for data in datasets]), "set")
    cum_count = col("up_to")
    is_edge = floor_divide(cum_count * max_bins, n_rows) > floor_divide(
        (cum_count - col("count")) * max_bins, n_rows
    )
    edges_df = sorted_counts.with_running_sums(up_to="count").rows.where(
        is_edge & (cum_count < n_rows)
    )
    edges = [[[] for _ in range(n_numeric)] for _ in datasets]
    for index, slot, value in sorted(edges_df.select("set", "slot", "value").collect()):
        edges[index][slot].append(value)
    return edges
