"""Versioned Parquet tables that are never rewritten in place.

Each change goes to a new numbered directory and is committed once Spark writes its success marker. A failed
job leaves the previous state readable, and writing an already committed version is a no-op.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.per_key import latest_per_key
from holdfast.sources import files

_PREFIX = "version="


@dataclass(frozen=True)
class VersionStore:
    """Stores table versions in the directories ``version=0``, ``version=1``, etc. under ``root``."""

    spark: SparkSession
    root: str

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version}"

    def started(self) -> list[int]:
        """List all versions that have a directory, committed or not, in ascending order."""
        names = files.list_dir(self.spark, self.root)
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )

    def numbers(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order. Writes are sequential, so only the last needs checking."""
        versions = self.started()
        if versions and not files.is_complete(self.spark, self.path(versions[-1])):
            versions.pop()
        return [version for version in versions if before is None or version < before]

    def write(self, version: int, df: DataFrame) -> None:
        """Write a version unless a previous attempt already committed it."""
        if not files.is_complete(self.spark, self.path(version)):
            df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
                self.path(version), mode="overwrite"
            )

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Read the latest committed version, for tables where each version is a full snapshot."""
        versions = self.numbers(before)
        return self.spark.read.parquet(self.path(versions[-1])) if versions else None

    def read_all(self) -> DataFrame:
        """Read all committed versions, for append-only tables."""
        return _read_parquet(
            self.spark, [self.path(version) for version in self.numbers()], self.root
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps, for each key, the upserted row with the greatest ``order`` values.

    An upsert normally writes only a delta, so its cost scales with the batch size. Readers merge deltas with the
    latest snapshot, and every ``snapshot_interval``-th upsert compacts them into a new snapshot to bound the merge
    cost. Directories older than the last two snapshots are never read again and may be expired.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    order: Sequence[str]
    snapshot_interval: int = 20

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch. Batch IDs must increase, and replaying a committed batch is a no-op."""
        if batch_id % self.snapshot_interval:
            self._changes.write(batch_id, self._latest(df))
        else:
            self._snapshots.write(
                batch_id,
                self._latest(df.unionByName(self._stored(df, before=batch_id))),
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        paths = self._paths()
        df = _read_parquet(self.spark, paths, self.root)
        return self._latest(df) if len(paths) > 1 else df

    @property
    def _snapshots(self) -> VersionStore:
        return VersionStore(self.spark, f"{self.root}/snapshots")

    @property
    def _changes(self) -> VersionStore:
        return VersionStore(self.spark, f"{self.root}/changes")

    def _paths(self, before: int | None = None) -> list[str]:
        snapshot = self._snapshots.numbers(before)[-1:]
        deltas = [
            version
            for version in self._changes.numbers(before)
            if version > max(snapshot, default=-1)
        ]
        return [*map(self._snapshots.path, snapshot), *map(self._changes.path, deltas)]

    def _stored(self, df: DataFrame, before: int) -> DataFrame:
        paths = self._paths(before)
        return (
            df.sparkSession.read.schema(df.schema).parquet(*paths)
            if paths
            else df.limit(0)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order)


def _read_parquet(spark: SparkSession, paths: list[str], root: str) -> DataFrame:
    if not paths:
        raise FileNotFoundError(f"Nothing has been written to {root} yet.")
    return spark.read.parquet(*paths)
