"""File sink for batch job output."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import map_concurrently
from holdfast.sources import files


@dataclass(frozen=True)
class OutputFolder:
    """Writes named tables under ``root`` without modifying its other contents.

    Write methods return the table read back from storage, so downstream steps do not recompute it.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> OutputFolder:
        """Return a nested output directory for one step of a larger job."""
        return OutputFolder(self.spark, self.path(name))

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table, overwriting any previous output."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self._read_like(name, df)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite multiple tables concurrently."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.replace_table(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def replace_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write JSON Lines with explicit null fields, overwriting any previous output."""
        df.write.options(**files.SUCCESS_MARKER_OPTIONS).json(
            self.path(name), mode="overwrite", ignoreNullFields=False
        )
        return self.spark.read.json(self.path(name), df.schema)

    def append_new(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Append only rows whose ``key`` is not already in the table, so reruns are idempotent."""
        new_df = df
        if files.exists(self.spark, self.path(name)):
            existing_keys_df = self._read_like(name, df).select(key)
            new_df = df.join(existing_keys_df, key, "left_anti").select(*df.columns)
        new_df.write.parquet(self.path(name), mode="append")
        return self._read_like(name, df)

    def _read_like(self, name: str, template_df: DataFrame) -> DataFrame:
        return self.spark.read.schema(template_df.schema).parquet(self.path(name))
