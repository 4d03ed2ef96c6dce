"""Batch and streaming readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources import files

Source = DataFrame | str


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def is_table(spark: SparkSession, source: Source) -> bool:
    """Return True for a DataFrame or a Parquet path, and False for a path to text files."""
    return isinstance(source, DataFrame) or files.is_parquet_path(spark, source)


def read_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read the Parquet table at a path, or return a DataFrame source unchanged."""
    return source if isinstance(source, DataFrame) else spark.read.parquet(source)


def read_stream(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a path, or return a streaming DataFrame source unchanged.

    Each micro-batch reads at most ``max_files_per_trigger`` files, which limits reprocessing after a failure.
    """
    if isinstance(source, DataFrame):
        return source
    # The streaming file source accepts a directory or a glob pattern, but not a single file path.
    path = files.escape_glob(source) if files.is_file(spark, source) else source
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )
