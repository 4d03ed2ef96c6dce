"""Readers for CSV exports and JSON records stored in tables or directories of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    get_json_object,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from holdfast.frames import require_columns
from holdfast.operators.ordering import OrderedGroups
from holdfast.runtime import broadcast_if_small, checkpointed
from holdfast.sources.schemas import EXPORT_LINE_SCHEMA
from holdfast.sources.tables import Source, is_table, read_table
from holdfast.sources.versioned import VersionStore

_LINE_POSITION_COLUMNS = ("file_name", "line_no")


def read_export_lines(
    spark: SparkSession, source: Source, ledger: str | None = None
) -> DataFrame:
    """Read CSV export lines. For a directory of text files, ``exported_at`` is the file modification time.

    Jobs that reread a directory should pass a ``ledger`` to keep line IDs stable (see :func:`with_stable_ids`).
    """
    if is_table(spark, source):
        return require_columns(read_table(spark, source), EXPORT_LINE_SCHEMA.names)
    return with_stable_ids(
        read_numbered_lines(spark, source), ledger
    ).withColumnRenamed("modified_at", "exported_at")


def read_messages(
    spark: SparkSession, source: Source, ledger: str | None = None
) -> DataFrame:
    """Read scoring messages. For a directory of text files, each non-empty line is one message payload."""
    if is_table(spark, source):
        return require_columns(
            read_table(spark, source), ("message_id", "customer_id", "payload")
        )
    lines_df = with_stable_ids(read_numbered_lines(spark, source), ledger).where(
        col("line") != ""
    )
    return lines_df.select(
        col("line_id").alias("message_id"),
        get_json_object("line", "$.customer_id").alias("customer_id"),
        col("line").alias("payload"),
        *_LINE_POSITION_COLUMNS,
    )


def with_stable_ids(df: DataFrame, ledger: str | None) -> DataFrame:
    """Reuse the line IDs stored in the ``ledger`` table, and assign and record higher IDs for new lines.

    Lines are matched on file name, line number and content hash. Late-arriving files therefore do not change existing
    IDs, touching or appending to a file creates no duplicates, and overwriting a file loses no lines.
    """
    if ledger is None:
        return df
    store = VersionStore(df.sparkSession, ledger)
    join_keys = [*_LINE_POSITION_COLUMNS, "line_hash"]
    versions = store.numbers()
    df = df.withColumn("line_hash", xxhash64("line"))
    max_id = 0
    if versions:
        ledger_df = store.read_all().withColumnRenamed("line_id", "issued_id")
        max_id = ledger_df.agg(F.max("issued_id")).first()[0] or 0
        stable_id = coalesce("issued_id", col("line_id") + max_id)
        df = checkpointed(
            df.join(ledger_df, join_keys, "left")
            .withColumn("line_id", stable_id)
            .select(*df.columns)
        )
    store.write(
        max(versions, default=-1) + 1,
        df.where(col("line_id") > max_id).select("line_id", *join_keys),
    )
    return df.drop("line_hash")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_id, file_name, modified_at, line_no, line)``.

    ``line_no`` starts at 1 within each file, and ``line_id`` at 1 across all files, oldest first. Large files
    span many input splits. Lines are numbered within each split, so only the per-split counts need sorting.
    """
    modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    lines_df = checkpointed(
        spark.read.text(path).select(
            col("value").alias("line"),
            col("_metadata.file_path").alias("file_name"),
            convert_timezone(None, lit("UTC"), modified_at).alias("modified_at"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    splits_df = lines_df.groupBy("modified_at", "file_name", "split_start").agg(
        F.min("serial").alias("first_serial"), count("*").alias("lines")
    )
    file_order = OrderedGroups.sort(
        splits_df, ["file_name"], ["split_start"]
    ).with_running_sums(last_no="lines")
    global_order = OrderedGroups.sort(
        file_order.rows, [], ["modified_at", "file_name", "split_start"]
    )
    splits_df = global_order.with_running_sums(last_id="lines").rows.drop("modified_at")

    offset_from_end = col("first_serial") + col("lines") - 1 - col("serial")
    return lines_df.join(
        broadcast_if_small(splits_df), ["file_name", "split_start"]
    ).select(
        (col("last_id") - offset_from_end).alias("line_id"),
        "file_name",
        "modified_at",
        (col("last_no") - offset_from_end).alias("line_no"),
        "line",
    )
