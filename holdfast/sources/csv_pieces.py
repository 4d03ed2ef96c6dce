"""Split large multiline CSV files at record boundaries, so Spark reads each in parallel instead of in a single task.

Whether a line break ends a record depends on all preceding quotes. The files are therefore read as blocks of text
lines, and each block is summarised by its effect on the quote state. Scanning these summaries in order locates each
block's first record. The chunks between those boundaries are written unchanged, and Spark parses them as usual.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from holdfast.frames import union_all
from holdfast.runtime import (
    checkpointed,
    map_concurrently,
    new_scratch_path,
    create_small_df,
)
from holdfast.sources import files

# Splitting copies the file, which is not worthwhile unless it exceeds a typical input partition.
LARGEST_WHOLE_FILE = 128 * 2**20

_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\z"
_HEADER_BYTES = 2**20
_LISTING_COLUMNS = ("path", "modificationTime", "length", "content")

# As in Spark's reader, only a leading quote opens a quoted field. Other quotes outside a quoted value are literal.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_COMPLETE_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:[,\n]{_FIELD_PATTERN})*+\z"


def read_csv_in_chunks(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read multiline, comma-separated files with headers as Spark's CSV reader does, splitting large files first."""
    csv_df = spark.read.csv(path, **options)
    files_df = spark.read.format("binaryFile").load(path)
    partition_cols = [name for name in files_df.columns if name not in _LISTING_COLUMNS]
    metadata = files_df.metadataColumn("_metadata")
    large_files_df = files_df.where(
        (metadata["file_size"] > LARGEST_WHOLE_FILE)
        & ~metadata["file_path"].rlike(_COMPRESSED_SUFFIX_PATTERN)
    )
    file_groups = defaultdict(list)
    for file, *partition_values in large_files_df.select(
        metadata["file_path"], *partition_cols
    ).collect():
        file_groups[_detect_line_ending(spark, file), *partition_values].append(file)
    if not file_groups:
        return csv_df
    header = ",".join(
        '"' + name.replace('"', '""') + '"'
        for name in csv_df.columns
        if name not in partition_cols
    )

    def read_file_group(group_key: tuple) -> DataFrame:
        ending, *partition_values = group_key
        chunks_dir = _write_chunks(
            _read_block_lines(spark, path, file_groups[group_key], ending),
            header,
            ending,
        )
        chunks_df = spark.read.csv(
            chunks_dir, csv_df.drop(*partition_cols).schema, **options
        )
        return chunks_df.withColumns(
            {
                n: lit(v).cast(csv_df.schema[n].dataType)
                for n, v in zip(partition_cols, partition_values)
            }
        )

    is_chunked = csv_df.metadataColumn("_metadata")["file_path"].isin(
        [file for group in file_groups.values() for file in group]
    )
    return union_all(
        [
            csv_df.where(~is_chunked),
            *map_concurrently(spark, read_file_group, file_groups),
        ]
    )


def _detect_line_ending(spark: SparkSession, file: str) -> str:
    """Return the file's first line ending, which Spark's reader uses as the record delimiter."""
    match = re.search(
        rb"\r\n|\n|\r", files.read_first_bytes(spark, unquote(file), _HEADER_BYTES)
    )
    return match[0].decode() if match else "\n"


def _read_block_lines(
    spark: SparkSession, path: str, chosen: Sequence[str], ending: str
) -> DataFrame:
    """Read the ``chosen`` files as lines with consecutive IDs per block. Checkpointing keeps blocks and IDs stable."""
    lines_df = spark.read.text(path, lineSep=ending[-1]).where(
        col("_metadata.file_path").isin(chosen)
    )
    indexed_df = lines_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
        "value",
    )
    return checkpointed(indexed_df.toDF("file", "block", "number", "line"))


def _write_chunks(lines_df: DataFrame, header: str, ending: str) -> str:
    """Write a CSV chunk with a header for each block in which a record starts, and return the output directory."""
    spark = lines_df.sparkSession
    boundaries = _find_chunk_boundaries(lines_df)
    boundaries_df = create_small_df(
        spark, boundaries, "file string, block bigint, first bigint, earlier int"
    )
    line_id = col("number")
    start_id = col("first")
    line = col("line")
    chunk_id = col("earlier") - when(line_id >= start_id, 0).otherwise(1)
    output_line = when(
        (line_id == start_id) & (col("block") > 0), concat(lit(header + ending), line)
    ).otherwise(line)
    chunk_lines_df = lines_df.join(broadcast(boundaries_df), ["file", "block"]).select(
        chunk_id, "block", "number", output_line
    )
    n_chunks = sum(start is not None for _, _, start, _ in boundaries)
    chunks_df = chunk_lines_df.toDF("piece", "block", "number", "line").repartitionById(
        n_chunks, "piece"
    )
    chunks_dir = new_scratch_path(spark, "csv-pieces")
    writer = (
        chunks_df.sortWithinPartitions("block", "number")
        .select("line")
        .write.option("maxRecordsPerFile", 0)
    )
    writer.text(chunks_dir, lineSep=ending[-1])
    return chunks_dir


def _find_chunk_boundaries(
    lines_df: DataFrame,
) -> list[tuple[str, int, int | None, int]]:
    """Return (file, block, ID of the first line that starts a record or None, number of prior chunks) per block."""
    boundaries = []
    n_prior_chunks = 0
    in_quotes = False
    for file, block, start_id, closing_id, reset_state, n_toggles in sorted(
        _block_quote_states(lines_df).collect()
    ):
        in_quotes = in_quotes and block > 0
        if in_quotes:
            start_id = None if closing_id is None else closing_id + 1
        boundaries.append((file, block, start_id, n_prior_chunks))
        n_prior_chunks += start_id is not None
        in_quotes = (in_quotes if reset_state is None else reset_state) != (
            n_toggles % 2 == 1
        )
    return boundaries


def _block_quote_states(lines_df: DataFrame) -> DataFrame:
    """Return each block's first line, the first line that would close an open record, and its quote state transition.

    A line that ends in the same state whether or not it starts inside quotes resets the state. After the last reset,
    each line either toggles the state or leaves it unchanged.
    """
    line, line_id, opens, stays_open = map(
        col, ("line", "number", "opens", "stays_open")
    )
    transitions_df = lines_df.select(
        "file",
        "block",
        "number",
        (line.contains('"') & _ends_in_quotes(line)).alias("opens"),
        (~line.contains('"') | _ends_in_quotes(concat(lit('"'), line))).alias(
            "stays_open"
        ),
    )
    last_reset_id = F.max(when(opens == stays_open, line_id).otherwise(-1)).over(
        Window.partitionBy("file", "block")
    )
    by_block = transitions_df.withColumn("settling", last_reset_id).groupBy(
        "file", "block"
    )
    return by_block.agg(
        F.min(line_id).alias("first"),
        F.min(when(~stays_open, line_id)).alias("closing"),
        F.max(when(line_id == col("settling"), opens)).alias("settled"),
        count_if(opens & (line_id > col("settling"))).alias("flips"),
    )


def _ends_in_quotes(line: Column) -> Column:
    return ~line.rlike(_COMPLETE_FIELDS_PATTERN)
