"""Ingestion jobs that parse CSV exports, upsert them into the snapshot, and prepare them for training."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from holdfast.operators import exports
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.profiling import missing_total
from holdfast.operators.sampling import (
    TEST,
    TEST_FRACTION,
    TRAIN,
    assign_splits,
    filter_split,
)
from holdfast.runtime import checkpointed, run_concurrently
from holdfast.sources.customers import read_customers
from holdfast.sources.lines import read_export_lines
from holdfast.sources.schemas import CUSTOMER_SCHEMA
from holdfast.sources.sinks import OutputFolder
from holdfast.sources.tables import Source
from holdfast.sources.versioned import VersionStore
from holdfast.spec import LABEL, ROW_KEY, SEED, SUBSCRIBERS


def ingest_exports(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Load CSV exports into a typed table, and quarantine invalid lines.

    ``source`` is a table of export lines or a folder of CSV files with headers. Lines not ingested by an
    earlier run are appended to ``customers`` and ``quarantine`` in the ``output`` folder. Returns every line in
    those two tables, with ``accepted`` and the customer columns.
    """
    folder = OutputFolder(spark, output)
    parsed_df = _parse_and_materialize(source, folder)
    customers, quarantine_df = run_concurrently(
        spark,
        lambda: folder.append_new(
            "customers", exports.get_accepted_rows(parsed_df), "line_id"
        ),
        lambda: folder.append_new(
            "quarantine", exports.get_rejected_lines(parsed_df), "line_id"
        ),
    )
    accepted_df = customers.select(
        "line_id", lit(True).alias("accepted"), *CUSTOMER_SCHEMA.names
    )
    rejected_df = quarantine_df.select("line_id", lit(False).alias("accepted"))
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def merge_exports(
    spark: SparkSession, snapshot: Source, source: Source, output: str
) -> DataFrame:
    """Upsert each customer's latest exported row into a copy of the customer snapshot.

    The first run starts from ``snapshot`` and later ones from the last complete version of ``customers`` in the
    ``output`` folder. Each run writes the next version and appends rejected lines to ``quarantine``. Returns the
    merged table with each customer's ``outcome``.
    """
    folder = OutputFolder(spark, output)
    parsed_df = _parse_and_materialize(source, folder)
    store = VersionStore(spark, folder.path("customers"))
    existing_versions = store.numbers()
    target_df = (
        store.latest()
        if existing_versions
        else exports.as_merge_target(read_customers(spark, snapshot))
    )
    merged_df = exports.upsert_customers(
        target_df, exports.get_accepted_rows(parsed_df)
    )
    run_concurrently(
        spark,
        lambda: store.write(max(existing_versions, default=-1) + 1, merged_df),
        lambda: folder.append_new(
            "quarantine", exports.get_rejected_lines(parsed_df), "line_id"
        ),
    )
    return store.latest().select(*CUSTOMER_SCHEMA.names, "outcome")


def prepare_training_data(
    spark: SparkSession,
    source: Source,
    output: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Clean the accepted rows of CSV exports, and split them into stratified training and test sets.

    Records are deduplicated, keeping the first to arrive. Overwrites ``train``, ``test`` and a JSON
    ``summary`` of their shape in the ``output`` folder, and returns both sets with their ``split``.
    """
    accepted_df = exports.get_accepted_rows(
        exports.parse_export_lines(read_export_lines(spark, source))
    )
    clean_df = clean_customers(accepted_df, replace(SUBSCRIBERS, key="line_id"))
    split_df = (
        assign_splits(clean_df, test_share, folds=1, seed=seed)
        .drop("fold")
        .withColumnRenamed(ROW_KEY, "line_id")
    )

    columns = [*SUBSCRIBERS.fields, LABEL]
    summary_df = split_df.agg(
        count("*").alias("clean_rows"),
        lit(len(columns)).alias("clean_columns"),
        missing_total(columns).alias("missing_values"),
        *(
            count_if(col("split") == split).alias(f"{split}_rows")
            for split in (TRAIN, TEST)
        ),
    )
    folder = OutputFolder(spark, output)
    train_df, test_df, _ = run_concurrently(
        spark,
        lambda: folder.replace_table(TRAIN, filter_split(split_df, TRAIN)),
        lambda: folder.replace_table(TEST, filter_split(split_df, TEST)),
        lambda: folder.replace_json("summary", summary_df),
    )
    return train_df.unionByName(test_df)


def _parse_and_materialize(source: Source, folder: OutputFolder) -> DataFrame:
    """Parse the export lines and checkpoint them for reuse across outputs. Only rejected lines keep their raw text."""
    parsed_df = exports.parse_export_lines(
        read_export_lines(folder.spark, source, ledger=folder.path("line_ids"))
    )
    return checkpointed(
        parsed_df.withColumn("line", when(~col("accepted"), col("line")))
    )
