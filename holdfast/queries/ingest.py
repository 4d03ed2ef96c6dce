"""Queries that parse CSV exports and JSON messages into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.exports import infer_column_types
from holdfast.operators.messages import parse_messages
from holdfast.operators.serving import deduplicate_messages
from holdfast.plans import ingest
from holdfast.queries import sql_parts as sql
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import load_table, table_path
from holdfast.spec import SUBSCRIBERS


def ingest_csv_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each data line of the exports into a typed customer row, with null fields for quarantined lines."""
    return ingest.ingest_exports(
        spark, table_path(sf_dir, "export_lines"), new_scratch_path(spark, "ingest")
    )


INGEST_CSV_EXPORTS_SQL = f"""
SELECT line_id, customer_id IS NOT NULL AS accepted, {sql.format_each(sql.CUSTOMER_COLUMNS)}
FROM export_lines LEFT JOIN {sql.ACCEPTED_EXPORTS} USING (line_id)
WHERE line_no <> 1 AND line <> ''
"""


def infer_csv_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer column types per export file to identify files where a numeric column is read as a string."""
    return infer_column_types(load_table(spark, sf_dir, "export_lines"))


INFER_CSV_TYPES_SQL = f"""
WITH cells AS (
    SELECT file_name, unnest({sql.CUSTOMER_COLUMNS}) AS column_name, unnest(fields) AS text
    FROM {sql.EXPORT_FIELDS}
)
SELECT file_name, column_name,
       CASE WHEN count({sql.try_cast_bigint("text")}) = count(*) THEN 'bigint'
            WHEN count({sql.number("text")}) = count(text) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(text) AS n_values, count(*) - count(text) AS n_missing
FROM cells GROUP BY file_name, column_name
"""


def merge_exports_into_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer snapshot after upserting each customer's latest exported row."""
    snapshot_path = table_path(sf_dir, "subscribers")
    lines_path = table_path(sf_dir, "export_lines")
    return ingest.merge_exports(
        spark, snapshot_path, lines_path, new_scratch_path(spark, "merge")
    )


MERGE_EXPORTS_INTO_SUBSCRIBERS_SQL = f"""
WITH newest AS {sql.LATEST_EXPORTS}
SELECT {sql.format_each(sql.CUSTOMER_COLUMNS)},
       if(customer_id IN (SELECT customer_id FROM subscribers), 'updated', 'inserted') AS outcome
FROM newest
UNION ALL
SELECT *, 'kept' FROM {sql.STORED_SUBSCRIBERS} ANTI JOIN newest USING (customer_id)
"""


def prepare_training_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and deduplicate the records from all exports and assign each to the training or test set."""
    lines_path = table_path(sf_dir, "export_lines")
    return ingest.prepare_training_data(
        spark, lines_path, new_scratch_path(spark, "prepare")
    )


def parse_request_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the model fields of each distinct message and flag whether its payload is a single valid JSON object."""
    parsed_df = parse_messages(load_table(spark, sf_dir, "request_messages"))
    return deduplicate_messages(
        parsed_df.select("message_id", "well_formed", *SUBSCRIBERS.fields)
    )


PARSE_REQUEST_MESSAGES_SQL = (
    f"SELECT * EXCLUDE (customer_id) FROM {sql.PARSED_MESSAGES}"
)
