"""Queries that profile the customer table: shape, missing values, class balance, churn rates and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.frames import union_all
from holdfast.functions.numbers import floor_divide
from holdfast.operators import profiling, rates
from holdfast.operators.cleaning import has_churned
from holdfast.operators.correlation import churn_correlations
from holdfast.plans import explore
from holdfast.queries import sql_parts as sql
from holdfast.queries.cleaning import clean_subscribers
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import load_table, table_path
from holdfast.spec import LABEL, SUBSCRIBERS


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five raw customer rows, ordered by id."""
    return profiling.preview(load_table(spark, sf_dir, "subscribers"), SUBSCRIBERS.key)


PREVIEW_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY customer_id))::INT AS row_no, *
FROM {sql.STORED_SUBSCRIBERS} QUALIFY row_no <= 5
"""


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer column's stored data type and its non-null and null counts."""
    return profiling.column_profile(load_table(spark, sf_dir, "subscribers"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no,
               replace(lower(typeof(min({name}))), 'varchar', 'string') AS data_type,
               count(*) AS n_rows, count({name}) AS n_present, count(*) - count({name}) AS n_missing
        FROM {sql.STORED_SUBSCRIBERS}"""
    for position, name in enumerate(sql.CUSTOMER_COLUMNS, 1)
)


def class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and percentage of labelled customers for each raw churn label value."""
    return profiling.class_balance(load_table(spark, sf_dir, "subscribers"))


CLASS_BALANCE_SQL = """
SELECT churn, sum(n)::BIGINT AS n_rows, coalesce(100 * n_rows / nullif(sum(n_rows) OVER (), 0), 0) AS class_percent
FROM (SELECT churn, 1 AS n FROM subscribers WHERE churn IS NOT NULL UNION ALL VALUES ('Yes', 0), ('No', 0))
GROUP BY churn
"""


def approx_distinct_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts for the id and each field to detect high-cardinality columns before encoding."""
    columns = [SUBSCRIBERS.key, *SUBSCRIBERS.fields]
    estimates = {
        name: profiling.approx_distinct_values(load_table(spark, sf_dir, name), columns)
        for name in ("subscribers", "score_requests")
    }
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in estimates.items()
    )


def churn_rate_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the churn rate per contract type, internet service and payment method, ranked in ascending order."""
    subscribers_df = load_table(spark, sf_dir, "subscribers")
    return rates.ranked_category_rates(
        subscribers_df, SUBSCRIBERS.segments, has_churned()
    )


CHURN_RATE_BY_CATEGORY_SQL = f"""
SELECT field, category, count(*) AS n_rows, count(*) FILTER (churn = 'Yes') AS n_churned,
       100 * n_churned / n_rows AS churn_percent,
       (row_number() OVER (PARTITION BY field ORDER BY churn_percent, category))::INT AS rate_rank
FROM {sql.unpivot("subscribers", sql.SEGMENTS, "category", keep="churn")}
WHERE category IS NOT NULL GROUP BY field, category
"""


def churn_rate_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a churn rate cube of the cleaned data by contract, internet service, payment method and tenure years."""
    clean_df = clean_subscribers(spark, sf_dir).withColumn(
        "tenure_years", floor_divide(col("tenure"), 12)
    )
    return rates.segment_rates(
        clean_df, [*SUBSCRIBERS.segments, "tenure_years"], col(LABEL) == 1
    )


_DIMENSIONS = (*sql.SEGMENTS, "tenure_years")
CHURN_RATE_BY_SEGMENT_SQL = f"""
SELECT {sql.format_each(_DIMENSIONS)}, count(*) AS n_rows, sum(label)::BIGINT AS n_churned, 100 * avg(label) AS churn_percent
FROM (SELECT *, tenure // 12 - (tenure % 12 < 0)::INT AS tenure_years FROM {sql.CLEAN_SUBSCRIBERS})
GROUP BY CUBE ({sql.format_each(_DIMENSIONS)})
HAVING n_rows > 0 AND {sql.format_each(_DIMENSIONS, "(grouping({0}) = 1 OR {0} IS NOT NULL)", " AND ")}
"""


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Pearson correlations among tenure, both charge columns, the senior flag and churn in the raw table."""
    return churn_correlations(load_table(spark, sf_dir, "subscribers"))


CORRELATION_MATRIX_SQL = "SELECT * FROM " + sql.correlations(
    f"(SELECT * REPLACE (senior_citizen::BIGINT AS senior_citizen, {sql.CHURNED}::INT AS churn)"
    f" FROM {sql.TYPED_SUBSCRIBERS})",
    (*sql.NUMERIC, "senior_citizen", "churn"),
)


def profile_raw_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full profile of the raw customer table and return its summary metrics."""
    subscribers_path = table_path(sf_dir, "subscribers")
    return explore.profile_raw(
        spark, subscribers_path, new_scratch_path(spark, "raw-profile")
    )["summary"]


PROFILE_RAW_SUBSCRIBERS_SQL = f"""
SELECT 'rows' AS metric, 'table' AS subject, count(*)::DOUBLE AS value FROM subscribers
UNION ALL SELECT 'columns', 'table', count(*) FROM ({COLUMN_PROFILE_SQL})
UNION ALL SELECT 'duplicate_rows', 'table', (SELECT count(*) FROM subscribers) - count(*)
          FROM (SELECT DISTINCT * EXCLUDE (customer_id) FROM {sql.STORED_SUBSCRIBERS})
UNION ALL SELECT 'missing', column_name, n_missing FROM ({COLUMN_PROFILE_SQL}) WHERE n_missing > 0
UNION ALL SELECT 'unparsable', 'total_charges', count(*) - count(total_charges) FROM {sql.TYPED_SUBSCRIBERS}
UNION ALL SELECT 'class_percent', churn, class_percent FROM ({CLASS_BALANCE_SQL}) WHERE churn IN ('Yes', 'No')
"""


def profile_clean_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the profile of the cleaned table and return its shape, null count, churn rates and correlations."""
    subscribers_path = table_path(sf_dir, "subscribers")
    return explore.profile_clean(
        spark, subscribers_path, new_scratch_path(spark, "clean-profile")
    )["summary"]


PROFILE_CLEAN_SUBSCRIBERS_SQL = f"""
WITH clean AS MATERIALIZED (SELECT * REPLACE (senior_citizen::BIGINT AS senior_citizen) FROM {sql.CLEAN_SUBSCRIBERS})
SELECT 'rows' AS metric, 'table' AS subject, '' AS detail, count(*)::DOUBLE AS value FROM clean
UNION ALL SELECT 'columns', 'table', '', {len(sql.FIELDS) + 1}
UNION ALL SELECT 'missing', 'table', '', {sql.format_each(sql.FIELDS, "count(*) - count({0})", " + ")} FROM clean
UNION ALL SELECT 'churn_percent', 'table', '', 100 * avg(label) FROM clean
UNION ALL SELECT 'churn_percent', field, category, 100 * avg(label)
          FROM {sql.unpivot("clean", sql.SEGMENTS, "category", keep="label")}
          WHERE category IS NOT NULL GROUP BY field, category
UNION ALL SELECT 'correlation', field_a, field_b, r
          FROM {sql.correlations("clean", (*sql.NUMERIC, "senior_citizen", "label"))}
"""
