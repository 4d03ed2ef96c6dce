"""Queries that fit the feature encoding on all cleaned customer rows and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, lit, struct

from holdfast.frames import evaluate_once
from holdfast.models.encoding import (
    Encoding,
    fit_levels,
    fit_scales,
    standardise_numeric_fields,
)
from holdfast.operators.cleaning import prepare_model_fields
from holdfast.operators.correlation import vector_correlations
from holdfast.operators.drift import compute_category_drift, compute_numeric_drift
from holdfast.operators.serving import deduplicate_requests
from holdfast.queries import sql_parts as sql
from holdfast.queries.cleaning import clean_subscribers
from holdfast.runtime import checkpointed
from holdfast.sources.tables import load_table
from holdfast.spec import LABEL, ROW_KEY, SUBSCRIBERS

_ENCODING = f"""
WITH clean AS MATERIALIZED {sql.CLEAN_SUBSCRIBERS},
numbers AS {sql.unpivot("clean", sql.NUMERIC, "value", keep="row_key, label")},
categories AS {sql.unpivot("clean", sql.CATEGORICAL, "value", keep="row_key, label")},
levels AS (SELECT DISTINCT field, value AS category FROM categories),
described AS (
    SELECT 'num__' || field AS feature, field, NULL AS category, coalesce(avg(value), 0) AS center,
           if(min(value) < max(value), stddev_pop(value), 1) AS spread
    FROM (SELECT unnest({list(sql.NUMERIC)}) AS field) LEFT JOIN numbers USING (field) GROUP BY field
    UNION ALL
    SELECT 'cat__' || field || '_' || coalesce(category, 'nan'), field, category, NULL, NULL
    FROM levels
    QUALIFY count(*) OVER (PARTITION BY field) <> 2
         OR row_number() OVER (PARTITION BY field ORDER BY category NULLS LAST) = 2
),
encoding AS (
    SELECT (row_number() OVER (ORDER BY list_position({list(sql.FIELDS)}, field), category NULLS LAST) - 1)::INT
           AS slot, *
    FROM described
),
entries AS (
    SELECT row_key, label, slot, feature, coalesce((value - center) / spread, 0) AS entry
    FROM numbers JOIN encoding USING (field)
    UNION ALL
    SELECT row_key, label, slot, feature, (value IS NOT DISTINCT FROM category)::DOUBLE
    FROM categories JOIN encoding USING (field)
)
"""


def _encoded_subscribers(
    spark: SparkSession, sf_dir: str
) -> tuple[Encoding, DataFrame]:
    clean_df = checkpointed(clean_subscribers(spark, sf_dir))
    encoding = Encoding.learn(clean_df)
    return encoding, clean_df.select(
        ROW_KEY, LABEL, evaluate_once(encoding.encoded()).alias("features")
    )


def feature_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every encoded feature with its vector index, name, and category or scaling statistics."""
    return Encoding.learn(checkpointed(clean_subscribers(spark, sf_dir))).table(spark)


FEATURE_NAMES_SQL = f"{_ENCODING} SELECT * FROM encoding"


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble a feature vector for each cleaned row: scaled numeric fields, then one-hot encoded categories."""
    encoding, encoded_df = _encoded_subscribers(spark, sf_dir)
    return encoded_df.withColumn("features", encoding.dense(col("features")))


ASSEMBLE_FEATURES_SQL = f"""
{_ENCODING} SELECT row_key, label, list(entry ORDER BY slot) AS features FROM entries GROUP BY row_key, label
"""


def scale_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise each distinct request's numeric fields using the cleaned table's mean and standard deviation."""
    scaled = standardise_numeric_fields(fit_scales(clean_subscribers(spark, sf_dir)))
    requests_df = prepare_model_fields(load_table(spark, sf_dir, "score_requests"))
    return deduplicate_requests(
        requests_df.select(
            "request_id", *(v.alias(f"{f}_scaled") for f, v in scaled.items())
        )
    )


_SCALED = "(SELECT coalesce(({0} - center) / spread, 0) FROM encoding WHERE field = '{0}') AS {0}_scaled"
SCALE_REQUESTS_SQL = f"""
{_ENCODING}
SELECT request_id, {sql.format_each(sql.NUMERIC, _SCALED)}
FROM (SELECT request_id, tenure, {sql.finite_or_null("monthly_charges")} AS monthly_charges,
             coalesce({sql.finite_or_null("total_charges")}, 0) AS total_charges
      FROM {sql.DISTINCT_REQUESTS})
"""


def one_hot_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active one-hot indices and the number of unseen categories for each distinct request."""
    subscribers_df = load_table(spark, sf_dir, "subscribers")
    requests_df = load_table(spark, sf_dir, "score_requests")
    # Indices depend only on the category levels, which duplicates do not affect, so cleaning can be skipped.
    unscaled_encoding = Encoding(
        dict.fromkeys(SUBSCRIBERS.numeric, (0.0, 1.0)), fit_levels(subscribers_df)
    )
    return deduplicate_requests(
        unscaled_encoding.active_slots(requests_df, "request_id")
    )


ONE_HOT_REQUESTS_SQL = f"""
{_ENCODING}
SELECT request_id, coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots,
       (count(*) - count(levels.field))::INT AS n_unseen
FROM {sql.unpivot(sql.DISTINCT_REQUESTS, sql.CATEGORICAL, "value", keep="request_id")} AS given
LEFT JOIN levels ON levels.field = given.field AND levels.category IS NOT DISTINCT FROM value
LEFT JOIN encoding ON encoding.field = given.field AND encoding.category IS NOT DISTINCT FROM value
GROUP BY request_id
"""


def encoded_feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations among all encoded features and the label."""
    encoding, encoded_df = _encoded_subscribers(spark, sf_dir)
    label_entry = struct(
        lit(len(encoding.names)).alias("slot"), col(LABEL).cast("double").alias("value")
    )
    entries = array_append(encoding.entries(col("features")), label_entry)
    return vector_correlations(encoded_df, entries, [*encoding.names, LABEL])


ENCODED_FEATURE_CORRELATIONS_SQL = f"""
{_ENCODING},
labelled AS MATERIALIZED (
    FROM entries UNION ALL SELECT row_key, label, (SELECT count(*)::INT FROM encoding), 'label', label FROM clean
)
SELECT a.slot AS slot_a, b.slot AS slot_b, a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.entry) < max(a.entry) AND min(b.entry) < max(b.entry) THEN corr(a.entry, b.entry) END AS r
FROM labelled AS a JOIN labelled AS b ON a.row_key = b.row_key AND a.slot < b.slot
GROUP BY a.slot, b.slot, a.feature, b.feature
"""


def request_category_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure categorical drift between the distinct requests and the cleaned table, flagging unseen categories."""
    requests_df = deduplicate_requests(load_table(spark, sf_dir, "score_requests"))
    return compute_category_drift(
        clean_subscribers(spark, sf_dir), requests_df, SUBSCRIBERS.categorical
    )


REQUEST_CATEGORY_DRIFT_SQL = f"""
WITH sides AS (
    FROM {sql.unpivot(sql.CLEAN_SUBSCRIBERS, sql.CATEGORICAL, "category", keep="true AS is_clean")}
    UNION ALL FROM {sql.unpivot(sql.DISTINCT_REQUESTS, sql.CATEGORICAL, "category", keep="false")}
),
shares AS (
    SELECT field, category, count(*) FILTER (is_clean) AS n_clean, count(*) FILTER (NOT is_clean) AS n_requests,
           n_clean / nullif(sum(n_clean) OVER (PARTITION BY field), 0) AS clean_share,
           n_requests / nullif(sum(n_requests) OVER (PARTITION BY field), 0) AS request_share,
           n_clean = 0 AS unseen
    FROM sides GROUP BY field, category
)
SELECT *, sum(abs(clean_share - request_share)) OVER (PARTITION BY field) / 2 AS field_shift FROM shares
"""


def request_numeric_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each numeric field's Kolmogorov-Smirnov distance between the distinct requests and the cleaned table."""
    requests_df = deduplicate_requests(load_table(spark, sf_dir, "score_requests"))
    return compute_numeric_drift(
        clean_subscribers(spark, sf_dir), requests_df, SUBSCRIBERS.numeric
    )


REQUEST_NUMERIC_DRIFT_SQL = f"""
WITH sides AS (
    FROM {sql.unpivot(sql.CLEAN_SUBSCRIBERS, sql.NUMERIC, "value", keep="1 AS clean")}
    UNION ALL FROM {sql.unpivot(sql.DISTINCT_REQUESTS, sql.NUMERIC, "value", keep="0")}
),
gaps AS (
    SELECT *, abs(sum(clean) OVER so_far / nullif(sum(clean) OVER whole, 0)
                  - sum(1 - clean) OVER so_far / nullif(sum(1 - clean) OVER whole, 0)) AS gap
    FROM sides WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY field), so_far AS (PARTITION BY field ORDER BY value)
)
SELECT field, sum(clean)::BIGINT AS n_clean, sum(1 - clean)::BIGINT AS n_requests, max(gap) AS distance,
       first(value ORDER BY gap DESC, value) FILTER (gap IS NOT NULL) AS at_value
FROM gaps GROUP BY field
"""
