"""Queries that clean the customer table and validate rows against the scoring form's constraints."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cleaning, validation
from holdfast.operators.serving import deduplicate_requests
from holdfast.queries import sql_parts as sql
from holdfast.sources.tables import load_table


def parse_total_charges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each customer's total charges and return both the nullable and the zero-filled value."""
    return cleaning.parse_charges(
        load_table(spark, sf_dir, "subscribers"), "total_charges"
    )


PARSE_TOTAL_CHARGES_SQL = f"""
SELECT customer_id, total_charges AS parsed, coalesce(total_charges, 0) AS filled FROM {sql.TYPED_SUBSCRIBERS}
"""


def clean_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training input: deduplicated records with typed fields and a 0/1 label."""
    return cleaning.clean_customers(load_table(spark, sf_dir, "subscribers"))


CLEAN_SUBSCRIBERS_SQL = f"SELECT * FROM {sql.CLEAN_SUBSCRIBERS}"


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers whose record is duplicated under other ids, with the id that deduplication keeps."""
    return cleaning.find_duplicate_groups(
        load_table(spark, sf_dir, "subscribers"), "total_charges"
    )


DUPLICATE_GROUPS_SQL = f"""
SELECT customer_id, min(customer_id) OVER copies AS kept_id, count(*) OVER copies AS group_size,
       raw_charge IS NOT DISTINCT FROM first_value(raw_charge) OVER (copies ORDER BY customer_id)
       AS same_raw_charge
FROM {sql.FILLED_SUBSCRIBERS}
WINDOW copies AS (PARTITION BY {sql.format_each(sql.FIELDS)}, churn)
QUALIFY group_size > 1
"""


def unbilled_charge_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit whether the charges zero-filled during cleaning belong to customers who were never billed."""
    return cleaning.audit_zero_fill(
        load_table(spark, sf_dir, "subscribers"), "total_charges", "tenure"
    )


UNBILLED_CHARGE_AUDIT_SQL = f"""
SELECT CASE WHEN total_charges IS NOT NULL THEN 'number'
            WHEN raw_charge IS NULL THEN 'missing'
            WHEN regexp_full_match(raw_charge, '[[:space:]]*') THEN 'blank'
            ELSE 'unparsable' END AS charge_kind,
       CASE WHEN tenure = 0 THEN 'zero' WHEN tenure IS NULL THEN 'missing' ELSE 'nonzero' END AS tenure_kind,
       count(*) AS n_rows,
       charge_kind <> 'number' AND tenure_kind <> 'zero' AS fill_unexplained
FROM {sql.TYPED_SUBSCRIBERS} GROUP BY charge_kind, tenure_kind
"""


def validate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each distinct request against the scoring form's constraints and list any invalid fields."""
    validated_df = validation.with_violations(
        load_table(spark, sf_dir, "score_requests")
    )
    return deduplicate_requests(
        validated_df.select("request_id", "is_valid", "violations")
    )


VALIDATE_REQUESTS_SQL = f"SELECT request_id, violations = '' AS is_valid, violations FROM {sql.VALIDATED_REQUESTS}"


def subscriber_domain_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per field, the customer values that are allowed, missing or outside the scoring form's domain."""
    return validation.domain_report(load_table(spark, sf_dir, "subscribers"))


_VALIDATED_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS field, {name}::VARCHAR AS value, {sql.is_allowed(name)} AS allowed FROM typed"
    for name in sql.FIELDS
)
SUBSCRIBER_DOMAIN_VIOLATIONS_SQL = f"""
WITH typed AS MATERIALIZED {sql.TYPED_SUBSCRIBERS},
counts AS (SELECT *, NOT allowed AND value IS NOT NULL AS outside, count(*) AS n FROM ({_VALIDATED_VALUES}) GROUP BY ALL)
SELECT field,
       sum(if(allowed, n, 0))::BIGINT AS n_allowed,
       coalesce(sum(if(value IS NULL, n, 0)), 0)::BIGINT AS n_missing,
       sum(if(outside, n, 0))::BIGINT AS n_outside,
       first(value ORDER BY n DESC, value) FILTER (outside AND field NOT IN {sql.NUMERIC}) AS top_outside
FROM (SELECT unnest({list(sql.FIELDS)}) AS field) LEFT JOIN counts USING (field)
GROUP BY field
"""


def conflicting_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return groups of customers with identical values in all 19 fields but conflicting churn labels."""
    return cleaning.find_conflicting_labels(load_table(spark, sf_dir, "subscribers"))


CONFLICTING_OUTCOMES_SQL = f"""
SELECT min(customer_id) AS first_id, count(*) FILTER (churn = 'Yes') AS n_left,
       count(*) FILTER (churn = 'No') AS n_stayed, {sql.format_each(sql.FIELDS)}
FROM {sql.FILLED_SUBSCRIBERS} WHERE churn IN ('Yes', 'No')
GROUP BY {sql.format_each(sql.FIELDS)} HAVING count(DISTINCT churn) = 2
"""
