"""Queries that run a streaming job over its entire source table and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.serving import PREDICTION_COLUMNS
from holdfast.plans.train import retrain
from holdfast.queries import sql_parts as sql
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import table_path
from holdfast.streaming import exports, monitoring, scoring


def _request_and_model_paths(sf_dir: str) -> tuple[str, str]:
    return table_path(sf_dir, "score_requests"), table_path(sf_dir, "model_terms")


def score_request_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each deduplicated request with its prediction, or with the fields that failed validation."""
    output_path = new_scratch_path(spark, "request-stream")
    scoring.serve_requests(
        spark, *_request_and_model_paths(sf_dir), output_path
    ).awaitTermination()
    return scoring.served_requests(spark, output_path)


SCORE_REQUEST_STREAM_SQL = f"""
SELECT request_id, customer_id, violations, churn_prediction, churn_probability,
       CASE churn_prediction WHEN 'Yes' THEN 'Likely to churn' WHEN 'No' THEN 'Likely to stay' END AS verdict,
       (100 * churn_probability::DECIMAL(5, 4))::DECIMAL(4, 1) || '%' AS percent_text
FROM {sql.REQUEST_RESPONSES}
"""


def boosted_message_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and serve the boosted trees, and return each deduplicated message's status and prediction."""
    model_path = new_scratch_path(spark, "model")
    output_path = new_scratch_path(spark, "message-stream")
    retrain(spark, table_path(sf_dir, "subscribers"), model_path)
    scoring.serve_messages(
        spark, table_path(sf_dir, "request_messages"), model_path, output_path
    ).awaitTermination()
    return scoring.served_messages(spark, output_path).select(
        "message_id", "status", *PREDICTION_COLUMNS
    )


def current_risk_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the prediction from the latest valid request for each customer."""
    output_path = new_scratch_path(spark, "current-risk")
    scoring.track_current_risk(
        spark, *_request_and_model_paths(sf_dir), output_path
    ).awaitTermination()
    return scoring.current_risk_table(spark, output_path).read()


CURRENT_RISK_STREAM_SQL = f"""
SELECT customer_id, request_id, made_at AS as_of, churn_prediction, churn_probability
FROM {sql.REQUEST_RESPONSES} WHERE violations = '' AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY made_at DESC, request_id DESC) = 1
"""


def daily_risk_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total, invalid and predicted-churn request counts and the mean probability per day and channel."""
    output_path = new_scratch_path(spark, "daily-risk")
    monitoring.track_daily_risk(
        spark, *_request_and_model_paths(sf_dir), output_path
    ).awaitTermination()
    return monitoring.daily_risk_table(spark, output_path).read()


DAILY_RISK_STREAM_SQL = f"""
SELECT made_at::DATE AS request_day, channel, count(*) AS n_requests, count(*) FILTER (violations <> '') AS n_invalid,
       count(*) FILTER (churn_prediction = 'Yes') AS n_flagged, avg(p) FILTER (violations = '') AS mean_probability
FROM {sql.REQUEST_RESPONSES} GROUP BY request_day, channel
"""


def request_violations_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count invalid requests by channel, field and violation type, with the first and last arrival times."""
    output_path = new_scratch_path(spark, "violations")
    monitoring.track_violations(
        spark, table_path(sf_dir, "score_requests"), output_path
    ).awaitTermination()
    return monitoring.violations_table(spark, output_path).read()


_PROBLEMS = {
    **{
        name: f"if(isfinite({name}), 'out_of_range', 'missing')" for name in sql.NUMERIC
    },
    **{
        name: f"if({name} IS NULL, 'missing', 'not_listed')" for name in sql.CATEGORICAL
    },
}
_VIOLATIONS = " UNION ALL ".join(
    f"SELECT *, '{name}' AS field, {problem} AS problem FROM requests WHERE NOT {sql.is_allowed(name)}"
    for name, problem in _PROBLEMS.items()
)
REQUEST_VIOLATIONS_STREAM_SQL = f"""
WITH requests AS MATERIALIZED {sql.DISTINCT_REQUESTS}
SELECT channel, field, problem, count(*) AS n_requests, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM ({_VIOLATIONS}) GROUP BY channel, field, problem
"""


def export_churn_rates_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return churn rates by contract, internet service and payment method from each customer's latest exported row."""
    output_path = new_scratch_path(spark, "export-rates")
    exports.track_export_rates(
        spark, table_path(sf_dir, "export_lines"), output_path
    ).awaitTermination()
    return exports.export_rates(spark, output_path)


EXPORT_CHURN_RATES_STREAM_SQL = f"""
SELECT field, category, count(*) AS n_customers, count(*) FILTER (churn = 'Yes') AS n_churned,
       100 * n_churned / n_customers AS churn_percent
FROM {sql.unpivot(sql.LATEST_EXPORTS, sql.SEGMENTS, "category", keep="churn")}
WHERE category IS NOT NULL GROUP BY field, category
"""
