"""Queries that apply the saved logistic models in the table ``model_terms``."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.terms import TermModel, top_terms
from holdfast.operators import retention, serving
from holdfast.plans import predict
from holdfast.queries import sql_parts as sql
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import load_table, table_path
from holdfast.spec import SUBSCRIBERS

_SCORED_SUBSCRIBERS = sql.scored(sql.FILLED_SUBSCRIBERS)


def _load_current_model(spark: SparkSession, sf_dir: str) -> TermModel:
    return TermModel.current(load_table(spark, sf_dir, "model_terms"))


def score_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's churn probability and predicted class under the current model."""
    subscribers_path = table_path(sf_dir, "subscribers")
    model_path = table_path(sf_dir, "model_terms")
    return predict.score_customers(
        spark, subscribers_path, model_path, new_scratch_path(spark, "scores")
    )


SCORE_SUBSCRIBERS_SQL = f"""
SELECT customer_id, p AS probability, (p > 0.5)::INT AS prediction FROM {_SCORED_SUBSCRIBERS}
"""


def predict_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each deduplicated message's status and, if it was scored, its prediction and rounded probability."""
    messages_path = table_path(sf_dir, "request_messages")
    model_path = table_path(sf_dir, "model_terms")
    predictions = predict.predict_messages(
        spark, messages_path, model_path, new_scratch_path(spark, "predictions")
    )
    return predictions.select(
        "message_id", "customer_id", "status", *serving.PREDICTION_COLUMNS
    )


_FILLED_MESSAGES = f"(SELECT * REPLACE (coalesce(total_charges, 0) AS total_charges) FROM {sql.PARSED_MESSAGES})"
PREDICT_MESSAGES_SQL = f"""
SELECT message_id, customer_id,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN {sql.format_each(sql.FIELDS, "{0} IS NULL", " OR ")} THEN 'incomplete'
            ELSE 'scored' END AS status,
       CASE WHEN status = 'scored' THEN if(p >= 0.5, 'Yes', 'No') END AS churn_prediction,
       CASE WHEN status = 'scored' THEN round(p, 4) END AS churn_probability
FROM {sql.scored(_FILLED_MESSAGES)}
"""


def saved_model_top_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 features by absolute weight for each saved model version."""
    return top_terms(load_table(spark, sf_dir, "model_terms"))


SAVED_MODEL_TOP_FEATURES_SQL = f"""
SELECT model_version,
       (row_number() OVER (PARTITION BY model_version ORDER BY abs(weight) DESC, term_id))::INT AS importance_rank,
       if(field IN {sql.NUMERIC}, 'num__' || field, 'cat__' || field || '_' || coalesce(category, 'nan')) AS feature,
       weight, abs(weight) AS importance
FROM model_terms WHERE field <> 'intercept' QUALIFY importance_rank <= 15
"""


def retention_outreach_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outreach list: the top 10% of active customers, ranked by churn risk."""
    subscribers = load_table(spark, sf_dir, "subscribers")
    return retention.build_outreach_list(
        subscribers, _load_current_model(spark, sf_dir), details=["contract", "tenure"]
    )


RETENTION_OUTREACH_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY round(p, 4) DESC, customer_id) AS risk_rank, customer_id,
       round(p, 4) AS churn_probability, contract, tenure
FROM {_SCORED_SUBSCRIBERS} WHERE NOT {sql.CHURNED}
QUALIFY risk_rank <= (count(*) OVER () + 9) // 10
"""


def revenue_at_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return active customers' monthly revenue per segment, in total and for those predicted to churn."""
    subscribers = load_table(spark, sf_dir, "subscribers")
    return retention.revenue_at_risk(
        subscribers, _load_current_model(spark, sf_dir), "monthly_charges"
    )


REVENUE_AT_RISK_SQL = f"""
SELECT {sql.format_each(sql.SEGMENTS)}, count(*) AS n_customers, count(*) FILTER (p >= 0.5) AS n_flagged,
       avg(p) AS mean_probability, coalesce(sum(monthly_charges), 0) AS monthly_revenue,
       coalesce(sum(monthly_charges) FILTER (p >= 0.5), 0) AS flagged_revenue
FROM {_SCORED_SUBSCRIBERS} WHERE NOT {sql.CHURNED} GROUP BY {sql.format_each(sql.SEGMENTS)}
"""


def contract_offer_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rescore active customers who are predicted to churn under each longer contract."""
    subscribers = load_table(spark, sf_dir, "subscribers")
    model = _load_current_model(spark, sf_dir)
    return retention.offer_effects(
        subscribers, model, "contract", SUBSCRIBERS.choices["contract"]
    )


_OFFERS = f"""(
    SELECT * EXCLUDE (p, contract), p AS current_probability,
           unnest(CASE contract WHEN 'Month-to-month' THEN ['One year', 'Two year']
                                WHEN 'One year' THEN ['Two year'] END) AS contract
    FROM {_SCORED_SUBSCRIBERS} WHERE p >= 0.5 AND NOT {sql.CHURNED}
)"""
CONTRACT_OFFER_EFFECTS_SQL = f"""
SELECT customer_id, contract AS offer, current_probability, p AS offered_probability, p < 0.5 AS clears_flag
FROM {sql.scored(_OFFERS)}
"""


def prediction_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three fields by positive score contribution for each customer predicted to churn."""
    return retention.prediction_reasons(
        load_table(spark, sf_dir, "subscribers"), _load_current_model(spark, sf_dir)
    )


PREDICTION_REASONS_SQL = f"""
WITH contributions AS (
    SELECT customer_id, field, sum({sql.TERM_CONTRIBUTION} ORDER BY term_id) AS contribution
    FROM (SELECT *, unnest({list(sql.FIELDS)}) AS field FROM {_SCORED_SUBSCRIBERS} WHERE p >= 0.5)
    JOIN {sql.CURRENT_TERMS} USING (field)
    GROUP BY customer_id, field
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY contribution DESC, field))::INT AS reason_no,
       field, contribution
FROM contributions WHERE contribution > 0 QUALIFY reason_no <= 3
"""


def model_version_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the customers whose prediction changed between consecutive saved model versions."""
    versions = TermModel.newest_first(load_table(spark, sf_dir, "model_terms"))
    return retention.compare_model_versions(
        load_table(spark, sf_dir, "subscribers"), versions
    )


MODEL_VERSION_SHIFT_SQL = f"""
WITH scores AS (
    SELECT customer_id, model_version, 1 / (1 + exp(-sum({sql.TERM_CONTRIBUTION}))) AS p
    FROM (SELECT *, unnest((SELECT list(DISTINCT model_version) FROM model_terms)) AS model_version
          FROM {sql.FILLED_SUBSCRIBERS})
    JOIN model_terms USING (model_version)
    GROUP BY customer_id, model_version
),
paired AS (
    SELECT *, lag(model_version) OVER w AS previous_version, lag(p) OVER w AS before
    FROM scores WINDOW w AS (PARTITION BY customer_id ORDER BY model_version)
)
SELECT model_version, previous_version,
       count(*) FILTER (before < 0.5 AND p < 0.5) AS stayed_no,
       count(*) FILTER (before < 0.5 AND p >= 0.5) AS no_to_yes,
       count(*) FILTER (before >= 0.5 AND p < 0.5) AS yes_to_no,
       count(*) FILTER (before >= 0.5 AND p >= 0.5) AS stayed_yes,
       avg(abs(p - before)) AS mean_abs_change, max(abs(p - before)) AS max_abs_change
FROM paired WHERE previous_version IS NOT NULL GROUP BY model_version, previous_version
"""


def served_prediction_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare served predictions with the customers' actual churn outcomes, per channel."""
    requests = load_table(spark, sf_dir, "score_requests")
    subscribers = load_table(spark, sf_dir, "subscribers")
    return serving.served_outcomes(
        requests, subscribers, _load_current_model(spark, sf_dir)
    )


SERVED_PREDICTION_OUTCOMES_SQL = f"""
SELECT channel, count(*) AS n_requests, count(DISTINCT customer_id) AS n_customers,
       count(*) FILTER (churn IS NULL) AS n_unknown,
       count(*) FILTER (p < 0.5 AND churn <> 'Yes') AS tn, count(*) FILTER (p >= 0.5 AND churn <> 'Yes') AS fp,
       count(*) FILTER (p < 0.5 AND churn = 'Yes') AS fn, count(*) FILTER (p >= 0.5 AND churn = 'Yes') AS tp
FROM {sql.REQUEST_RESPONSES} LEFT JOIN (SELECT customer_id, churn FROM subscribers) USING (customer_id)
WHERE violations = '' GROUP BY channel
"""


def customer_risk_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests where a customer's prediction flipped, along with the fields that changed."""
    return serving.prediction_changes(
        load_table(spark, sf_dir, "score_requests"), _load_current_model(spark, sf_dir)
    )


CUSTOMER_RISK_CHANGES_SQL = f"""
SELECT request_id, customer_id, churn_prediction, churn_probability,
       lag(request_id) OVER w AS previous_request_id, lag(churn_probability) OVER w AS previous_probability,
       concat_ws(',', {sql.format_each(sql.FIELDS, "CASE WHEN {0} <> lag({0}) OVER w THEN '{0}' END")}) AS changed_fields
FROM {sql.REQUEST_RESPONSES} WHERE violations = '' AND customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY made_at, request_id)
QUALIFY churn_prediction <> lag(churn_prediction) OVER w
"""
