"""Test report queries on tables small enough to calculate every expected value by hand."""

import math

import pytest

from holdfast.queries import cleaning, evaluation, features, profiling, scoring
from tests import samples
from tests.comparing import assert_same_rows

MONTHLY = "Month-to-month"
YEARLY = "One year"
BIENNIAL = "Two year"

# Churn odds are 3 for a monthly contract, 1 for a yearly one and 1/9 for a biennial one; fibre triples them.
# The probabilities are A 0.9, B and E 0.75, C 0.5 and D 0.1. Version 1 has only the fibre term, with odds of 1/3.
MODEL_TERMS = [
    samples.term(1, "internet_service", "Fiber optic", -math.log(3), version=1),
    samples.term(2, "contract", MONTHLY, math.log(3), version=2),
    samples.term(3, "contract", BIENNIAL, -math.log(9), version=2),
    samples.term(4, "internet_service", "Fiber optic", math.log(3), version=2),
]
CUSTOMERS = [
    samples.make_customer("A", internet_service="Fiber optic", monthly_charges=100.0),
    samples.make_customer("B", monthly_charges=50.0),
    samples.make_customer("C", contract=YEARLY, tenure=12, monthly_charges=None),
    samples.make_customer("D", contract=BIENNIAL, tenure=30, monthly_charges=20.0),
    samples.make_customer("E", monthly_charges=50.0, churn="Yes"),
]
REQUESTS = [
    samples.make_request(1, customer_id="B"),
    *[samples.make_request(2, customer_id="B", contract=BIENNIAL, tenure=40)] * 2,
    samples.make_request(3, customer_id="E", tenure=40),
    samples.make_request(4, customer_id=None, channel="store", tenure=40),
    samples.make_request(5, customer_id="E", contract="Weekly", tenure=40),
]
# Model a ranks the customers as churner, non-churner, churner, non-churner. Model b ranks them perfectly.
LABELS = {"A": 1, "B": 0, "E": 1, "closed": 0}
SCORES = {"a": [0.95, 0.65, 0.62, 0.15], "b": [0.9, 0.1, 0.9, 0.1]}


def make_score_rows(scores, **keys):
    return [
        {
            **keys,
            "customer_id": customer_id,
            "label": LABELS[customer_id],
            "score": score,
        }
        for customer_id, score in zip(LABELS, scores)
    ]


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    fold_models = {1: "aaaab", 2: "bbbba", 3: "bbbb"}
    tables = {
        "subscribers": CUSTOMERS,
        "score_requests": REQUESTS,
        "model_terms": MODEL_TERMS,
        "holdout_scores": [
            row
            for model, scores in SCORES.items()
            for row in make_score_rows(scores, model=model)
        ],
        "grid_points": [
            {"grid_id": grid_id, "model": "trees", "params": "{}"}
            for grid_id in fold_models
        ],
        "fold_scores": [
            row
            for grid_id, models in fold_models.items()
            for fold, model in enumerate(models)
            for row in make_score_rows(SCORES[model], grid_id=grid_id, fold=fold)
        ],
    }
    for name, rows in tables.items():
        samples.write_table(data_dir / f"{name}.parquet", name, rows)

    def assert_query_result(query, expected, condition="true"):
        assert_same_rows(
            query(spark, str(data_dir)).where(condition).collect(), expected
        )

    return assert_query_result


def test_outreach_list(check):
    check(scoring.retention_outreach_list, [(1, "A", 0.9, MONTHLY, 2)])


def test_revenue_at_risk(check):
    segments = [
        (MONTHLY, "Fiber optic", 1, 1, 0.9, 100.0, 100.0),
        (MONTHLY, "DSL", 1, 1, 0.75, 50.0, 50.0),
        (YEARLY, "DSL", 1, 1, 0.5, 0.0, 0.0),
        (BIENNIAL, "DSL", 1, 0, 0.1, 20.0, 0.0),
    ]
    check(
        scoring.revenue_at_risk,
        [(*row[:2], "Electronic check", *row[2:]) for row in segments],
    )


def test_contract_offer_effects(check):
    offers = [("A", YEARLY, 0.9, 0.75), ("A", BIENNIAL, 0.9, 0.25)]
    offers += [("B", YEARLY, 0.75, 0.5), ("B", BIENNIAL, 0.75, 0.1)]
    check(
        scoring.contract_offer_effects,
        [(*row, row[1] == BIENNIAL) for row in [*offers, ("C", BIENNIAL, 0.5, 0.1)]],
    )


def test_prediction_reasons(check):
    reasons = [
        ("A", 1, "contract"),
        ("A", 2, "internet_service"),
        ("B", 1, "contract"),
        ("E", 1, "contract"),
    ]
    check(scoring.prediction_reasons, [(*reason, math.log(3)) for reason in reasons])


def test_model_version_shift(check):
    check(
        scoring.model_version_shift,
        [(2, 1, 0, 1, 1, 3, (0.65 + 0.25 + 0 + 0.4 + 0.25) / 5, 0.65)],
    )


def test_served_prediction_outcomes(check):
    check(
        scoring.served_prediction_outcomes,
        [("web", 3, 2, 0, 1, 1, 0, 1), ("store", 1, 0, 1, 0, 0, 0, 0)],
    )


def test_risk_changes(check):
    check(
        scoring.customer_risk_changes, [(2, "B", "No", 0.1, 1, 0.75, "tenure,contract")]
    )


def test_conflicting_outcomes(check):
    fields = samples.DEFAULT_FIELDS | {"monthly_charges": 50.0}
    check(cleaning.conflicting_outcomes, [("B", 1, 1, *fields.values())])


def test_churn_rate_by_segment(check):
    rates_by_tenure = [
        (None, 5, 1, 20.0),
        (0, 3, 1, 100 / 3),
        (1, 1, 0, 0.0),
        (2, 1, 0, 0.0),
    ]
    tenure_only_filter = "coalesce(contract, internet_service, payment_method) IS NULL"
    check(
        profiling.churn_rate_by_segment,
        [(None, None, None, *row) for row in rates_by_tenure],
        tenure_only_filter,
    )


def test_category_drift(check):
    counts = [(MONTHLY, 3, 3), (YEARLY, 1, 0), (BIENNIAL, 1, 1), ("Weekly", 0, 1)]
    expected = [
        (
            "contract",
            category,
            n_baseline,
            n_requests,
            n_baseline / 5,
            n_requests / 5,
            not n_baseline,
            0.2,
        )
        for category, n_baseline, n_requests in counts
    ]
    check(features.request_category_drift, expected, "field = 'contract'")


def test_numeric_drift(check):
    check(
        features.request_numeric_drift,
        [("tenure", 5, 5, 0.8, 30.0)],
        "field = 'tenure'",
    )


def test_lift_by_decile(check):
    deciles = [(1, 1, 1, 0.95, 2.0, 0.5), (3, 1, 0, 0.65, 0.0, 0.5)]
    deciles += [(6, 1, 1, 0.62, 2.0, 1.0), (8, 1, 0, 0.15, 0.0, 1.0)]
    tied_deciles = [("b", 1, 2, 2, 0.9, 2.0, 1.0), ("b", 6, 2, 0, 0.1, 0.0, 1.0)]
    check(
        evaluation.lift_by_decile, [("a", *decile) for decile in deciles] + tied_deciles
    )


def test_cost_optimal_threshold(check):
    expected = [
        ("a", 1, 0.95, 1, 0, 1, 1),
        *(("a", cost, 0.62, 3, 1, 0, 1) for cost in (2, 5, 10)),
    ]
    check(evaluation.cost_optimal_threshold, expected, "model = 'a'")


def test_segment_metrics(check):
    expected = [
        ("a", "contract", MONTHLY, 3, 2, 2 / 3, 1.0, 0.5),
        ("a", "contract", None, 1, 0, 0.0, 0.0, None),
    ]
    check(evaluation.segment_metrics, expected, "model = 'a' AND field = 'contract'")


def test_score_reliability(check):
    bins = [(1, 1, 0.15, 0.0), (6, 2, 0.635, 0.5), (9, 1, 0.95, 1.0)]
    calibration_error = (0.15 + 2 * 0.135 + 0.05) / 4
    check(
        evaluation.score_reliability,
        [("a", *row, calibration_error) for row in bins],
        "model = 'a'",
    )


def test_grid_search_ranking(check):
    grid_points = [
        (1, 5, 0.8, 2, False),
        (2, 5, 0.95, 1, True),
        (3, 4, None, None, False),
    ]
    check(
        evaluation.grid_search_ranking,
        [(point[0], "trees", "{}", *point[1:]) for point in grid_points],
    )


def test_auc_difference_significance(check):
    # Within each class, the models' DeLong placement values differ by 0 and 0.5, giving a sample variance of 1/8.
    check(
        evaluation.auc_lead_significance,
        [("a", "b", 2, 2, 0.75, 1.0, math.sqrt(1 / 16 + 1 / 16), None)],
    )
