import numpy as np
import pandas as pd
import pytest
from holdfast.models.learner import TrainingSet
from holdfast.plans.train import split_customers
from holdfast.queries import training
from holdfast.spec import SUBSCRIBERS
from tests import brute_force, samples


def assert_is_optimum(classifier, hyperparams, training_set):
    features, labels = brute_force.as_arrays(training_set)
    weights = (
        brute_force.balanced_weights(labels)
        if hyperparams.balanced
        else np.ones(len(labels))
    )
    expected = brute_force.solve_logistic(features, labels, hyperparams.c * weights)
    assert [*classifier.coefficients, classifier.intercept] == pytest.approx(
        expected, abs=1e-4
    )


def test_single_class_training_set_raises_descriptive_error(members):
    with pytest.raises(ValueError, match="needs both classes"):
        TrainingSet.of(members.where("label = 0"), samples.GYM_SPEC)


@pytest.fixture(scope="module")
def customers(spark, awkward_tables):
    return (
        split_customers(spark, f"{awkward_tables}/subscribers.parquet")
        .toPandas()
        .set_index("row_key")
        .sort_index()
    )


def reference_encode(customers, is_training):
    columns = []
    for name in SUBSCRIBERS.numeric:
        values = customers[name].astype(float)
        columns.append(
            (
                (values - values[is_training].mean()) / values[is_training].std(ddof=0)
            ).fillna(0)
        )
    for name in SUBSCRIBERS.categorical:
        train_values = customers[name][is_training]
        indicators = [
            customers[name] == level for level in sorted(set(train_values.dropna()))
        ]
        indicators += [customers[name].isna()] * train_values.hasnans
        columns += indicators[1:] if len(indicators) == 2 else indicators
    return np.column_stack(columns).astype(float)


def reference_fit(customers, is_training, hyperparams):
    features = reference_encode(customers, is_training)
    labels = customers.label[is_training].to_numpy()
    weights = (
        brute_force.balanced_weights(labels)
        if hyperparams.balanced
        else np.ones(len(labels))
    )
    parameters = brute_force.solve_logistic(
        features[is_training], labels, hyperparams.c * weights
    )
    return parameters, pd.Series(
        brute_force.logistic_probability(features, parameters), customers.index
    )


def collect_probabilities(scored_df):
    return scored_df.toPandas().set_index("row_key").sort_index().probability
