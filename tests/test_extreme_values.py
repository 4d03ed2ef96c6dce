"""Test numerical stability with one outlier charge of 1e200, relative to which the others are effectively 0."""

import math

import numpy as np
import pytest

from holdfast.queries import distributions, features, profiling, training
from tests import samples

N, HUGE = 40, 1e200


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("extreme")
    rows = [
        samples.make_customer(
            f"{n:02}", tenure=n, monthly_charges=2.0 * n, total_charges=str(9 * n)
        )
        | {"churn": "No" if n % 3 else "Yes"}
        for n in range(N)
    ]
    rows[0] |= {"total_charges": "1e200", "monthly_charges": None}
    samples.write_table(data_dir / "subscribers.parquet", "subscribers", rows)
    samples.write_table(
        data_dir / "score_requests.parquet", "score_requests", [samples.make_request(1)]
    )
    return str(data_dir)


def test_feature_scaling_with_outlier(spark, tables):
    stats = (
        features.feature_names(spark, tables).where("field = 'total_charges'").first()
    )
    assert (stats.center, stats.spread) == pytest.approx(
        (HUGE / N, HUGE * math.sqrt(N - 1) / N)
    )
    scaled_charges = [
        row.features[2]
        for row in sorted(features.assemble_features(spark, tables).collect())
    ]
    assert scaled_charges == pytest.approx(
        [math.sqrt(N - 1)] + [-1 / math.sqrt(N - 1)] * (N - 1)
    )
    assert features.scale_requests(
        spark, tables
    ).first().total_charges_scaled == pytest.approx(scaled_charges[1])


def test_correlations_with_and_without_outlier(spark, tables):
    corr_df = (
        profiling.correlation_matrix(spark, tables)
        .where("field_a = 'total_charges'")
        .select("field_b", "r")
    )
    expected = {
        "total_charges": 1,
        "monthly_charges": 1,
        "tenure": np.corrcoef(np.arange(N), np.arange(N) == 0)[0, 1],
    }
    assert {
        name: r for name, r in corr_df.collect() if name in expected
    } == pytest.approx(expected)


def test_density_curve_with_outlier(spark, tables):
    first_point = (
        distributions.density_curve(spark, tables)
        .where("field = 'total_charges' AND point_no = 0")
        .first()
    )
    bandwidth = N**-0.5 * N**-0.2
    assert first_point.density * HUGE == pytest.approx(
        (N - 1) / N / (bandwidth * math.sqrt(2 * math.pi))
    )


def test_balanced_logistic_regression_with_outlier(spark, tables):
    scored_pdf = training.fit_balanced_logistic(spark, tables).toPandas()
    assert len(scored_pdf) == N and scored_pdf.groupby(
        "label"
    ).probability.mean().mean() == pytest.approx(0.5)
