import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from holdfast.queries import distributions, profiling


def assert_rank_is_close(row, values):
    n, quantile = len(values), row.pct / 100
    assert row.n_values == n and row.value in values
    assert (values < row.value).sum() <= (quantile + 0.001) * n + 1
    assert (values <= row.value).sum() >= (quantile - 0.001) * n - 1


def test_approx_quantiles_ignore_null_and_non_finite_values(spark, awkward_tables):
    rows = distributions.approx_numeric_quantiles(spark, awkward_tables).collect()
    charges = pq.read_table(f"{awkward_tables}/subscribers.parquet")[
        "monthly_charges"
    ].to_numpy()
    assert len(rows) == 21
    for row in rows:
        if row.field == "monthly_charges":
            assert_rank_is_close(row, charges[np.isfinite(charges)])


def test_approx_distinct_counts_on_edge_cases(spark, awkward_tables):
    rows = profiling.approx_distinct_values(spark, awkward_tables).collect()
    assert len(rows) == 40
    for table, column, n_present, estimate in rows:
        raw_values = pq.read_table(f"{awkward_tables}/{table}.parquet")[
            column
        ].to_pylist()
        values = [
            v
            for v in raw_values
            if v is not None and (isinstance(v, str) or math.isfinite(v))
        ]
        assert n_present == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)
