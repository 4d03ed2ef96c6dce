import pytest
from pyspark.sql.functions import col

from holdfast.functions.constants import lookup
from holdfast.runtime import create_small_df


@pytest.mark.parametrize("n_levels", [0, 3, 30])
@pytest.mark.parametrize("for_null", [{}, {None: 0.25}])
def test_lookup_uses_crc32_only_for_high_cardinality_fields(spark, n_levels, for_null):
    mapping = {f"level {n}": n / 2 for n in range(n_levels)} | for_null
    categories = ["level 0", "level 2", "level 29", "Level 1", "", None]
    lookup_expr = lookup(col("category"), mapping, default=-1.0)
    result_df = create_small_df(spark, zip(categories), "category string").select(
        lookup_expr
    )
    assert [value for (value,) in result_df.collect()] == [
        mapping.get(category, -1.0) for category in categories
    ]
    assert ("crc32" in str(lookup_expr)) == (n_levels == 30)
