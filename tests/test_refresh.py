import pytest
from holdfast.plans.refresh import refresh_model
from tests import samples


def test_refresh_rejects_single_class_data(spark, awkward_tables, tmp_path):
    non_churners_df = samples.frame(
        spark,
        "subscribers",
        [samples.make_customer(f"S-{n}", tenure=n) for n in range(9)],
    )
    empty_exports_df = samples.frame(spark, "export_lines", [])
    model_path = f"{awkward_tables}/model_terms.parquet"
    with pytest.raises(ValueError, match="lack one of the two classes"):
        refresh_model(
            spark, non_churners_df, empty_exports_df, model_path, str(tmp_path)
        )
