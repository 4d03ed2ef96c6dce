"""Periodic model refresh: merge new data, retrain, and promote the challenger only if it outperforms the champion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.models.learner import Learner, TrainingSet
from holdfast.models.trained import TrainedModel, load_model
from holdfast.operators.metrics import roc_auc
from holdfast.operators.sampling import TEST, TRAIN, ClassCounts, filter_split
from holdfast.plans.ingest import merge_exports
from holdfast.plans.train import DEFAULT_LEARNER, split_customers
from holdfast.runtime import create_small_df
from holdfast.sources.sinks import OutputFolder
from holdfast.sources.tables import Source
from holdfast.spec import LABEL, ROW_KEY


def refresh_model(
    spark: SparkSession,
    snapshot: Source,
    source: Source,
    model: Source,
    output: str,
    learner: Learner = DEFAULT_LEARNER,
) -> DataFrame:
    """Merge CSV exports into the snapshot, retrain, and promote the new model only if its test ROC-AUC is higher.

    ``model`` is the champion. If it is a saved model's folder, a promoted model becomes its next version. A table of terms
    cannot store trees, so in that case it is saved to ``model`` in the ``output`` folder, which later refreshes use as the
    champion. Overwrites the JSON ``decision`` and both models' ``scores`` in ``output``, and returns the two combined.
    """
    folder = OutputFolder(spark, output)
    model_path = (
        model
        if isinstance(model, str) and TrainedModel.published(spark, model)
        else folder.path("model")
    )
    champion = load_model(
        spark, model_path if TrainedModel.published(spark, model_path) else model
    )
    split_df = split_customers(spark, merge_exports(spark, snapshot, source, output))
    if not all(ClassCounts.of(filter_split(split_df, TEST))):
        raise ValueError(
            "The models cannot be compared, because the test rows lack one of the two classes."
        )
    challenger = learner.fit(TrainingSet.of(filter_split(split_df, TRAIN)))

    scored_df = split_df
    for name, scorer in (
        ("old_probability", champion),
        ("new_probability", challenger),
    ):
        scored_df = scorer.score(scored_df).withColumnRenamed("probability", name)
    comparison_df = scored_df.select(
        ROW_KEY, LABEL, "split", "old_probability", "new_probability"
    )
    scores = folder.replace_table("scores", comparison_df)
    test_scores = filter_split(scores, TEST).unpivot(
        LABEL, ["old_probability", "new_probability"], "model", "score"
    )
    auc_by_model = dict(roc_auc(test_scores).select("model", "roc_auc").collect())
    decision = {
        "old_roc_auc": auc_by_model["old_probability"],
        "new_roc_auc": auc_by_model["new_probability"],
    }
    decision["promoted"] = decision["new_roc_auc"] > decision["old_roc_auc"]

    if decision["promoted"]:
        challenger.save(spark, model_path)
    schema = "old_roc_auc double, new_roc_auc double, promoted boolean"
    folder.replace_json("decision", create_small_df(spark, [decision.values()], schema))
    return scores.withColumns({name: lit(value) for name, value in decision.items()})
