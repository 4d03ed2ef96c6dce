"""A fitted encoder and classifier as one model: scoring, feature importance, saving and loading."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.models.encoding import Encoding
from holdfast.models.stages import FEATURES_COLUMN, ColumnClassifier, FeatureEncoder
from holdfast.models.terms import TOP_FEATURES, TermModel
from holdfast.runtime import create_small_df
from holdfast.sources import files
from holdfast.sources.sinks import OutputFolder
from holdfast.sources.tables import Source, is_table, read_table
from holdfast.sources.versioned import VersionStore
from holdfast.spec import FeatureSpec

_PIPELINE, _METADATA = "pipeline", "metadata"


@dataclass(frozen=True)
class TrainedModel:
    """A classifier and the feature encoder it was trained with. Requires no labels or training data."""

    name: str
    encoder: FeatureEncoder
    classifier: Transformer

    @property
    def spec(self) -> FeatureSpec:
        return self.encoder.spec

    def score(self, df: DataFrame) -> DataFrame:
        """Preprocess the model fields and add the churn ``probability``. Supports streaming DataFrames."""
        return classify(
            self.classifier, self.encoder.transform(df), self.encoder.encoding
        ).drop(FEATURES_COLUMN)

    def feature_importance(
        self, spark: SparkSession, top_n: int = TOP_FEATURES
    ) -> DataFrame:
        """Return every feature with its importance and rank, breaking ties by lowest feature index.

        Importance is the share of split gain for trees and the absolute coefficient for linear models. Other
        classifiers have no importances and produce an empty DataFrame.
        """
        names = self.encoder.encoding.names
        importances = _get_feature_importances(self.classifier)
        ranking = rank_features_by_importance(importances)
        return create_small_df(
            spark,
            [
                (self.name, i, names[i], importances[i], rank, rank <= top_n)
                for rank, i in enumerate(ranking, 1)
            ],
            "model string, slot int, feature string, importance double, importance_rank int, is_top boolean",
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version in ``model_dir``: a Spark ML ``pipeline`` and JSON ``metadata``.

        The metadata is written last and acts as the commit marker. Until then the previous version stays active.
        """
        versions = VersionStore(spark, model_dir)
        output = OutputFolder(
            spark, versions.path(max(versions.started(), default=-1) + 1)
        )
        PipelineModel([self.encoder, self.classifier]).save(output.path(_PIPELINE))
        metadata = create_small_df(
            spark,
            [(self.name, self.spec.numeric, self.spec.categorical)],
            "best_model string, numeric_features array<string>, categorical_features array<string>",
        )
        output.replace_json(_METADATA, metadata)

    @staticmethod
    def published(spark: SparkSession, model_dir: str) -> str | None:
        """Return the path of the latest committed version in ``model_dir``, or None if there is none."""
        versions = VersionStore(spark, model_dir)
        paths = map(versions.path, reversed(versions.started()))
        return next(
            (path for path in paths if files.is_complete(spark, f"{path}/{_METADATA}")),
            None,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrainedModel:
        path = cls.published(spark, folder)
        if path is None:
            raise FileNotFoundError(
                f"There is no saved model in {folder}. Run the training job first."
            )
        metadata = spark.read.json(f"{path}/{_METADATA}", "best_model string").first()
        return cls(
            metadata.best_model, *PipelineModel.load(f"{path}/{_PIPELINE}").stages
        )


def load_model(spark: SparkSession, source: Source) -> TrainedModel | TermModel:
    """Load the active model from a directory written by the training job or from a terms table."""
    has_versions = isinstance(source, str) and VersionStore(spark, source).started()
    if has_versions or not is_table(spark, source):
        return TrainedModel.load(spark, source)
    return TermModel.current(read_table(spark, source))


def classify(
    classifier: Transformer, encoded: DataFrame, encoding: Encoding
) -> DataFrame:
    """Add the ``probability`` of label 1 as a double, omitting MLlib's other output columns."""
    if not isinstance(classifier, ColumnClassifier):
        encoded = encoding.with_vectors(encoded, FEATURES_COLUMN)
    return add_probability(classifier, encoded)


def add_probability(classifier: Transformer, df: DataFrame) -> DataFrame:
    """Add ``probability`` as in :func:`classify`, for features already in the classifier's input format."""
    scored = classifier.transform(df)
    probability = col("probability")
    if isinstance(scored.schema["probability"].dataType, VectorUDT):
        probability = vector_to_array(probability)[1]
    return scored.select(
        *(name for name in df.columns if name != "probability"),
        probability.alias("probability"),
    )


def rank_features_by_importance(importances: list[float]) -> list[int]:
    """Return feature indices in descending order of importance, breaking ties by lowest index."""
    return sorted(range(len(importances)), key=lambda index: -importances[index])


def _get_feature_importances(classifier: Transformer) -> list[float]:
    if isinstance(classifier, ColumnClassifier):
        return classifier.importances
    if hasattr(type(classifier), "featureImportances"):
        return classifier.featureImportances.toArray().tolist()
    if hasattr(type(classifier), "coefficients"):
        return abs(classifier.coefficients.toArray()).tolist()
    return []
