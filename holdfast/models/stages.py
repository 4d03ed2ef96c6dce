"""Custom Spark ML pipeline stages that support standard MLlib persistence."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import asdict
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from holdfast.frames import evaluate_once
from holdfast.models.encoding import Encoding
from holdfast.operators.cleaning import prepare_model_fields
from holdfast.spec import FeatureSpec

FEATURES_COLUMN = "features"


class FittedStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that stores its fitted state in one JSON-serializable param, so Spark ML can persist it."""

    fitted = Param(Params._dummy(), "fitted", "what the stage has learned")

    @classmethod
    def with_state(cls, **state: object) -> Self:
        stage = cls()
        stage.set(stage.fitted, state)
        return stage

    @property
    def state(self) -> dict:
        return self.getOrDefault(self.fitted)


class FeatureEncoder(FittedStage):
    """A transformer that preprocesses raw fields and adds the encoded ``features`` column."""

    @classmethod
    def of(cls, encoding: Encoding, spec: FeatureSpec) -> FeatureEncoder:
        return cls.with_state(spec=asdict(spec), encoding=asdict(encoding))

    @property
    def spec(self) -> FeatureSpec:
        return FeatureSpec.from_dict(self.state["spec"])

    @property
    def encoding(self) -> Encoding:
        return Encoding(**self.state["encoding"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return prepare_model_fields(dataset, self.spec).withColumn(
            FEATURES_COLUMN, evaluate_once(self.encoding.encoded())
        )


class ColumnClassifier(FittedStage):
    """A fitted classifier that adds the ``probability`` of label 1 as a column expression over encoded rows."""

    @property
    @abstractmethod
    def importances(self) -> list[float]:
        """The model's feature importances."""
