"""Logistic regression models stored as a table of terms and scored with native column expressions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number

from holdfast.frames import evaluate_once, require_columns
from holdfast.functions.constants import lookup
from holdfast.functions.numbers import sigmoid
from holdfast.models.encoding import Encoding, feature_name_column
from holdfast.operators.cleaning import prepare_model_fields
from holdfast.runtime import create_small_df
from holdfast.sources.schemas import TERM_SCHEMA
from holdfast.spec import SUBSCRIBERS, FeatureSpec

INTERCEPT = "intercept"
TOP_FEATURES = 15


class Term(NamedTuple):
    """An additive term of the log-odds: the intercept, a scaled numeric field or a category indicator."""

    field: str
    category: str | None
    center: float
    spread: float
    weight: float


@dataclass(frozen=True)
class TermModel:
    """One version of a logistic regression model, including its feature encoding."""

    version: int
    terms: tuple[Term, ...]
    spec: FeatureSpec = SUBSCRIBERS

    @classmethod
    def current(cls, terms_df: DataFrame, spec: FeatureSpec = SUBSCRIBERS) -> TermModel:
        """Load the active model, which is the one with the highest version."""
        model = next(cls.newest_first(terms_df, spec), None)
        if model is None:
            raise ValueError(
                "There is no saved model: the table of model terms is empty."
            )
        return model

    @classmethod
    def newest_first(
        cls, terms_df: DataFrame, spec: FeatureSpec = SUBSCRIBERS
    ) -> Iterator[TermModel]:
        """Yield every model version in a terms table, newest first, collecting one version at a time."""
        version = require_columns(terms_df, TERM_SCHEMA.names)["model_version"]
        while (latest_version := terms_df.agg(F.max(version)).first()[0]) is not None:
            rows = sorted(
                terms_df.where(version == latest_version).collect(),
                key=lambda row: row.term_id,
            )
            yield cls(
                latest_version,
                tuple(Term(*(row[name] for name in Term._fields)) for row in rows),
                spec,
            )
            terms_df = terms_df.where(version < latest_version)

    @classmethod
    def of(
        cls,
        version: int,
        encoding: Encoding,
        coefficients: Sequence[float],
        intercept: float,
        spec: FeatureSpec,
    ) -> TermModel:
        """Build a model from fitted logistic regression coefficients, storing the encoding in the terms."""
        feature_terms = (
            Term(
                feature.field,
                feature.category,
                feature.center or 0.0,
                feature.spread or 1.0,
                weight,
            )
            for feature, weight in zip(encoding.features, coefficients, strict=True)
        )
        return cls(
            version, (Term(INTERCEPT, None, 0.0, 1.0, intercept), *feature_terms), spec
        )

    def table(self, spark: SparkSession, first_id: int) -> DataFrame:
        """Return this version as rows of a terms table, with term IDs starting at ``first_id``."""
        rows = [
            (term_id, self.version, *term)
            for term_id, term in enumerate(self.terms, first_id)
        ]
        return create_small_df(spark, rows, TERM_SCHEMA)

    def score(self, df: DataFrame) -> DataFrame:
        """Preprocess the model fields and add the churn ``probability``. Supports streaming DataFrames."""
        return prepare_model_fields(df, self.spec).withColumn(
            "probability", evaluate_once(self.probability())
        )

    def probability(self) -> Column:
        """Return the churn probability expression. The model fields must already be preprocessed."""
        intercept = sum(term.weight for term in self.terms if term.field == INTERCEPT)
        return sigmoid(sum(self.contributions().values(), lit(float(intercept))))

    def contributions(self) -> dict[str, Column]:
        """Return each field's contribution to the log-odds. Null numbers and unknown categories contribute 0."""
        by_field = defaultdict(list)
        for term in self.terms:
            by_field[term.field].append(term)
        numeric = {
            name: _numeric_contribution(col(name), by_field[name])
            for name in self.spec.numeric
        }
        return numeric | {
            name: _category_contribution(col(name), by_field[name])
            for name in self.spec.categorical
        }


def top_terms(
    terms_df: DataFrame, spec: FeatureSpec = SUBSCRIBERS, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return each version's ``top_n`` feature terms by absolute weight, breaking ties by lowest ``term_id``."""
    importance = F.abs("weight")
    importance_window = Window.partitionBy("model_version").orderBy(
        importance.desc(), "term_id"
    )
    ranked = terms_df.where(col("field") != INTERCEPT).select(
        "model_version",
        row_number().over(importance_window).alias("importance_rank"),
        feature_name_column(col("field"), col("category"), spec).alias("feature"),
        "weight",
        importance.alias("importance"),
    )
    return ranked.where(col("importance_rank") <= top_n)


def _numeric_contribution(value: Column, terms: list[Term]) -> Column:
    contributions = (
        term.weight * ((value - term.center) / (term.spread or 1.0)) for term in terms
    )
    return coalesce(sum(contributions, lit(0.0)), lit(0.0))


def _category_contribution(value: Column, terms: list[Term]) -> Column:
    weights = defaultdict(float)
    for term in terms:
        weights[term.category] += term.weight
    return lookup(value, weights, default=0.0)
