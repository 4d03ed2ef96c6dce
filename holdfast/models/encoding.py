"""Feature vector encoding: standardised numeric fields first, then one-hot encoded categorical fields.

MLlib's built-in stages encode differently: its scaler uses the sample standard deviation, and its one-hot encoder
cannot drop a level for binary fields only. Either difference changes the optimum of a regularised model.

An encoded row is sparse, with one entry per field: a standardised value, or the index of the active indicator
within the field's slots. Row size and encoding time are therefore independent of category cardinality.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, compress
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    size,
    stddev_pop,
    struct,
    when,
)

from holdfast.frames import unpivot_categories
from holdfast.functions.constants import constant_array, lookup
from holdfast.functions.numbers import overflow_safe_agg
from holdfast.runtime import run_concurrently, create_small_df
from holdfast.spec import SUBSCRIBERS, FeatureSpec

_NUMERIC_PREFIX = "num__"
_CATEGORY_PREFIX = "cat__"
_NULL_NAME = "nan"
_NO_SLOT, _UNSEEN = -1, -2

Scales = dict[str, tuple[float, float]]
Levels = dict[str, list[str | None]]


class Feature(NamedTuple):
    """One slot of the feature vector. ``center`` and ``spread`` are set only for numeric features."""

    slot: int
    name: str
    field: str
    category: str | None = None
    center: float | None = None
    spread: float | None = None


@dataclass(frozen=True)
class Encoding:
    """A feature encoding fitted on training data. Its expressions expect fields from ``prepare_model_fields``.

    Attributes:
        scales: Mean and population standard deviation of each numeric field.
        levels: Distinct values of each categorical field, sorted by code point, with ``None`` last if present.
    """

    scales: Scales
    levels: Levels

    @classmethod
    def learn(cls, df: DataFrame, spec: FeatureSpec = SUBSCRIBERS) -> Encoding:
        """Fit an encoding on cleaned rows. The input is scanned twice, so checkpoint it if expensive to compute."""
        return cls.learn_each(df, [lit(True)], spec)[0]

    @classmethod
    def learn_each(
        cls, df: DataFrame, conditions: Sequence[Column], spec: FeatureSpec
    ) -> list[Encoding]:
        """Fit one encoding per filter condition, sharing the same two scans."""
        scales, levels = run_concurrently(
            df.sparkSession,
            lambda: _scales(df, conditions, spec),
            lambda: _collect_levels(df, conditions, spec),
        )
        return list(map(cls, scales, levels))

    @cached_property
    def indicated(self) -> Levels:
        """The levels that have an indicator slot. Binary fields drop their first level, which is redundant."""
        return {
            field: levels[1:] if len(levels) == 2 else levels
            for field, levels in self.levels.items()
        }

    @property
    def widths(self) -> list[int]:
        """The number of slots for each categorical field."""
        return list(map(len, self.indicated.values()))

    @cached_property
    def features(self) -> list[Feature]:
        """The features in slot order."""
        definitions = [
            (_NUMERIC_PREFIX + field, field, None, *scale)
            for field, scale in self.scales.items()
        ]
        for field, levels in self.indicated.items():
            for level in levels:
                name = f"{_CATEGORY_PREFIX}{field}_{_NULL_NAME if level is None else level}"
                definitions.append((name, field, level))
        return [
            Feature(slot, *definition) for slot, definition in enumerate(definitions)
        ]

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot, with its feature name and statistics."""
        schema = "slot int, feature string, field string, category string, center double, spread double"
        return create_small_df(spark, self.features, schema)

    def encoded(self) -> Column:
        """Encode a row as an array with one double per field. Categories without a slot map to the field's width."""
        category_indices = (
            lookup(
                col(field),
                {level: index for index, level in enumerate(levels)},
                default=len(levels),
            )
            for field, levels in self.indicated.items()
        )
        return array(
            *standardise_numeric_fields(self.scales).values(),
            *(index.cast("double") for index in category_indices),
        )

    def level_numbers(self) -> dict[str, Column]:
        """Return the ordinal code of each categorical field, for the rows this encoding was fitted on."""
        codes_by_field = {
            field: {level: n for n, level in enumerate(levels)}
            for field, levels in self.levels.items()
        }
        return {
            field: lookup(col(field), codes, default=_UNSEEN)
            for field, codes in codes_by_field.items()
        }

    def encoded_from_numbers(self, source: Encoding) -> Column:
        """Like :meth:`encoded`, for rows whose categories hold the :meth:`level_numbers` of ``source``."""
        category_indices = []
        for field, levels in self.indicated.items():
            indices = {level: index for index, level in enumerate(levels)}
            category_indices.append(
                get(
                    constant_array(
                        indices.get(level, len(indices))
                        for level in source.levels[field]
                    ),
                    field,
                )
            )
        return array(
            *standardise_numeric_fields(self.scales).values(), *category_indices
        )

    def dense(self, encoded: Column) -> Column:
        """Expand an encoded row into a dense array with one double per slot."""
        blocks = [F.slice(encoded, 1, len(self.scales))]
        for index, width in enumerate(self.widths, len(self.scales)):
            one_hot_template = constant_array([0] * width + [1] + [0] * width)
            blocks.append(
                F.slice(one_hot_template, width + 1 - encoded[index].cast("int"), width)
            )
        return concat(*blocks)

    def entries(self, encoded: Column) -> Column:
        """Convert an encoded row to ``(slot, value)`` structs for its numeric features and active indicators."""
        n_numeric = len(self.scales)
        structs = [
            struct(lit(slot).alias("slot"), encoded[slot].alias("value"))
            for slot in range(n_numeric)
        ]
        for index, (width, start) in enumerate(
            zip(self.widths, accumulate(self.widths, initial=n_numeric)), n_numeric
        ):
            offset = encoded[index].cast("int")
            structs.append(
                when(
                    offset < width,
                    struct((start + offset).alias("slot"), lit(1.0).alias("value")),
                )
            )
        return array_compact(array(*structs))

    def with_vectors(self, df: DataFrame, col_name: str) -> DataFrame:
        """Convert the encoded rows in ``col_name`` to MLlib sparse vectors. Supports streaming DataFrames."""
        numeric_cols = {
            f"_number_{index}": col(col_name)[index]
            for index in range(len(self.scales))
        }
        # Declaring the cardinality saves OneHotEncoder a scan. It drops the last index, which means "no slot".
        category_cols = [
            col(col_name)[index].alias(f"_place_{index}", metadata=nominal(width + 1))
            for index, width in enumerate(self.widths, len(numeric_cols))
        ]
        expanded_df = df.select("*", *category_cols)
        input_cols = expanded_df.columns[len(df.columns) :]
        encoder = OneHotEncoder(
            inputCols=input_cols,
            outputCols=[f"{input_col}_on" for input_col in input_cols],
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *encoder.getOutputCols()], outputCol="_vector"
        )
        expanded_df = expanded_df.withColumns(numeric_cols)
        stages = [encoder, assembler] if input_cols else [assembler]
        assembled_df = Pipeline(stages=stages).fit(expanded_df).transform(expanded_df)
        return assembled_df.withColumn(col_name, col("_vector")).select(*df.columns)

    def active_slots(self, df: DataFrame, key: str) -> DataFrame:
        """Return each row's active indicator slots and its number of fields with an unseen category."""
        slots = {
            field: dict.fromkeys(levels, _NO_SLOT)
            for field, levels in self.levels.items()
        }
        for feature in self.features[len(self.scales) :]:
            slots[feature.field][feature.category] = feature.slot
        row_slots = array(
            *(
                lookup(col(field), mapping, default=_UNSEEN)
                for field, mapping in slots.items()
            )
        )
        seen_df = df.select(key, array_remove(row_slots, _UNSEEN).alias("seen"))
        return seen_df.select(
            key,
            array_remove("seen", _NO_SLOT).alias("active_slots"),
            (len(slots) - size("seen")).alias("n_unseen"),
        )


def fit_scales(df: DataFrame, spec: FeatureSpec = SUBSCRIBERS) -> Scales:
    """Compute each numeric field's center and spread. Constant fields get spread 1, and empty fields center 0."""
    return _scales(df, [lit(True)], spec)[0]


def fit_levels(df: DataFrame, spec: FeatureSpec = SUBSCRIBERS) -> Levels:
    """Collect the distinct values of each categorical field, with no minimum frequency."""
    return _collect_levels(df, [lit(True)], spec)[0]


def standardise_numeric_fields(scales: Scales) -> dict[str, Column]:
    """Return each numeric field's z-score, imputing nulls as 0 (the mean). Operands are halved to avoid overflow."""
    return {
        field: coalesce((col(field) / 2 - center / 2) / spread * 2, lit(0.0))
        for field, (center, spread) in scales.items()
    }


def feature_name_column(
    field: Column, category: Column, spec: FeatureSpec = SUBSCRIBERS
) -> Column:
    """Return the encoded feature name for a field and category."""
    indicator_name = concat(
        lit(_CATEGORY_PREFIX), field, lit("_"), coalesce(category, lit(_NULL_NAME))
    )
    return when(
        field.isin(*spec.numeric), concat(lit(_NUMERIC_PREFIX), field)
    ).otherwise(indicator_name)


def nominal(n_values: int) -> dict:
    """Return MLlib metadata that marks a column as nominal with ``n_values`` zero-based values."""
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


def _scales(
    df: DataFrame, conditions: Sequence[Column], spec: FeatureSpec
) -> list[Scales]:
    exploded_df = df.select(
        posexplode(array(*conditions)).alias("_subset", "_is_member"), *spec.numeric
    )
    statistics = (
        struct(
            F.min(name),
            F.max(name),
            *(
                _overflow_safe_moment(aggregate, name)
                for aggregate in (avg, stddev_pop)
            ),
        )
        for name in spec.numeric
    )
    scales = [dict.fromkeys(spec.numeric, (0.0, 1.0)) for _ in conditions]
    for subset, field_stats in (
        exploded_df.where("_is_member")
        .groupBy("_subset")
        .agg(struct(*statistics))
        .collect()
    ):
        for field, (minimum, maximum, mean, stddev) in zip(spec.numeric, field_stats):
            scales[subset][field] = (
                (float(minimum or 0), 1.0)
                if minimum == maximum
                else (mean, stddev or 1.0)
            )
    return scales


def _overflow_safe_moment(
    aggregate: Callable[[Column], Column], col_name: str
) -> Column:
    return overflow_safe_agg(
        lambda value, factor: aggregate(value) / factor, col(col_name).cast("double")
    )


def _collect_levels(
    df: DataFrame, conditions: Sequence[Column], spec: FeatureSpec
) -> list[Levels]:
    if not spec.categorical:
        return [{} for _ in conditions]
    flags = {
        f"_in_subset_{index}": condition for index, condition in enumerate(conditions)
    }
    categories_df = unpivot_categories(
        df.withColumns(flags), spec.categorical, keep=list(flags)
    )
    distinct_df = categories_df.groupBy("field", "category").agg(*map(bool_or, flags))
    sorted_rows = sorted(
        distinct_df.collect(),
        key=lambda row: (row.category is None, row.category or ""),
    )
    levels = [{field: [] for field in spec.categorical} for _ in conditions]
    for field, category, *in_subset in sorted_rows:
        for subset_levels in compress(levels, in_subset):
            subset_levels[field].append(category)
    return levels
