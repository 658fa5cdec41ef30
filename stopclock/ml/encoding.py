"""Feature vector encoding: imputation, standardisation and one-hot encoding."""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stopclock.errors import ValidationError
from stopclock.functions.numbers import sanitize_measurement
from stopclock.functions.sql import with_columns, literal, named_columns, quoted, record
from stopclock.operators.grouping import bucket_frequent_values, value_counts
from stopclock.operators.joins import attach, require_columns, union_by_name
from stopclock.operators.ranking import exact_medians
from stopclock.session import run_concurrently
from stopclock.sources.scratch import materialize

FEATURES = "features"

# A model stores one weight per category, so features above this cardinality require a `slots` limit.
MAX_CATEGORIES = 50_000


class NumericEncoding(NamedTuple):
    """Encoding for one numeric feature. A constant or all-null feature has deviation 0 and encodes as 0."""

    name: str
    fill: float
    mean: float
    deviation: float


class CategoricalEncoding(NamedTuple):
    """Encoding for one categorical feature: an indicator per value and, if `pooled`, one for known rare values."""

    name: str
    fill: str | None
    values: list[str]
    pooled: bool

    @property
    def width(self) -> int:
        """The number of one-hot indicators."""
        return len(self.values) + self.pooled


class FeatureEncoding(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that adds a `features` vector using fitted medians, means, standard deviations and categories.

    The number of pooled rare values is unbounded, so they are joined from a lookup table (`column_name`, `value`).
    """

    statistics = Param(
        Params._dummy(), "statistics", "the fitted numbers and categories"
    )

    def __init__(
        self,
        numbers: Sequence[NumericEncoding] = (),
        categories: Sequence[CategoricalEncoding] = (),
        pooled_values: DataFrame | None = None,
    ):
        super().__init__()
        self.pooled_values = pooled_values
        self._set(statistics={"numbers": list(numbers), "categories": list(categories)})

    @property
    def numbers(self) -> list[NumericEncoding]:
        """The numeric feature encodings, in vector order."""
        return [
            NumericEncoding(*fields)
            for fields in self.getOrDefault(self.statistics)["numbers"]
        ]

    @property
    def categories(self) -> list[CategoricalEncoding]:
        """The categorical feature encodings. Their indicators follow the numeric features in the vector."""
        return [
            CategoricalEncoding(*fields)
            for fields in self.getOrDefault(self.statistics)["categories"]
        ]

    @property
    def columns(self) -> list[str]:
        """The required input columns."""
        return [feature.name for feature in self.numbers + self.categories]

    @property
    def input_names(self) -> list[str]:
        """The name of each vector element, such as num__speed_mph or cat__occupancy_label_FULL."""
        names = [f"num__{feature.name}" for feature in self.numbers]
        for name, _, values, pooled in self.categories:
            names += [f"cat__{name}_{value}" for value in values] + (
                [f"other__{name}"] if pooled else []
            )
        return names

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add a z-score `z_X` per numeric feature X and an index `X_slot` per categorical feature X.

        Unseen categories get the index after all known ones.
        """
        require_columns(df, self.columns, "The table to encode")
        scaled_df = with_columns(
            df,
            **{f"z_{feature.name}": _standardise(feature) for feature in self.numbers},
        )
        encoded_df = scaled_df.withColumns(
            {
                f"{feature.name}_slot": _category_index(feature)
                for feature in self.categories
            }
        )
        for name, _, values, _ in (
            feature for feature in self.categories if feature.pooled
        ):
            pooled_df = self.pooled_values.filter(F.col("column_name") == name)
            encoded_df = attach(
                encoded_df,
                pooled_df.select(
                    *named_columns(**{name: "value"}, _pooled_slot=str(len(values)))
                ),
                [name],
            )
            encoded_df = encoded_df.withColumn(
                f"{name}_slot", F.coalesce("_pooled_slot", f"{name}_slot")
            ).drop("_pooled_slot")
        return encoded_df

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_df = self.with_parts(dataset)
        widths = {
            f"{feature.name}_slot": feature.width
            for feature in self.categories
            if feature.width
        }
        one_hot_cols = [f"{index_col}_indicators" for index_col in widths]
        if widths:
            # Size metadata lets the encoder fit without a scan. It drops the last index, reserved for unseen values.
            for index_col, width in widths.items():
                encoded_df = encoded_df.withMetadata(
                    index_col, {"ml_attr": {"type": "nominal", "num_vals": width + 1}}
                )
            encoded_df = (
                OneHotEncoder(inputCols=list(widths), outputCols=one_hot_cols)
                .fit(encoded_df)
                .transform(encoded_df)
            )
        input_cols = [f"z_{feature.name}" for feature in self.numbers] + one_hot_cols
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES
        ).transform(encoded_df)
        return assembled_df.selectExpr(*map(quoted, dataset.columns), FEATURES)


def fit_encoding(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    slots: int | None = None,
) -> FeatureEncoding:
    """Fit an encoding to rows, which are read more than once.

    Unknown numbers take the exact median, and numbers are standardised by the filled column's mean and population
    deviation. Unknown categories take the most frequent value. With `slots`, a text feature gets at most that many
    indicators, the last of which stands for all less frequent values. An unseen value never sets an indicator.
    """
    numbers, categories = run_concurrently(
        df.sparkSession,
        [
            lambda: _fit_numeric_encodings(df, numeric_cols),
            lambda: _fit_categorical_encodings(df, categorical_cols, slots),
        ],
    )
    return FeatureEncoding(numbers, categories, _pooled_values(df, categories))


def fit_scaling(df: DataFrame, numeric_cols: Sequence[str]) -> FeatureEncoding:
    """Fit a standardisation-only encoding in a single pass. Missing values are imputed with the mean."""
    moments = _compute_moments(df, numeric_cols)
    return FeatureEncoding(
        [
            _build_numeric_encoding(name, moments[name], moments[name].mean)
            for name in numeric_cols
        ]
    )


def _standardise(encoding: NumericEncoding) -> str:
    if not encoding.deviation:
        return "0D"
    imputed_expr = f"coalesce({sanitize_measurement(quoted(encoding.name))}, {literal(encoding.fill)})"
    return (
        f"({imputed_expr} - {literal(encoding.mean)}) / {literal(encoding.deviation)}"
    )


def _category_index(encoding: CategoricalEncoding) -> Column:
    """Return a value's index among the known categories. Unmatched values get -1, which wraps to the last index."""
    index = (
        F.array_position(
            _category_values(encoding),
            F.coalesce(quoted(encoding.name), F.lit(encoding.fill)),
        )
        - 1
    )
    return F.pmod(F.coalesce(index, F.lit(-1)), encoding.width + 1)


def _category_values(encoding: CategoricalEncoding) -> Column:
    return F.from_json(F.lit(json.dumps(encoding.values)), "array<string>")


def _pooled_values(
    df: DataFrame, categories: Sequence[CategoricalEncoding]
) -> DataFrame | None:
    rare_value_dfs = [
        df.select(
            *named_columns(
                column_name=literal(encoding.name), value=quoted(encoding.name)
            )
        ).filter(~F.array_contains(_category_values(encoding), F.col("value")))
        for encoding in categories
        if encoding.pooled
    ]
    return (
        materialize(union_by_name(rare_value_dfs).distinct())
        if rare_value_dfs
        else None
    )


def _select_measurements(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    return df.select(
        *named_columns(
            **{name: sanitize_measurement(quoted(name)) for name in numeric_cols}
        )
    )


def _compute_moments(df: DataFrame, numeric_cols: Sequence[str]) -> Row:
    variance_template = "if(min({0}) < max({0}), var_pop({0}), 0)"
    agg_template = record(
        {
            "rows": "count(*)",
            "known": "count({0})",
            "mean": "avg({0})",
            "variance": variance_template,
        }
    )
    return (
        _select_measurements(df, numeric_cols)
        .agg(
            *named_columns(
                **{name: agg_template.format(quoted(name)) for name in numeric_cols}
            )
        )
        .first()
    )


def _fit_numeric_encodings(
    df: DataFrame, numeric_cols: Sequence[str]
) -> list[NumericEncoding]:
    if not numeric_cols:
        return []
    moments, medians = run_concurrently(
        df.sparkSession,
        [
            lambda: _compute_moments(df, numeric_cols),
            exact_medians(
                _select_measurements(df, numeric_cols), [], numeric_cols
            ).first,
        ],
    )
    return [
        _build_numeric_encoding(name, moments[name], medians[name])
        for name in numeric_cols
    ]


def _build_numeric_encoding(
    name: str, moments: Row, fill_value: float | None
) -> NumericEncoding:
    """Derive the encoding of a column imputed with `fill_value` from the moments of its non-null values."""
    if not moments.variance:
        return NumericEncoding(name, fill_value or 0.0, fill_value or 0.0, 0.0)
    non_null_ratio = moments.known / moments.rows
    fill_offset = fill_value - moments.mean
    variance = (
        non_null_ratio * moments.variance
        + non_null_ratio * (1 - non_null_ratio) * fill_offset**2
    )
    return NumericEncoding(
        name,
        fill_value,
        moments.mean + (1 - non_null_ratio) * fill_offset,
        math.sqrt(variance),
    )


def _fit_categorical_encodings(
    df: DataFrame, categorical_cols: Sequence[str], slots: int | None
) -> list[CategoricalEncoding]:
    if not categorical_cols:
        return []
    if slots:
        ranked_rows = sorted(
            bucket_frequent_values(df, categorical_cols, slots).collect(),
            key=lambda row: row.slot,
        )
    else:
        counts = (
            value_counts(df, categorical_cols)
            .withColumnRenamed("value", "category")
            .take(MAX_CATEGORIES + 1)
        )
        if len(counts) > MAX_CATEGORIES:
            raise ValidationError(
                f"The text features have over {MAX_CATEGORIES} values; give them a limit of slots."
            )
        ranked_rows = sorted(counts, key=lambda row: (-row.row_count, row.category))
    encodings = []
    for name in categorical_cols:
        values = [row.category for row in ranked_rows if row.column_name == name]
        pooled = None in values
        encodings.append(
            CategoricalEncoding(
                name,
                next(iter(values), None),
                sorted(values[:-1] if pooled else values),
                pooled,
            )
        )
    return encodings
