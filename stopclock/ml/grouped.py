"""Fit one class-weighted logistic regression per group (e.g. per route), training all groups together.

Groups can be arbitrarily skewed, so no group is collected into a single task. Encodings are computed from aggregates,
and each Newton iteration sums one small matrix per group. The models are stored as a DataFrame with one row per group.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.errors import ValidationError
from stopclock.functions.numbers import sanitize_measurement
from stopclock.functions.sql import (
    with_columns,
    literal,
    named_columns,
    explode_rows,
    record,
)
from stopclock.ml.training import TrainingConfig
from stopclock.operators.cells import as_matrix
from stopclock.operators.joins import attach
from stopclock.operators.ranking import exact_medians
from stopclock.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_PASSES = 50

# Limit on total matrix elements across all groups, since every pass collects them to the driver.
MAX_CELLS = 20_000_000

# A group has converged once the next step's expected improvement is below this fraction of its objective.
TOLERANCE = 1e-7


@dataclass(frozen=True)
class GroupedModels:
    """Fitted per-group models. `table` holds the `key`, an `encoding` with one field per feature, and `coefficients`.

    Coefficient order is the intercept, the numeric features, then each categorical feature starting at its `offset`.
    """

    table: DataFrame
    key: str
    recipe: TrainingConfig

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the probability `score` and the `predicted` class, dropping rows whose group has no model."""
        margin_expr = "aggregate(zip_with(_places, _values, (at, value) -> coefficients[at] * value), 0D, (a, b) -> a + b)"
        scored_df = with_columns(
            _encode_rows(df, self.table, self.key, self.recipe),
            score=f"1 / (1 + exp(-{margin_expr}))",
        )
        return with_columns(
            scored_df.select(*df.columns, "score"), predicted="int(score > 0.5)"
        )


def fit_per_group(
    df: DataFrame, key: str, config: TrainingConfig, max_passes: int = MAX_PASSES
) -> GroupedModels:
    """Fit a model for each group that contains both classes.

    Equivalent to running `training.fit` with `logistic_regression` on each group separately.
    """
    columns = named_columns(
        label=config.target,
        **{name: sanitize_measurement(name) for name in config.numeric},
    )
    df = materialize(df.select(key, *columns, *config.categorical).dropna(subset=[key]))
    encodings_df = _fit_encodings(df, key, config)
    if (encodings_df.agg(F.expr("sum(pow(width + 1, 2))")).first()[0] or 0) > MAX_CELLS:
        raise ValidationError(
            f"There are too many groups or categories to fit one model per {key}; fit fewer at once."
        )

    train_df = _encode_rows(df, encodings_df, key, config)
    train_df = materialize(
        train_df.select(
            "group_id",
            "label",
            "_places",
            "_values",
            *named_columns(weight="weights[label]"),
        )
    )
    coefficients = _minimise_loss(
        train_df, dict(encodings_df.select("group_id", "width").collect()), max_passes
    )
    schema = pa.schema({"group_id": pa.int64(), "coefficients": pa.list_(pa.float64())})
    coefficients_df = df.sparkSession.createDataFrame(
        pa.table([list(coefficients), list(coefficients.values())], schema)
    )
    return GroupedModels(
        encodings_df.join(coefficients_df, "group_id").select(
            key, "encoding", "coefficients"
        ),
        key,
        config,
    )


def _fit_encodings(df: DataFrame, key: str, config: TrainingConfig) -> DataFrame:
    """Return the `group_id`, `encoding`, coefficient count and class weights of each group with both classes."""
    medians_df = exact_medians(df, [key], config.numeric).select(
        key, F.struct(*config.numeric).alias("fills")
    )
    numeric_aggs = {}
    for name in config.numeric:
        imputed_expr = f"coalesce({name}, fills.{name}, 0D)"
        stddev_expr = f"if(min({imputed_expr}) < max({imputed_expr}), stddev_pop({imputed_expr}), 0D)"
        numeric_aggs[name] = record(
            {
                "fill": f"max(fills.{name})",
                "mean": f"avg({imputed_expr})",
                "deviation": stddev_expr,
            }
        )
    weights_expr = "array(try_divide(count(*), 2 * count_if(label = 0)), try_divide(count(*), 2 * count_if(label = 1)))"
    groups_df = (
        attach(df, medians_df, [key])
        .groupBy(key)
        .agg(*named_columns(weights=weights_expr, **numeric_aggs))
    )
    groups_df = groups_df.filter("forall(weights, weight -> weight IS NOT NULL)")
    width_expr = str(1 + len(config.numeric))
    if config.categorical:
        groups_df = groups_df.join(_fit_categories(df, key, config), key)
    for name in config.categorical:
        groups_df = groups_df.withColumn(
            name, F.col(name).withField("offset", F.expr(width_expr))
        )
        width_expr += f" + size({name}.values)"
    encoding_col = F.struct(*config.numeric, *config.categorical).alias("encoding")
    metadata_cols = named_columns(group_id=f"xxhash64({key})", width=width_expr)
    return materialize(groups_df.select(key, "weights", encoding_col, *metadata_cols))


def _fit_categories(df: DataFrame, key: str, config: TrainingConfig) -> DataFrame:
    """Return the distinct `values` and the mode (`fill`) for each group and categorical feature."""
    unpivot_expr = explode_rows(
        {"feature": literal(name), "value": name} for name in config.categorical
    )
    filters = {
        name: f"FILTER (WHERE feature = {literal(name)} AND value IS NOT NULL)"
        for name in config.categorical
    }
    agg_template = "struct((min(struct(-count, value)) {0}).value AS fill, sort_array(collect_list(value) {0}) AS values)"
    counts_df = (
        df.selectExpr(key, unpivot_expr).groupBy(key, "feature", "value").count()
    )
    return counts_df.groupBy(key).agg(
        *named_columns(
            **{name: agg_template.format(clause) for name, clause in filters.items()}
        )
    )


def _encode_rows(
    df: DataFrame, encodings_df: DataFrame, key: str, config: TrainingConfig
) -> DataFrame:
    """Add sparse features: `_values` and their coefficient indices, `_places`. Unseen categories have value 0."""
    entries = [("0", "1D")]
    for index, name in enumerate(config.numeric, 1):
        centred = f"coalesce({sanitize_measurement(name)}, encoding.{name}.fill) - encoding.{name}.mean"
        entries.append(
            (
                str(index),
                f"coalesce(try_divide({centred}, encoding.{name}.deviation), 0D)",
            )
        )
    for name in config.categorical:
        position = f"int(array_position(encoding.{name}.values, coalesce({name}, encoding.{name}.fill)))"
        entries.append(
            (
                f"if({position} > 0, encoding.{name}.offset + {position} - 1, 0)",
                f"if({position} > 0, 1D, 0D)",
            )
        )
    indices, values = (f"array({', '.join(exprs)})" for exprs in zip(*entries))
    return with_columns(
        attach(df, encodings_df, [key], "inner"), _places=indices, _values=values
    )


def _minimise_loss(
    train_df: DataFrame, widths: dict[int, int], max_passes: int
) -> dict[int, np.ndarray]:
    """Return the coefficients that minimise each group's weighted logistic loss with an L2 penalty (C = 1)."""
    candidates = {group_id: np.zeros(width) for group_id, width in widths.items()}
    best_coefficients = dict(candidates)
    best_objectives = dict.fromkeys(candidates, np.inf)
    for _ in range(max_passes):
        if not candidates:
            break
        for group_id, derivatives in _loss_derivatives_by_group(
            train_df, candidates
        ).items():
            candidate = candidates.pop(group_id)
            is_penalised = np.arange(len(candidate)) > 0
            objective = derivatives[-1, -1] + candidate[1:] @ candidate[1:] / 2
            gradient = derivatives[-1, :-1] + is_penalised * candidate
            if objective > best_objectives[group_id]:
                candidates[group_id] = (best_coefficients[group_id] + candidate) / 2
                continue
            step = np.linalg.lstsq(
                derivatives[:-1, :-1] + np.diag(is_penalised), gradient
            )[0]
            best_coefficients[group_id], best_objectives[group_id] = (
                candidate,
                objective,
            )
            if gradient @ step / 2 > TOLERANCE * objective:
                candidates[group_id] = candidate - step
    if candidates:
        log.warning(
            "%d group(s) haven't converged after %d passes; raise max_passes.",
            len(candidates),
            max_passes,
        )
    return best_coefficients


def _loss_derivatives_by_group(
    train_df: DataFrame, candidates: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Return one matrix per group: the Hessian of the loss, with the gradient and loss value in an extra last row."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            batch = batch.sort_by("group_id")
            group_ids, offsets, counts = np.unique(
                batch["group_id"], return_index=True, return_counts=True
            )
            for group_id, offset, count in zip(group_ids.tolist(), offsets, counts):
                if group_id in candidates:
                    totals[group_id] += _loss_derivatives(
                        batch.slice(offset, count), candidates[group_id]
                    )
        if totals:
            yield pa.record_batch(
                {
                    "group_id": list(totals),
                    "sums": [sums.ravel() for sums in totals.values()],
                }
            )

    partial_sums_df = train_df.mapInArrow(
        aggregate_partition, "group_id bigint, sums array<double>"
    )
    sums_df = (
        partial_sums_df.selectExpr("group_id", "posexplode(sums) AS (cell, part)")
        .groupBy("group_id", "cell")
        .sum("part")
    )
    sums_table = sums_df.toArrow().sort_by(
        [("group_id", "ascending"), ("cell", "ascending")]
    )
    group_ids, offsets = np.unique(sums_table["group_id"], return_index=True)
    matrices = zip(
        group_ids.tolist(), np.split(sums_table.column(2).to_numpy(), offsets[1:])
    )
    return {
        group_id: sums.reshape(len(candidates[group_id]) + 1, -1)
        for group_id, sums in matrices
    }


def _loss_derivatives(batch: pa.RecordBatch, coefficients: np.ndarray) -> np.ndarray:
    design_matrix = np.zeros((len(batch), len(coefficients)))
    derivatives = np.zeros((len(coefficients) + 1,) * 2)
    indices = as_matrix(batch["_places"]).astype(int)
    np.add.at(
        design_matrix,
        (np.arange(len(batch))[:, None], indices),
        as_matrix(batch["_values"]),
    )
    labels = batch["label"].to_numpy()
    weights = batch["weight"].to_numpy()
    margins = design_matrix @ coefficients
    probabilities = np.exp(-np.logaddexp(0, -margins))
    derivatives[:-1, :-1] = (
        design_matrix.T
        * (weights * probabilities * (1 - probabilities))
        @ design_matrix
    )
    derivatives[-1, :-1] = (weights * (probabilities - labels)) @ design_matrix
    derivatives[-1, -1] = weights @ (np.logaddexp(0, margins) - labels * margins)
    return derivatives
