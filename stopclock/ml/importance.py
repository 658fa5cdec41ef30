"""Permutation importance (Breiman, 2001): the drop in classifier performance when a feature is permuted."""

from pyspark.sql import DataFrame

from stopclock.functions.sql import (
    column_list,
    with_columns,
    literal_list,
    named_columns,
)
from stopclock.ml.metrics import CONFUSION, binary_metrics
from stopclock.ml.predictor import Predictor
from stopclock.operators.sampling import SEED, with_random_positions
from stopclock.sources.scratch import materialize


def compute_permutation_auc(
    predictor: Predictor, keyed_df: DataFrame, label_col: str, seed: int = SEED
) -> DataFrame:
    """Return the ROC-AUC before and after permuting each feature across all rows.

    The permutation joins two independent random orderings on position, so each row takes its permuted value from the
    matching row in the second ordering. All variants are then scored and evaluated in one pass.
    """
    feature_cols = predictor.encoding.columns
    base_df = with_random_positions(keyed_df, seed, position=None)
    replacements_df = with_random_positions(keyed_df, seed, lent_to=None)
    replacements_df = replacements_df.select(
        *named_columns(position="lent_to", lent=f"struct({column_list(feature_cols)})")
    )
    variants_df = with_columns(
        base_df.join(replacements_df, "position"),
        feature=f"explode(array(NULL, {literal_list(feature_cols)}))",
    )
    permuted_df = with_columns(
        variants_df,
        **{
            name: f"if(feature = '{name}', lent.{name}, {name})"
            for name in feature_cols
        },
    )
    scored_df = materialize(
        predictor.predict(permuted_df).select(
            "feature", label_col, "score", "predicted"
        )
    )
    metrics_df = binary_metrics(scored_df, label_col, ["feature"]).select(
        "feature",
        *named_columns(
            test_rows=" + ".join(CONFUSION),
            baseline_auc="max(if(feature IS NULL, roc_auc, NULL)) OVER ()",
        ),
        *named_columns(shuffled_auc="roc_auc"),
    )
    return with_columns(
        metrics_df.filter("feature IS NOT NULL"),
        importance="baseline_auc - shuffled_auc",
    )
