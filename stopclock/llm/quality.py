"""Score document quality with rules learned from labelled examples. All features are derived from the text alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.llm.frames import extend
from stopclock.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from stopclock.llm.text_statistics import TextStatistics, text_statistics

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit a rule ensemble on `text_statistics` using `labels` (doc_id, quality), where 1 is good and 0 is bad.

    The model is fitted on a random sample of at most `max_training_rows` labelled documents, whose IDs are broadcast.
    Labels other than 0 and 1, null IDs and labels with no matching document are ignored. Rows are deduplicated, and a
    document with both labels counts once per label.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .distinct()
    )
    random_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "label"]
    sampled_labels = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*random_order)
        .limit(max_training_rows)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features = examples.select(
        "doc_id", "label", text_statistics().alias("statistics")
    ).distinct()
    # One ID may have several texts, so apply the row limit again.
    sample = features.orderBy(*random_order, "statistics").limit(max_training_rows)
    return fit_rule_ensemble(
        sample.select("label", "statistics.*"), TextStatistics._fields, seed=seed
    )


def with_quality_scores(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of good quality, and `predicted`: 1 if the score is at least `threshold`, else 0.

    Null and empty texts are scored as texts with zero words. Requires no shuffle.
    """
    scored = extend(
        docs,
        text_statistics(),
        lambda statistics: {"score": model.probability(statistics)},
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least `threshold`, with their columns unchanged."""
    return docs.filter(model.probability(text_statistics()) >= threshold)
