"""A sparse rule ensemble (Friedman and Popescu, 2008): a few weighted if-then rules that Spark evaluates natively.

The path to each node of a shallow random forest is a candidate rule. Lasso logistic regression on the rules' binary
indicators then selects the most predictive ones.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.errors import MissingInputError
from stopclock.functions.sql import literal, quoted
from stopclock.sources import files
from stopclock.sources.scratch import checkpoint, make_scratch_folder


class Condition(NamedTuple):
    """The range predicate `low < feature <= high`."""

    feature: str
    low: float = -math.inf
    high: float = math.inf


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a column expression over a struct of features."""
        terms = [F.lit(self.intercept)]
        for rule, weight in self.weights.items():
            is_match = reduce(
                and_,
                (
                    (features[name] > low) & (features[name] <= high)
                    for name, low, high in rule
                ),
            )
            terms.append(F.when(is_match, weight).otherwise(0.0))
        return 1 / (1 + F.exp(-_balanced_sum(terms)))

    def describe(self) -> list[tuple[str, float]]:
        """Return the rules as (SQL condition, weight) pairs, sorted by descending absolute weight."""
        return sorted(
            ((_rule_to_sql(rule), weight) for rule, weight in self.weights.items()),
            key=lambda row: -abs(row[1]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        files.write_json(
            spark,
            path,
            {"intercept": self.intercept, "rules": list(self.weights.items())},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RuleEnsemble":
        """Load a saved model."""
        saved = files.read_json(spark, path)
        if saved is None:
            raise MissingInputError(f"{path} holds no saved rule ensemble.")
        weights = {
            tuple(Condition(*condition) for condition in rule): weight
            for rule, weight in saved["rules"]
        }
        return cls(saved["intercept"], weights)


def fit_rule_ensemble(
    sample: DataFrame,
    features: Sequence[str],
    num_trees: int = 24,
    max_depth: int = 3,
    reg_param: float = 0.002,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit a rule ensemble on a bounded sample with a `label` of 0 or 1 and non-null numeric features.

    The result is deterministic regardless of input partitioning. If no split is possible, as with a single class or
    empty input, the model predicts the smoothed positive rate for every row.
    """
    sample = checkpoint(
        sample.select("label", *features)
        .repartition(1)
        .sortWithinPartitions("label", *features)
    )
    label_counts = dict(sample.groupBy("label").count().collect())
    rules = (
        _generate_candidate_rules(sample, features, num_trees, max_depth, seed)
        if len(label_counts) == 2
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((label_counts.get(1, 0) + 0.5) / (label_counts.get(0, 0) + 0.5)),
            {},
        )

    # Aggregate rows with the same label and matching rules into one weighted row.
    indicators = F.expr(
        f"array({', '.join(f'double({_rule_to_sql(rule)})' for rule in rules)}) AS truth"
    )
    patterns = (
        sample.groupBy("label", indicators)
        .count()
        .coalesce(1)
        .sortWithinPartitions("label", "truth")
    )
    lasso = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        elasticNetParam=1.0,
        standardization=False,
        tol=1e-4,
    ).fit(checkpoint(patterns.withColumn("features", array_to_vector("truth"))))
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _generate_candidate_rules(
    sample: DataFrame,
    features: Sequence[str],
    num_trees: int,
    max_depth: int,
    seed: int,
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=2,
        seed=seed,
    )
    model = forest.fit(
        sample.select("label", array_to_vector(F.array(*features)).alias("features"))
    )
    # Saving the model is the only way to access its tree nodes through the public API.
    path = f"{make_scratch_folder(sample.sparkSession)}/forest"
    model.save(path)
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in sample.sparkSession.read.parquet(f"{path}/data").collect()
    }

    def extract_rules(
        tree_id: int, node_id: int, conditions: dict[str, Condition]
    ) -> Iterator[Rule]:
        node = nodes[tree_id, node_id]
        if conditions:
            yield tuple(sorted(conditions.values()))
        if node.leftChild >= 0:
            name = features[node.split.featureIndex]
            threshold = node.split.leftCategoriesOrThreshold[0]
            condition = conditions.get(name, Condition(name))
            yield from extract_rules(
                tree_id,
                node.leftChild,
                conditions | {name: condition._replace(high=threshold)},
            )
            yield from extract_rules(
                tree_id,
                node.rightChild,
                conditions | {name: condition._replace(low=threshold)},
            )

    return sorted(
        {rule for tree_id in range(num_trees) for rule in extract_rules(tree_id, 0, {})}
    )


def _rule_to_sql(rule: Rule) -> str:
    bounds = [
        (name, op, bound)
        for name, low, high in rule
        for op, bound in ((">", low), ("<=", high))
    ]
    predicates = [
        f"{quoted(name)} {op} {literal(bound)}"
        for name, op, bound in bounds
        if math.isfinite(bound)
    ]
    return " AND ".join(predicates)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree, since a chain of hundreds of additions overflows the optimizer's stack."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
