"""A fitted model bundled with its feature encoding, for persistence and for batch or streaming scoring."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.errors import MissingInputError, ValidationError
from stopclock.functions.sql import with_columns, quoted
from stopclock.ml.encoding import FEATURES, FeatureEncoding
from stopclock.ml.kernel import KernelMachine
from stopclock.sources import files
from stopclock.sources.scratch import materialize


@dataclass(frozen=True)
class Predictor:
    """A Spark ML pipeline whose first stage is a `FeatureEncoding` and whose last stage is the model."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor":
        """Load the model, its encoding and its feature list from a directory."""
        if not files.exists(spark, f"{path}/metadata"):
            raise MissingInputError(f"There is no saved model in {path}.")
        predictor = cls(PipelineModel.load(path))
        if any(category.pooled for category in predictor.encoding.categories):
            predictor.encoding.pooled_values = materialize(
                spark.read.parquet(f"{path}/pooled_values")
            )
        return predictor

    def save(self, path: str) -> None:
        """Save all artifacts needed for scoring. An existing path is overwritten only if it holds a saved model."""
        spark = SparkSession.active()
        if files.exists(spark, path) and not files.exists(spark, f"{path}/metadata"):
            raise ValidationError(
                f"{path} exists and is no saved model; choose another folder."
            )
        self.pipeline.write().overwrite().save(path)
        if self.encoding.pooled_values is not None:
            self.encoding.pooled_values.write.parquet(f"{path}/pooled_values")

    @property
    def encoding(self) -> FeatureEncoding:
        """The pipeline stage that encodes rows as feature vectors."""
        return self.pipeline.stages[0]

    @property
    def model(self) -> Transformer:
        """The underlying Spark ML model."""
        return self.pipeline.stages[-1]

    @property
    def gives_probability(self) -> bool:
        """Whether `score` is a probability."""
        return self.model.hasParam("probabilityCol")

    @property
    def has_trees(self) -> bool:
        """Whether the model is a tree ensemble."""
        return self.model.hasParam("maxDepth")

    def require_probability(self) -> "Predictor":
        """Return this predictor, or raise `ValidationError` if its scores are not probabilities."""
        if not self.gives_probability:
            raise ValidationError(
                f"A {type(self.model).__name__} gives no probabilities; fit another kind of model."
            )
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `score` and `predicted` columns, selecting the features by their saved names.

        For a classifier, `score` is the probability of class 1, or the signed margin if it has no probabilities, and
        `predicted` is the class. For a regressor, `score` is the prediction.
        """
        return self.predict_encoded(self.encoding.transform(df)).drop(FEATURES)

    def predict_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Like `predict`, but for rows that are already encoded."""
        if self.gives_probability:
            score = vector_to_array(F.col("probability"))[1]
            threshold = 0.5
        elif isinstance(self.model, KernelMachine):
            score, threshold = F.col("margin"), 0
        else:
            score, threshold = F.col("prediction"), 0.5
        scored_df = (
            PipelineModel(self.pipeline.stages[1:])
            .transform(encoded_df)
            .withColumn("score", score)
        )
        return with_columns(
            scored_df.selectExpr(*map(quoted, encoded_df.columns), "score"),
            predicted=f"int(score > {threshold})",
        )

    def input_weights(self, spark: SparkSession) -> DataFrame:
        """Return each encoded feature's `weight` and its rank (`place`) by descending absolute weight.

        The weight is the impurity-based feature importance for tree models, the signed coefficient for linear models,
        and null for kernel models.
        """
        feature_names = self.encoding.input_names
        if self.has_trees:
            weights = self.model.featureImportances.toArray().tolist()
        elif isinstance(self.model, KernelMachine):
            weights = [None] * len(feature_names)
        else:
            weights = self.model.coefficients.toArray().tolist()
        ranked = sorted(
            zip(feature_names, weights), key=lambda pair: (-abs(pair[1] or 0), pair[0])
        )
        rows = [
            {"feature": name, "weight": weight, "place": rank}
            for rank, (name, weight) in enumerate(ranked, 1)
        ]
        schema = pa.schema(
            {"feature": pa.string(), "weight": pa.float64(), "place": pa.int32()}
        )
        return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
