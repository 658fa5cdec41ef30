"""Clear a fitted Spark ML model's training summary, which is only possible through its JVM object."""

from pyspark import SparkContext
from pyspark.ml import Transformer
from pyspark.ml.util import HasTrainingSummary


def without_summary(model: Transformer) -> Transformer:
    """Clear the model's training summary in place and return the model.

    The summary references the Spark session, which would be serialized with every scoring task. Spark 4.1 can't
    serialize a session once an `Observation` has been used in it.
    """
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(SparkContext.getOrCreate()._jvm.scala.Option.empty())
    return model
