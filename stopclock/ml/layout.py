"""Deterministic partitioning of training data for iterative learners."""

import math

from pyspark.sql import DataFrame

# Partitions should be large enough to justify task overhead and small enough to fit in memory.
# They grow beyond the minimum size only once there are TARGET_TASKS of them.
MIN_ROWS_PER_TASK = 6_000
MAX_ROWS_PER_TASK = 250_000
TARGET_TASKS = 32


def task_count(size: int) -> int:
    """Return the number of partitions for `size` rows.

    Spark ML samples per partition, so the count must not depend on the cluster.
    """
    return max(
        2,
        min(TARGET_TASKS, math.ceil(size / MIN_ROWS_PER_TASK)),
        math.ceil(size / MAX_ROWS_PER_TASK),
    )


def repartition_by_key(rows: DataFrame, size: int, key: str) -> DataFrame:
    """Repartition `size` rows by a unique key and sort within partitions.

    This keeps seeded results reproducible across clusters and after executor loss.
    """
    return rows.repartition(task_count(size), key).sortWithinPartitions(key)
