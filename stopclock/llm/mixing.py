"""Mix data sources according to target weights that change over the course of training.

Each source's documents are arranged in a fixed random order that repeats every epoch, giving each document a token
offset within its source. Inverting the source's cumulative demand gives the time at which that offset is reached, and
the cumulative demand of all sources at that time is the document's position in the training run.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.errors import ValidationError
from stopclock.functions.sql import with_columns, named_columns, quoted
from stopclock.llm.curriculum import Phase, Schedule, compute_demands
from stopclock.llm.frames import unused_column_name
from stopclock.llm.texts import word_count
from stopclock.session import shuffle_partitions
from stopclock.sources.scratch import materialize

Schedules = Mapping[str | None, Schedule]

MAX_EPOCHS = 3
MAX_SOURCES = 100_000

_RESULT_COLUMNS = ("size", "source_size", "target", "taken", "positions")
_PHASES_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: double' for name in Phase._fields)}>>"
)


def with_training_positions(
    docs: DataFrame,
    schedules: Schedules | Callable[[list[str | None]], Schedules],
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, the tokens `taken`, and its `positions`.

    `schedules` maps each `source` to its weights over time, as described in `curriculum`. It may also be a callable
    that takes the list of sources, sorted by code point with null last. Sources without a schedule are not sampled. The
    sources share `budget` tokens (default: the corpus size), and each is capped at `max_epochs` times its own size.
    Sizes are word counts unless overridden by `size`, for example with `token_count`; a null size counts as 0.

    Documents are sampled whole, so a source misses its target by at most half a document. Each occurrence has one
    position: the number of tokens scheduled across all sources before its midpoint. Documents of size 0 are not
    sampled, null is treated as a separate source, and duplicate rows are ordered consecutively within their source.
    The result is deterministic given the rows and `seed`. Schedules are broadcast, so more than MAX_SOURCES sources
    raise a ValidationError.
    """
    # Bucket each source by the leading bits of the random sort key, so no task computes a whole source's running total.
    num_buckets = 4 * shuffle_partitions(docs.sparkSession)
    aliases = {
        name: f"own_{i}"
        for i, name in enumerate(docs.columns)
        if name.lower() not in _RESULT_COLUMNS
    }
    bucketed = docs.select(
        *(F.col(quoted(name)).alias(alias) for name, alias in aliases.items()),
        F.col("source").cast("string").alias("source"),
        F.greatest(
            (word_count() if size is None else size).cast("bigint"), F.lit(0)
        ).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn(
        "lane",
        F.expr(
            f"struct(source, shiftright(shiftright(draw, 32) * {num_buckets}, 32) AS number)"
        ),
    )
    bucket_sizes = materialize(
        bucketed.groupBy("lane").agg(*named_columns(size="sum(size)"))
    )
    bucket_offset_sql = (
        "sum(size) OVER (PARTITION BY lane.source ORDER BY lane.number) - size"
    )
    bucket_offsets = bucket_sizes.select(
        "lane", *named_columns(offset=bucket_offset_sql)
    )
    running_size_sql = "sum(size) OVER (PARTITION BY lane ORDER BY draw, size ROWS UNBOUNDED PRECEDING)"
    with_offsets = with_columns(
        bucketed.join(bucket_offsets, "lane"),
        middle=f"offset + {running_size_sql} - size / 2",
    )

    demands = _build_demand_table(bucket_sizes, schedules, budget, max_epochs)
    num_epochs_sql = "if(size = 0, 0, int(ceil((target - middle) / source_size)))"
    token_offsets = F.expr(
        f"transform(array_repeat(middle, {num_epochs_sql}), (first, epoch) -> first + epoch * source_size)"
    )
    planned = (
        with_offsets.join(F.broadcast(demands), F.expr("source <=> wanted_source"))
        .withColumn("positions", F.transform(token_offsets, _training_position))
        .withColumn("taken", F.expr("size * size(positions)"))
    )
    return planned.select(
        *(F.col(alias).alias(name) for name, alias in aliases.items()), *_RESULT_COLUMNS
    )


def training_order(planned: DataFrame) -> DataFrame:
    """Return one row per document occurrence, with its `epoch` and `position`, globally sorted in training order.

    `planned` is the output of `with_training_positions`. Ties are broken by source and doc_id.
    """
    temp_col = unused_column_name(planned)
    occurrences = F.expr(
        "transform(positions, (position, epoch) -> struct(epoch, position))"
    )
    df = planned.withColumn(temp_col, F.explode(occurrences))
    df = df.withColumns(
        {name: F.col(temp_col)[name] for name in ("epoch", "position")}
    ).drop(temp_col, "positions")
    return df.orderBy("position", "source", "doc_id")


def _build_demand_table(
    bucket_sizes: DataFrame,
    schedules: Schedules | Callable[[list[str | None]], Schedules],
    budget: float | None,
    max_epochs: int,
) -> DataFrame:
    sizes = dict(bucket_sizes.groupBy("lane.source").sum("size").take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValidationError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing."
        )
    sources = sorted(sizes, key=lambda source: (source is None, source))
    schedules = schedules(sources) if callable(schedules) else schedules
    demands = compute_demands(
        [schedules.get(source, [0.0]) for source in sources],
        [max_epochs * sizes[source] for source in sources],
        sum(sizes.values()) if budget is None else budget,
    )
    return bucket_sizes.sparkSession.createDataFrame(
        [(source, sizes[source], *demand) for source, demand in zip(sources, demands)],
        f"wanted_source string, source_size bigint, target double, phases {_PHASES_SCHEMA}",
    )


def _training_position(amount: Column) -> Column:
    """Return the cumulative demand of all sources at the time this row's source reaches `amount` tokens."""
    phase = F.element_at(
        F.filter("phases", lambda candidate: candidate["before"] < amount), -1
    )
    tokens_in_phase = amount - phase["before"]
    current_rate = F.sqrt(
        F.greatest(
            phase["rate"] ** 2 + 2 * phase["slope"] * tokens_in_phase, F.lit(0.0)
        )
    )
    elapsed = 2 * tokens_in_phase / (phase["rate"] + current_rate)
    return phase["all_before"] + elapsed * (
        phase["all_rate"] + phase["all_slope"] * elapsed / 2
    )
