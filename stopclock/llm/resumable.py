"""Run pipeline stages over a corpus, checkpointing their results so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stopclock.errors import MissingInputError
from stopclock.llm.frames import freeing_shuffles
from stopclock.sources import files
from stopclock.sources.scratch import short_lived

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's input and output row counts, and the path of its output Parquet `table`."""

    stage: str
    rows_in: int
    rows_out: int
    table: str


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str,
    side_tables: Sequence[str] = (),
) -> list[StageResult]:
    """Run the `documents` table in `input_dir` through the named stages, which may also read `side_tables` there.

    Each stage writes its table to `<output_dir>/<name>/run-<n>`, and only then a manifest, `<output_dir>/<name>.json`,
    that points to it. A stage is skipped if its input, the side tables and its output are unchanged. Code changes are
    not detected, so they require a new output directory. Output from interrupted or stale runs is left in place and
    never read.
    """
    input_path, *side_paths = paths = [
        f"{input_dir}/{name}.parquet" for name in ("documents", *side_tables)
    ]
    if missing := [path for path in paths if not files.exists(spark, path)]:
        raise MissingInputError(
            f"There is no {' and no '.join(missing)}; nothing was written."
        )
    results = []
    for name, stage in stages:
        manifest_path = f"{output_dir}/{name}.json"
        manifest = files.read_json(spark, manifest_path)
        if manifest and manifest["files"] == _file_states(
            spark, input_path, *side_paths, manifest["result"]["table"]
        ):
            log.info("Stage %s is up to date.", name)
            result = StageResult(**manifest["result"])
        else:
            log.info("Running stage %s.", name)
            docs = spark.read.parquet(input_path)
            output_path = _next_run_path(spark, f"{output_dir}/{name}")
            with short_lived(spark):
                output_df = stage(spark, docs, input_dir)
                with freeing_shuffles(spark):
                    output_df.write.parquet(output_path)
            result = StageResult(
                name, docs.count(), spark.read.parquet(output_path).count(), output_path
            )
            file_states = _file_states(spark, input_path, *side_paths, output_path)
            files.write_json(
                spark, manifest_path, {"result": result._asdict(), "files": file_states}
            )
        results.append(result)
        input_path = result.table
    return results


def _next_run_path(spark: SparkSession, stage_dir: str) -> str:
    return next(
        path
        for run_number in count(1)
        if not files.exists(spark, path := f"{stage_dir}/run-{run_number}")
    )


def _file_states(spark: SparkSession, *paths: str) -> dict[str, list[int]]:
    return {
        path: files.fingerprint(spark, path)
        for path in paths
        if files.exists(spark, path)
    }
