"""Run the pipeline stages in order, resuming after an interruption."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stopclock.functions.sql import literal, named_columns
from stopclock.jobs import stages
from stopclock.operators.joins import union_by_name
from stopclock.sources import files, schemas
from stopclock.sources.folder import DataFolder
from stopclock.sources.schemas import Table
from stopclock.sources.scratch import short_lived

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage with its output table and its raw and upstream input tables."""

    name: str
    build: Callable[..., DataFrame]
    table: Table
    raw_tables: tuple[Table, ...] = ()
    earlier_tables: tuple[Table, ...] = ()
    earlier_figures: tuple[str, ...] = ()
    """Upstream metrics passed to `build` as options to avoid recomputing them, if reported in the same run."""

    def run(self, raw: DataFolder, output: DataFolder, **options) -> DataFrame:
        """Run the stage, recording its input and output file fingerprints only after it succeeds."""
        with short_lived(raw.spark):
            df = self.build(raw, output, **options)
        files.write_json(
            raw.spark, self._record_path(output), self._file_states(raw, output)
        )
        return df

    def is_finished(self, raw: DataFolder, output: DataFolder) -> bool:
        """Check whether the stage completed and its inputs and output have not changed since."""
        saved_fingerprints = files.read_json(raw.spark, self._record_path(output))
        return (
            saved_fingerprints is not None
            and saved_fingerprints == self._file_states(raw, output)
        )

    def _record_path(self, output: DataFolder) -> str:
        return output.path(f"finished_stages/{self.name}.json")

    def _file_states(self, raw: DataFolder, output: DataFolder) -> dict[str, list[int]]:
        source = (
            stages.resolve_positions_folder(raw, output)
            if schemas.VEHICLE_POSITIONS in self.raw_tables
            else raw
        )
        return source.fingerprints(*self.raw_tables) | output.fingerprints(
            *self.earlier_tables, self.table
        )


STAGES = (
    Stage(
        "timetable_load",
        stages.load_timetable,
        schemas.FLAT_TIMETABLE,
        raw_tables=schemas.TIMETABLE_FILES,
    ),
    Stage(
        "timetable_clean",
        stages.clean_timetable,
        schemas.CLEAN_TIMETABLE,
        raw_tables=(schemas.CALENDAR, schemas.CALENDAR_DATES),
        earlier_tables=(schemas.FLAT_TIMETABLE,),
    ),
    Stage(
        "timetable_weather_merge",
        stages.merge_weather,
        schemas.WEATHER_TIMETABLE,
        raw_tables=(schemas.WEATHER_DAILY,),
        earlier_tables=(schemas.CLEAN_TIMETABLE,),
    ),
    Stage(
        "stop_delays",
        stages.measure_delays,
        schemas.STOP_DELAYS,
        raw_tables=(schemas.VEHICLE_POSITIONS,),
        earlier_tables=(schemas.CLEAN_TIMETABLE,),
    ),
    Stage(
        "labelled_timetable",
        stages.label_timetable,
        schemas.LABELLED_TIMETABLE,
        earlier_tables=(schemas.WEATHER_TIMETABLE, schemas.STOP_DELAYS),
    ),
    Stage(
        "modeling_dataset",
        stages.prepare_modeling_dataset,
        schemas.MODELING_DATASET,
        earlier_tables=(schemas.LABELLED_TIMETABLE,),
        earlier_figures=("coverage",),
    ),
)


def rebuild(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Rebuild all six tables, skipping up-to-date stages, and return a summary of each stored table.

    The first header of each raw table is validated before anything is written. A stage failure aborts the run.
    """
    raw.read_all([*schemas.TIMETABLE_FILES, schemas.WEATHER_DAILY])
    stages.resolve_positions_folder(raw, output).read(schemas.VEHICLE_POSITIONS)
    metrics = {}
    for stage in STAGES:
        if stage.is_finished(raw, output):
            log.info("Stage %s is up to date.", stage.name)
        else:
            log.info("Running stage %s.", stage.name)
            stage.run(
                raw,
                output,
                **{
                    name: metrics[name]
                    for name in stage.earlier_figures
                    if name in metrics
                },
            )
            metrics = files.read_json(
                raw.spark, output.reports.path(f"{stage.name}.json")
            )
    stored_dfs = output.read_all(stage.table for stage in STAGES)
    return union_by_name(
        _summarize_stage(number, stage, df)
        for number, (stage, df) in enumerate(zip(STAGES, stored_dfs), 1)
    )


def _summarize_stage(stage_number: int, stage: Stage, df: DataFrame) -> DataFrame:
    has_delays = "delay_minutes" in df.columns
    return df.agg(
        *named_columns(
            stage=str(stage_number),
            table_name=literal(stage.name),
            row_count="count(*)",
            trips="count(DISTINCT trip_id)",
            observed_rows="count(delay_minutes)" if has_delays else "bigint(NULL)",
            late_rows="count_if(is_delayed = 1)" if has_delays else "bigint(NULL)",
        )
    )
