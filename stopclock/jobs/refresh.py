"""Apply incremental loads of position reports after a rebuild, without reprocessing or rewriting stored data."""

import re

from pyspark.sql import DataFrame

from stopclock.errors import MissingInputError, ValidationError
from stopclock.functions.sql import with_columns, named_columns
from stopclock.jobs import current
from stopclock.operators.joins import attach
from stopclock.plans import delays, labels
from stopclock.plans.timetable import VISIT_KEY, Timetable
from stopclock.sources import files, schemas
from stopclock.sources.folder import DataFolder
from stopclock.sources.scratch import materialize, short_lived


def refresh(positions_df: DataFrame, load_id: str, output: DataFolder) -> DataFrame:
    """Upsert one load into the delays and labels of a rebuilt output folder, and return the changes.

    Only reports for new visits or that supersede a stored report are written. The result has one row per stored delay,
    with its previous value and whether it was 'inserted', 'updated' or 'unchanged'. Loads are idempotent: rerunning a
    completed or interrupted load produces the same tables.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_id):
        raise ValidationError(
            f"The load id {load_id!r} names a folder; use letters, digits, '.', '_' and '-' only."
        )
    spark = output.spark
    delay_store = current.refreshed_delays(output)
    if delay_store is None:
        raise MissingInputError(
            f"{output.root} holds no delays to refresh; run the rebuild first."
        )

    load_dir = f"{delay_store.root}/loads/{load_id}"
    if not files.exists(spark, f"{load_dir}/compared"):
        with short_lived(spark):
            _get_upserts(materialize(positions_df), output).write.parquet(
                f"{load_dir}/winners", mode="overwrite"
            )
        files.create_marker(spark, f"{load_dir}/compared")
    upserts_df = spark.read.parquet(f"{load_dir}/winners")
    if not files.exists(spark, f"{load_dir}/merged"):
        # If the job fails between these two steps, a retry repeats the merge, which is idempotent.
        delay_store.merge(
            upserts_df.drop("previous_delay_minutes", "change_kind"),
            delay_store.load_count(),
        )
        files.create_marker(spark, f"{load_dir}/merged")

    changes_df = upserts_df.select(*VISIT_KEY, "previous_delay_minutes", "change_kind")
    change_cols = named_columns(
        previous_delay_minutes="if(change_kind IS NULL, delay_minutes, previous_delay_minutes)",
        change_kind="coalesce(change_kind, 'unchanged')",
    )
    stored_df = attach(current.stop_delays(output), changes_df, VISIT_KEY)
    return stored_df.select(*VISIT_KEY, "delay_minutes", labels.LABEL, *change_cols)


def _get_upserts(positions_df: DataFrame, output: DataFolder) -> DataFrame:
    """Return the incoming reports that now have the worst delay for their visit, with the delay each one replaces."""
    timetable = Timetable.from_rows(
        delays.prefilter_reported_trips(
            output.read(schemas.WEATHER_TIMETABLE), positions_df
        )
    )
    new_df = materialize(delays.stop_delays(positions_df, timetable))
    existing_df = materialize(
        attach(
            current.stop_delays(output),
            new_df.select(*VISIT_KEY),
            VISIT_KEY,
            "left_semi",
        )
    )
    worst_df = delays.worst_delay_per_visit(
        with_columns(new_df, is_new="true").unionByName(
            with_columns(existing_df, is_new="false")
        )
    )
    previous_df = existing_df.select(
        *VISIT_KEY,
        *named_columns(previous_delay_minutes="delay_minutes", was_stored="true"),
    )
    change_kind = """CASE
        WHEN was_stored IS NULL THEN 'inserted'
        WHEN delay_minutes <=> previous_delay_minutes THEN 'unchanged'
        ELSE 'updated' END"""
    joined_df = attach(worst_df.filter("is_new"), previous_df, VISIT_KEY)
    return joined_df.select(
        *new_df.columns,
        "previous_delay_minutes",
        *named_columns(change_kind=change_kind),
    )
