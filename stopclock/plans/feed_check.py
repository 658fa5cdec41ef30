"""Column-level data quality checks for a raw timetable feed."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from stopclock.functions.clock import WEEKDAYS, compact_date, service_seconds
from stopclock.functions.sql import with_columns, literal, named_columns, explode_rows
from stopclock.functions.text import timetable_code
from stopclock.operators.joins import attach, union_by_name
from stopclock.plans.timetable import CODES, TIMES

# Parser for each non-string column.
COLUMN_PARSERS = {
    **dict.fromkeys(TIMES, service_seconds),
    **dict.fromkeys(("start_date", "end_date", "exception_date"), compact_date),
    **dict.fromkeys((*CODES, *WEEKDAYS, "exception_type"), timetable_code),
}

# Each table's foreign keys and their parent tables. A key value must exist in at least one parent.
FOREIGN_KEYS = {
    "stop_times": {"trip_id": ("trips",), "stop_id": ("stops",)},
    "trips": {"route_id": ("routes",), "service_id": ("calendar", "calendar_dates")},
}


def validate_tables(
    tables: Mapping[str, DataFrame], present_columns: Mapping[str, Collection[str]]
) -> DataFrame:
    """Report whether each raw column is present and count its nulls, unparseable values and orphaned foreign keys."""
    return union_by_name(
        _validate_table(name, tables, present_columns[name]) for name in tables
    )


def _validate_table(
    table_name: str, tables: Mapping[str, DataFrame], present_columns: Collection[str]
) -> DataFrame:
    df, foreign_keys = tables[table_name], FOREIGN_KEYS.get(table_name, {})
    column_checks = {
        name: {
            "missing_rows": f"{name} IS NULL",
            "unreadable_rows": (
                f"{name} IS NOT NULL AND {COLUMN_PARSERS[name](name)} IS NULL"
                if name in COLUMN_PARSERS
                else "false"
            ),
            "dangling_rows": (
                f"{name} IS NOT NULL AND {name}_is_listed IS NULL"
                if name in foreign_keys
                else "false"
            ),
        }
        for name in df.columns
    }
    for name, parent_tables in foreign_keys.items():
        parent_keys = union_by_name(
            tables[parent].select(name) for parent in parent_tables
        ).distinct()
        df = attach(
            df, with_columns(parent_keys, **{f"{name}_is_listed": "true"}), [name]
        )
    counts = {
        f"{name}_{metric}": f"count_if({condition})"
        for name, checks in column_checks.items()
        for metric, condition in checks.items()
    }
    unpivot_expr = explode_rows(
        {
            "column_name": literal(name),
            "present": str(name in present_columns),
            "row_count": "row_count",
        }
        | {metric: f"{name}_{metric}" for metric in checks}
        for name, checks in column_checks.items()
    )
    return df.agg(*named_columns(row_count="count(*)", **counts)).selectExpr(
        f"{literal(table_name)} AS table_name", unpivot_expr
    )
