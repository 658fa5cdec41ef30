"""Service-day times, dates and time zones. Nothing here depends on the session's time zone."""

from collections.abc import Iterable

from stopclock.functions.sql import literal

LOCAL_ZONE = "America/Los_Angeles"
SUMMER_OFFSET_SECONDS = -7 * 3600
DAY_SECONDS = 86_400
HALF_DAY_SECONDS = DAY_SECONDS // 2

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Inclusive hour ranges: rush hours used by the models, and the narrower peak hours shown in timetable overviews.
RUSH_HOURS = ((6, 9), (16, 19))
PEAK_HOURS = ((7, 9), (16, 18))

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_EPOCH_SECONDS = 9 * 10**12


def service_seconds(text: str) -> str:
    """Parse H:MM:SS into seconds since the start of the service day; null if malformed. Hours may exceed 24."""
    hours = f"int(substring_index({text}, ':', 1))"
    minutes = f"int(substring_index(substring_index({text}, ':', 2), ':', -1))"
    seconds = f"int(substring_index({text}, ':', -1))"
    pattern = r"r'^ *\d{1,3}:\d{1,3}:\d{1,3} *\z'"
    return (
        f"if({text} RLIKE {pattern}, 3600 * {hours} + 60 * {minutes} + {seconds}, NULL)"
    )


def seconds_to_interval(seconds: str) -> str:
    """Convert seconds to a day-time interval."""
    return f"make_dt_interval(0, 0, 0, {seconds})"


def interval_to_seconds(interval: str) -> str:
    """Convert a day-time interval to seconds."""
    return f"double(cast(cast({interval} AS INTERVAL SECOND) AS decimal(24, 6)))"


def service_hour(seconds: str, clip: bool = False) -> str:
    """Return whole hours since the start of the service day. With `clip`, cap the result at 23."""
    hour = f"int({seconds} DIV 3600)"
    return f"if({hour} > 23, 23, {hour})" if clip else hour


def within_hours(hour: str, ranges: Iterable[tuple[int, int]]) -> str:
    """Check whether the hour is in any of the inclusive ranges; null for a null hour."""
    return (
        "("
        + " OR ".join(f"{hour} BETWEEN {start} AND {end}" for start, end in ranges)
        + ")"
    )


def compact_date(text: str) -> str:
    """Parse a yyyyMMdd date of exactly eight digits; null for anything else."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return rf"if({text} RLIKE r'^\d{{8}}\z', try_cast({iso_date} AS date), NULL)"


def parse_date_prefix(text: str) -> str:
    """Parse the leading yyyy-MM-dd date of a string; null if missing or invalid."""
    return rf"if({text} RLIKE r'^\d{{4}}-\d\d-\d\d', try_cast(substr({text}, 1, 10) AS date), NULL)"


def epoch_to_timestamp(epoch: str) -> str:
    """Convert epoch seconds to a timestamp; null if out of range."""
    return f"timestamp_seconds({_null_if_out_of_range(epoch)})"


def format_summer_time(epoch: str) -> str:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss at the fixed daylight saving time (DST) offset."""
    return f"string(timestampadd(SECOND, {_null_if_out_of_range(epoch)} + {SUMMER_OFFSET_SECONDS}, {_EPOCH}))"


def summer_second_of_day(epoch: str) -> str:
    """Return seconds since midnight (0 to 86399) at the fixed DST offset."""
    return f"pmod({epoch} % {DAY_SECONDS} + {SUMMER_OFFSET_SECONDS}, {DAY_SECONDS})"


def local_date(epoch: str, time_zone: str = LOCAL_ZONE) -> str:
    """Convert epoch seconds to a date in `time_zone`."""
    return _date_in_zone(epoch_to_timestamp(epoch), time_zone)


def parse_iso_date(text: str, time_zone: str = LOCAL_ZONE) -> str:
    """Parse an ISO-8601 timestamp into a date in `time_zone`, assuming UTC if it has no offset; null if malformed."""
    date_pattern = r"^\d{4}-\d\d-\d\d"
    with_offset = rf"""CASE
        WHEN {text} RLIKE r'{date_pattern}[T ][\d:.]+(Z|[+-][\d:]+)\z' THEN {text}
        WHEN {text} RLIKE r'{date_pattern}[T ][\d:.]+\z' THEN concat({text}, 'Z')
        WHEN {text} RLIKE r'{date_pattern}\z' THEN concat({text}, 'T00:00:00Z') END"""
    with_seconds = (
        rf"regexp_replace({with_offset}, r'(?<=[T ]\d\d:\d\d)(?=[Z+-])', ':00')"
    )
    return _date_in_zone(f"try_cast({with_seconds} AS timestamp_ltz)", time_zone)


def service_day_start(date: str, time_zone: str = LOCAL_ZONE) -> str:
    """Return the start of the service day in epoch seconds: local noon minus twelve hours.

    This is midnight, except on the two DST transition days each year.
    """
    noon_in_utc = (
        f"timestamp_seconds({DAY_SECONDS}L * unix_date({date}) + {HALF_DAY_SECONDS})"
    )
    return f"(unix_seconds(to_utc_timestamp({noon_in_utc}, {literal(time_zone)})) - {HALF_DAY_SECONDS})"


def _date_in_zone(timestamp: str, time_zone: str) -> str:
    """Compute the date in `time_zone` from epoch days, since a cast would use the session time zone."""
    local_seconds = (
        f"unix_seconds(from_utc_timestamp({timestamp}, {literal(time_zone)}))"
    )
    return f"date_from_unix_date(int(floor({local_seconds} / {DAY_SECONDS})))"


def _null_if_out_of_range(epoch: str) -> str:
    return f"if(abs(double({epoch})) <= {_MAX_EPOCH_SECONDS}, {epoch}, NULL)"
