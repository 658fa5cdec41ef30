"""Expressions for parsing raw strings. Malformed input returns null instead of raising an error."""

from collections.abc import Mapping

from stopclock.functions.sql import literal, literal_list

# Strings that represent null in timetable files.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")


def marker_to_null(text: str) -> str:
    """Replace exact null markers with null; other strings, including their spaces, are unchanged."""
    return f"if({text} IN ({literal_list(NULL_MARKERS)}), NULL, {text})"


def empty_to_null(text: str) -> str:
    """Replace an empty string with null."""
    return f"nullif({text}, '')"


def parse_integer(text: str, sql_type: str) -> str:
    """Parse a base-10 integer that fits `sql_type`: ' 3', '03' and '3.0' all return 3."""
    integer_part = rf"regexp_extract({text}, r'^\s*([+-]?\d+)\.0*\s*\z', 1)"
    return f"try_cast(if(contains({text}, '.'), {integer_part}, {text}) AS {sql_type})"


def timetable_code(text: str) -> str:
    """Parse a timetable code, flag or stop number as a 16-bit integer and cast it to int."""
    return f"int({parse_integer(text, 'smallint')})"


def normalize_trip_id(text: str) -> str:
    """Strip the trailing '.0' from a numeric id that passed through a floating-point column, as in '123.0'."""
    return rf"if(endswith({text}, '.0') AND {text} RLIKE r'^\d+\.0\z', substring_index({text}, '.', 1), {text})"


def strip_and_lower(text: str) -> str:
    """Strip leading and trailing Unicode whitespace and convert to lowercase."""
    return rf"lower(regexp_replace({text}, r'(?U)^\s+|\s+\z', ''))"


def map_values(value: str, mapping: Mapping, otherwise: str = "NULL") -> str:
    """Look up a value in a small constant mapping using a CASE expression."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {otherwise} END"


def code_label(code: str, labels: Mapping[int, str]) -> str:
    """Map an enum code to its label, falling back to the code as a string."""
    return map_values(code, labels, otherwise=f"string({code})")
