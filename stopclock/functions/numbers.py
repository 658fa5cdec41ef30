"""Numeric expressions with defined results for NaN, infinities and division by zero."""

from stopclock.functions.sql import literal

# Larger values are not plausible measurements and risk overflowing sums of squares.
MAX_MEASUREMENT = 1e100


def nan_to_null(value: str) -> str:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return f"nanvl({value}, NULL)"


def sanitize_measurement(value: str) -> str:
    """Cast the value to double; null if it is NaN, infinite or at least `MAX_MEASUREMENT` in magnitude."""
    return (
        f"if(abs(double({value})) < {literal(MAX_MEASUREMENT)}, double({value}), NULL)"
    )


def clamp(value: str, limit: float) -> str:
    """Clamp the value to [-limit, limit]; null, NaN and infinities become 0."""
    clamped = f"greatest({literal(-limit)}, least({literal(limit)}, {value}))"
    return f"if(abs({value}) < double('inf'), {clamped}, 0D)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Divide two integers and round half to even; null if the denominator is zero.

    Scaling before dividing preserves exact ties, which `bround` on a quotient of doubles does not.
    """
    return f"rint(try_divide(double({numerator}) * {10**digits}, {denominator})) / {10**digits}"
