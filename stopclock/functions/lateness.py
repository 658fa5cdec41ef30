"""Expressions for punctuality classification and exact delay statistics."""

# A bus is on time if it is at most five minutes early or late.
TOLERANCE_MINUTES = 5


def to_minutes(seconds: str) -> str:
    """Convert whole seconds to minutes with two decimals. Sixtieths never produce a rounding tie at this precision."""
    return f"(rint({seconds} / 0.6D) / 100)"


def to_hundredths(minutes: str) -> str:
    """Convert two-decimal minutes to whole hundredths, so that sums and comparisons are exact."""
    return f"rint({minutes} * 100)"


def is_late(minutes: str = "delay_minutes") -> str:
    """Check whether a delay exceeds the tolerance; false for a null delay."""
    return f"coalesce({minutes} > {TOLERANCE_MINUTES}, false)"


def is_early(minutes: str = "delay_minutes") -> str:
    """Check whether a bus is ahead of schedule by more than the tolerance; false for a null delay."""
    return f"coalesce({minutes} < -{TOLERANCE_MINUTES}, false)"


def is_on_time(minutes: str = "delay_minutes") -> str:
    """Check whether a bus is neither late nor early."""
    return f"NOT ({is_late(minutes)} OR {is_early(minutes)})"


def classify_punctuality(minutes: str = "delay_minutes") -> str:
    """Classify a delay as 'late', 'early' or 'on_time'."""
    return f"CASE WHEN {is_late(minutes)} THEN 'late' WHEN {is_early(minutes)} THEN 'early' ELSE 'on_time' END"


def mean_minutes(minutes: str = "delay_minutes") -> str:
    """Aggregate delays to their mean. Summing hundredths keeps the mean and rankings by it independent of row order."""
    return f"(avg({to_hundredths(minutes)}) / 100)"
