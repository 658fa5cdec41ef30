"""Exceptions with actionable, user-facing messages."""


class StopclockError(Exception):
    """Base class for all errors that the library raises explicitly."""


class MissingInputError(StopclockError):
    """A required file, table or column is missing or incomplete."""


class ValidationError(StopclockError):
    """The data violates a constraint that the job's result depends on."""
