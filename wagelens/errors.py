"""Exceptions that jobs report as error messages instead of stack traces."""


class WagelensError(Exception):
    """Base class for all wagelens exceptions."""


class MissingInputError(WagelensError, FileNotFoundError):
    """A required table, directory or model is missing or only partially written."""


class MissingColumnsError(WagelensError, ValueError):
    """An input is missing required columns."""


class TooFewRowsError(WagelensError, ValueError):
    """There are too few postings to train a model."""


class UnsafeLocationError(WagelensError, ValueError):
    """Using a path would cause data to be lost or skipped."""
