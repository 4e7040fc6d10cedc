"""Exceptions raised by jobs, so callers can distinguish invalid input from unexpected failures."""


class TrialFrameError(Exception):
    """Base class for all errors raised by this library."""


class MissingInputError(TrialFrameError):
    """A required table, file or column is missing."""


class DataError(TrialFrameError):
    """The data violates a validation rule that the caller asked to enforce."""


class KeyViolationError(DataError):
    """A unique key is null or duplicated."""


class ConfigurationError(TrialFrameError):
    """A required Spark session setting is missing."""


class ConvergenceError(TrialFrameError):
    """A model did not converge within the iteration limit, so its fit is inconclusive."""
