"""Exceptions raised by jobs to avoid publishing potentially invalid results."""


class SchemaError(ValueError):
    """A required source column is missing or has an incompatible type."""


class DataValidationError(RuntimeError):
    """A job's output failed a validation check."""


class ConcurrentWriteError(RuntimeError):
    """Another run committed to the same table or publication first."""
