"""Exceptions for expected job failures."""


class StarloomError(Exception):
    """Base class for all errors raised directly by this library."""


class SchemaError(StarloomError):
    """A required column is missing or has the wrong type."""


class TableNotFoundError(StarloomError):
    """The requested table does not exist."""


class ConcurrentWriteError(StarloomError):
    """Another job published to the same location while this one was running."""


class DataQualityError(StarloomError):
    """A job in strict mode found a rejected row or a key constraint violation and published nothing."""
