"""Exceptions that callers of the jobs can handle."""


class ReelmartError(Exception):
    """Base class for all errors explicitly raised by this library."""


class LocationError(ReelmartError):
    """A directory cannot be used for the requested operation."""


class MissingTableError(ReelmartError):
    """A stored table was read before it was created, or after it was dropped."""


class SchemaError(ReelmartError):
    """Rows do not match the target table's schema: a column is missing or has a different type."""


class ConcurrentWriteError(ReelmartError):
    """Another writer committed to the same tables first. No changes from this write are visible."""


class RowsRejectedError(ReelmartError):
    """A job in strict mode encountered a row that it would otherwise have rejected without failing."""
