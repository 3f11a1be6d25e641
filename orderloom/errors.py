"""Exceptions that abort a job before it publishes."""


class RefusedError(Exception):
    """A job aborted deliberately, leaving the published tables unchanged."""


class BadRecordError(RefusedError):
    """A load in strict mode encountered an invalid record."""


class KeyViolationError(RefusedError):
    """Rows violate a primary key, unique or foreign key constraint."""


class SchemaMismatchError(RefusedError):
    """Rows do not match the target table's schema."""


class ConcurrentWriteError(RefusedError):
    """Another job published to the namespace first."""
