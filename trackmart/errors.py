"""Exceptions for job failures caused by bad or missing data rather than bugs."""


class DataError(ValueError):
    """Base class for all data errors."""


class RejectedRecordsError(DataError):
    """Raised when a load in strict mode encounters invalid records."""


class ConstraintError(DataError):
    """Raised when rows violate a table's not-null or key constraints."""


class QualityError(DataError):
    """Raised when at least one data quality check fails."""


class MissingInputError(DataError):
    """Raised when an input directory does not exist."""
