"""Exceptions raised by the library. Spark errors, such as a missing table, propagate unchanged."""


class ComparisonError(ValueError):
    """Raised when a comparison cannot run with the given inputs or options."""


class VerificationError(RuntimeError):
    """Raised when a job's output fails its completeness check."""
