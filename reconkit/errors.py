"""Exceptions raised by jobs."""


class DataCheckError(ValueError):
    """Raised when data fails a validation check required for reliable job output."""
