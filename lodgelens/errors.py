"""Errors that callers are expected to handle."""


class MissingInputError(FileNotFoundError):
    """Raised when a job's required input has not been written yet."""
