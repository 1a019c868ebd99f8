"""Exceptions that jobs raise explicitly instead of letting failures surface as Spark errors."""


class TouchlineError(Exception):
    """Base class for all errors that the library raises intentionally."""


class MissingInputError(TouchlineError):
    """Raised when a job's input does not exist, is partially written or has no readable data."""


class MissingColumnError(TouchlineError):
    """Raised when a table is missing required columns."""


class VerificationError(TouchlineError):
    """Raised when a table fails its job's validation check."""
