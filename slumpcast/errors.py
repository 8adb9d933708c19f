"""Exceptions caused by invalid data rather than invalid arguments."""


class DataError(Exception):
    """Raised when the input data cannot be processed."""


class DeliveryError(DataError):
    """Raised when source files are missing or do not match the declared layout."""


class RejectedRowsError(DataError):
    """Raised in strict mode for rows that would otherwise only be quarantined."""


class FanOutError(DataError):
    """Raised when a left join would return more rows than its left input."""
