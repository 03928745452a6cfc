"""Exceptions that callers can catch and handle."""


class TradegrainError(Exception):
    """Base class for all errors explicitly raised by the library."""


class ConfigError(TradegrainError):
    """Raised when a parameter, a Spark setting or the pool and chain configuration is invalid."""


class InputError(TradegrainError):
    """Raised when an input is missing, empty or does not have the structure the job expects."""


class ChecksFailed(TradegrainError):
    """Raised when a data quality check fails. A strict build aborts without publishing."""


class WriteConflict(TradegrainError):
    """Raised when another job has already written the same file or table version."""
