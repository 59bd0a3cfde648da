"""Exceptions for user-actionable failures, as opposed to bugs."""


class WardgateError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ConfigurationError(WardgateError, ValueError):
    """Raised when the catalog, the session or an argument has an unsupported value."""


class MissingInputError(WardgateError, FileNotFoundError):
    """Raised when a required input table does not exist."""


class MissingColumnError(WardgateError, ValueError):
    """Raised when an input is missing a required column."""
