"""Exceptions that callers can handle."""


class ClaimwingError(Exception):
    """Base class for all Claimwing errors."""


class MissingInputError(ClaimwingError):
    """A required source, stored table or saved model does not exist."""


class InvalidInputError(ClaimwingError):
    """An input exists, but its schema or data is invalid."""


class ConfigurationError(ClaimwingError):
    """The Spark session is missing a required setting."""
