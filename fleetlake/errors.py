"""Exceptions for problems that the user can fix."""


class SetupError(ValueError):
    """Raised when a job cannot safely start from the given tables, checkpoint or station list."""
