"""Base exception for the library."""


class WearlineError(RuntimeError):
    """Base class for errors with a self-contained, user-facing message."""
