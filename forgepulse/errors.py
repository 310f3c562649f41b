"""Errors that stop a job before it publishes incorrect data."""


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""
