"""Exceptions raised during model training."""


class InsufficientDataError(ValueError):
    """The training table has too few usable rows. This error is not retryable."""
