"""Exceptions raised for invalid arguments and input data."""


class BasketcoverError(Exception):
    """Base class for all basketcover exceptions."""


class InvalidArgumentError(BasketcoverError, ValueError):
    """Raised when a job or operator receives an invalid argument."""


class InvalidLineError(BasketcoverError, ValueError):
    """Raised when a malformed line is read in strict mode."""


class ReconciliationError(BasketcoverError):
    """Raised when two counts fail to reconcile."""


def require_at_least(minimum: float, **values: float) -> None:
    """Raise ``InvalidArgumentError`` for the first value that is below ``minimum`` or NaN."""
    for name, value in values.items():
        if not value >= minimum:
            raise InvalidArgumentError(
                f"{name} must be at least {minimum}, got {value}"
            )


def require_positive(**values: float) -> None:
    """Raise ``InvalidArgumentError`` for the first value that is not positive."""
    for name, value in values.items():
        if not value > 0:
            raise InvalidArgumentError(f"{name} must be positive, got {value}")
