"""Argument validators that fail fast, before any Spark job starts."""

import math
from collections.abc import Sized
from numbers import Integral, Real


def require_integer(minimum: int | None = None, /, **values: object) -> None:
    """Raise ValueError unless each value is an integer and at least `minimum`, if given."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, Integral):
            raise ValueError(f"{name} must be an integer, got {value!r}")
        if minimum is not None and value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")


def require_non_negative(**values: object) -> None:
    """Raise ValueError unless each value is a finite, non-negative number."""
    for name, value in values.items():
        if not isinstance(value, Real) or not 0 <= value < math.inf:
            raise ValueError(
                f"{name} must be a finite number of at least 0, got {value!r}"
            )


def require_positive(**values: object) -> None:
    """Raise ValueError unless each value is a finite, positive number."""
    for name, value in values.items():
        if not isinstance(value, Real) or not 0 < value < math.inf:
            raise ValueError(f"{name} must be a finite number above 0, got {value!r}")


def require_fraction(**values: object) -> None:
    """Raise ValueError unless each value is strictly between 0 and 1."""
    for name, value in values.items():
        if not isinstance(value, Real) or not 0 < value < 1:
            raise ValueError(f"{name} must lie strictly between 0 and 1, got {value!r}")


def require_budgets(k: int, z: int) -> None:
    """Validate the center budget (integer `k` >= 1) and outlier budget (integer `z` >= 0)."""
    require_integer(1, k=k)
    require_integer(0, z=z)


def require_non_empty(**values: Sized) -> None:
    """Raise ValueError if any collection is empty."""
    for name, value in values.items():
        if len(value) == 0:
            raise ValueError(f"{name} must not be empty")


def require_non_empty_string(**values: object) -> None:
    """Raise ValueError unless each value is a non-empty string."""
    for name, value in values.items():
        if not isinstance(value, str) or not value:
            raise ValueError(f"{name} must be a non-empty string, got {value!r}")
