"""Argument validation that runs before any work starts."""

from __future__ import annotations

from collections.abc import Collection


class InputError(ValueError):
    """Raised when an argument or input table is invalid."""


def require_at_least(minimum: int, **numbers: int) -> None:
    for name, number in numbers.items():
        if number < minimum:
            raise InputError(f"{name} must be at least {minimum}, not {number}")


def require_one_of(allowed: Collection[str], **choices: str) -> None:
    for name, choice in choices.items():
        if choice not in allowed:
            raise InputError(
                f"{name} must be one of {', '.join(allowed)}, not {choice!r}"
            )
