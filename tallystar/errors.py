"""Non-retryable errors caused by invalid data."""

from collections.abc import Iterable
from typing import Self


class DataError(ValueError):
    """Base class for errors that can only be resolved by fixing the input."""


class RejectedInputError(DataError):
    """The entire input was rejected and none of it was written."""


class QualityError(DataError):
    """One or more quality checks failed."""

    @classmethod
    def listing(cls, failed_checks: Iterable[str]) -> Self:
        return cls("\n".join(["Quality checks failed:", *failed_checks]))
