"""Result and exception types for data quality jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


class ChecksFailed(Exception):
    """Raised when a job completes but its data quality checks fail."""


@dataclass(frozen=True)
class Outcome:
    """A job's stored result and pass/fail status."""

    rows: DataFrame
    passed: bool

    def raise_if_failed(self) -> None:
        """Raise ``ChecksFailed`` if any check failed, so that a scheduled workflow stops."""
        if not self.passed:
            raise ChecksFailed("data-quality checks failed; see the stored results")
