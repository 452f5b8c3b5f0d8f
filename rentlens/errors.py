"""Exceptions raised by jobs."""

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when a table is missing a required column or its columns do not match the stored schema."""


class RejectedInputError(RuntimeError):
    """Raised when input files are rejected in strict mode; `rejected` is the persisted table listing them all."""

    def __init__(self, message: str, rejected: DataFrame):
        self.rejected = rejected
        super().__init__(message)


class StepsFailedError(RuntimeError):
    """Raised when job steps fail; `failures` maps each to its error and `skipped` lists their downstream steps."""

    def __init__(
        self, failures: dict[str, BaseException], skipped: tuple[str, ...] = ()
    ):
        self.failures = failures
        self.skipped = skipped
        message = "; ".join(
            f"{name} failed: {error}" for name, error in failures.items()
        )
        super().__init__(
            message + (f"; skipped: {', '.join(skipped)}" if skipped else "")
        )
