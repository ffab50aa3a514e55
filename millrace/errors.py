"""Exception types for expected job failures."""

from __future__ import annotations

from collections.abc import Sequence


class MillraceError(Exception):
    """Base class for this package's exceptions."""


class InvalidInputError(MillraceError):
    """The input is invalid, so retrying with the same input will fail again."""


class SchemaMismatchError(InvalidInputError):
    """The input does not match the declared schema."""


class FieldMismatchError(SchemaMismatchError):
    """A declared field is missing from a file (`fault` is 'missing') or has the wrong type ('type')."""

    def __init__(self, file: str, field_path: str, fault: str):
        super().__init__(
            f"{field_path} {'is missing' if fault == 'missing' else 'has another type'} in {file}"
        )
        self.field_path = field_path
        self.fault = fault


class MalformedValueError(InvalidInputError):
    """A value cannot be parsed as its column's declared type."""


class ScanBudgetExceededError(InvalidInputError):
    """A load would read more bytes than its scan budget allows."""

    def __init__(self, scan_bytes: int, budget_bytes: int):
        super().__init__(
            f"the load would read {scan_bytes:,} bytes, but its budget is {budget_bytes:,}"
        )
        self.scan_bytes = scan_bytes
        self.budget_bytes = budget_bytes


class DataQualityError(InvalidInputError):
    """Data tests failed, so downstream tables must not be published."""

    def __init__(self, failed_tests: Sequence[str]):
        super().__init__("data tests failed: " + "; ".join(failed_tests))
        self.failed_tests = tuple(failed_tests)


class TableNotFoundError(InvalidInputError):
    """The requested table has never been published."""


class ConcurrentWriteError(InvalidInputError):
    """Another writer committed since this one started."""


class RunInProgressError(MillraceError):
    """Another run holds the warehouse lease."""


class StepFailedError(MillraceError):
    """A pipeline step failed permanently; `cause` is its last error."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step {step} failed: {cause}")
        self.step = step
        self.cause = cause
