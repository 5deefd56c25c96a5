"""Exceptions raised by pledgebook jobs."""


class PledgebookError(Exception):
    """Base class for all errors explicitly raised by this package."""


class ConfigError(PledgebookError, ValueError):
    """A setting or parameter is missing, unknown or out of range."""


class MissingInputError(PledgebookError):
    """A required table, directory or file does not exist."""


class SchemaMismatchError(PledgebookError):
    """The actual schema differs from the expected schema. The message includes both."""


class ConcurrentWriteError(PledgebookError):
    """Another job modified a table after this job read it. Nothing was written; retry the job."""


class StepFailedError(PledgebookError):
    """A named job step failed, and the remaining steps were skipped."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step
