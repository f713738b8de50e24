"""Exceptions raised by jobs for callers to handle."""

from collections.abc import Mapping


class JobError(Exception):
    """Base class for job failures. Previously written data remains readable."""


class RunFailedError(JobError):
    """One or more files or tables in a run failed. All others completed."""

    def __init__(self, failures: Mapping[str, BaseException]):
        self.failures = dict(failures)
        super().__init__(
            "; ".join(
                f"{name}: {_get_root_cause(error)}"
                for name, error in self.failures.items()
            )
        )


def _get_root_cause(error: BaseException) -> str:
    """Return a one-line error summary. For a failed Spark job, this is the last cause in the stack trace."""
    return str(error).rpartition("Caused by: ")[2].partition("\n")[0]


class DuplicateKeyError(JobError):
    """Rows violate a unique key constraint and were not published."""


class InvalidFileError(JobError):
    """A landing file's name, directory or schema does not match any bronze table."""


class InvalidFeedError(JobError):
    """A feed definition is incomplete or conflicts with another, so it was not registered."""


class LateBatchError(JobError):
    """A batch is older than the target history table, and backfill was not requested."""


class ModelNotTrainedError(JobError):
    """A saved model was requested, but the warehouse has no trained model."""


class StatementNotAllowedError(JobError):
    """An ad-hoc SQL statement was rejected because its type is not allowed. Nothing was executed."""


class StatementFailedError(JobError):
    """An allowed ad-hoc statement could not be run."""
