"""Exceptions for expected job failures."""


class JobError(RuntimeError):
    """Base class for errors that abort a job. The message gives the reason."""


class EmptyDayError(JobError):
    """The lake has no rows for the requested day."""


class CountMismatch(JobError):
    """The number of rows written does not match the expected count."""


class LayoutError(JobError):
    """A directory does not have the table layout that the job requires."""


class ConcurrentWriteError(JobError):
    """Another job modified the partitions that were being rewritten."""
