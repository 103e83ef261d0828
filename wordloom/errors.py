"""Exceptions raised by wordloom jobs."""


class WordloomError(Exception):
    """Base class for errors raised by this library."""


class OutputExistsError(WordloomError):
    """The output path or table is already in use."""


class MissingTableError(WordloomError):
    """A table was read before it had been written."""


class RejectedInputError(WordloomError):
    """A job received invalid input that it is not allowed to quarantine."""


class RowCountError(WordloomError):
    """A stage's output row count does not match the expected count."""


class SharedFolderError(WordloomError):
    """The cluster has no shared folder configured for intermediate tables."""


class NotConvergedError(WordloomError):
    """An iterative fit did not converge within the maximum number of iterations."""


class UnsupportedStoreError(WordloomError):
    """A storage backend cannot write one file from multiple tasks, or its client is missing."""
