"""Exceptions that abort a job before it writes incorrect data."""


class StarloomError(Exception):
    """Base class for this package's exceptions."""


class MissingLayerError(StarloomError):
    """A stage's input directory does not exist."""


class MissingTableError(StarloomError):
    """A table exists, but a table it must be joined to is missing."""


class MissingColumnError(StarloomError):
    """A table is missing a required column."""


class IncompleteBuildError(StarloomError):
    """The last job to write to a directory did not finish, so its tables may be inconsistent."""


class EncodingError(StarloomError):
    """A CSV file is not valid UTF-8."""


class UnclosedQuoteError(StarloomError):
    """A CSV file ends inside a quoted field."""


class VersionOrderError(StarloomError):
    """A commit is out of order: the stored table already has later versions."""
