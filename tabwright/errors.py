"""The errors that jobs and operators raise on purpose."""


class TabwrightError(Exception):
    """Base of every error in this module."""


class ConfigurationError(TabwrightError):
    """The session lacks a setting that the job needs."""


class MissingInputError(TabwrightError, FileNotFoundError):
    """An input file, table or model does not exist."""


class OutputConflictError(TabwrightError, FileExistsError):
    """An output path holds something that is not the output of an earlier run."""


class SchemaError(TabwrightError, ValueError):
    """A table lacks a column that the caller named."""


class DataError(TabwrightError, ValueError):
    """The requested result is not defined for these rows."""


class ResultTooLargeError(TabwrightError):
    """A result that has to fit in one process, such as a list of column names, does not."""
