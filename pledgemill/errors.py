"""Exceptions for expected job failures, raised with actionable error messages."""


class PledgemillError(Exception):
    """Base class for all pledgemill errors."""


class MissingInputError(PledgemillError):
    """A required file, directory or table does not exist."""


class MalformedExportError(PledgemillError):
    """An export cannot be read without guessing which value belongs to which column."""


class MalformedCsvError(PledgemillError):
    """The cleaned CSV contains a record that does not match its schema."""


class TrainingDataError(PledgemillError):
    """The training data is unsuitable for fitting a meaningful model."""


class SettingsError(PledgemillError):
    """A job was started with missing or invalid settings."""


class InconsistentTablesError(PledgemillError):
    """Two tables that should contain the same campaigns return different results."""
