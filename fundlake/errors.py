"""Exceptions that callers and schedulers can handle."""


class FundlakeError(Exception):
    """Base class for all errors raised explicitly by this library."""


class MissingInputError(FundlakeError):
    """A required dataset or column is missing."""


class MissingBenchmarkError(FundlakeError):
    """None of the preferred benchmark indices has a valid closing price."""


class WarehouseNotReadyError(FundlakeError):
    """The warehouse is missing, lacks a table, or its last load did not finish."""


class StaleCheckpointError(FundlakeError):
    """A streaming checkpoint is older than its store, so resuming would write duplicate batches."""


class OutputPathConflictError(FundlakeError):
    """The output path already contains something other than a previous result."""


class MissingOutputError(FundlakeError):
    """A job finished without writing one of its expected outputs."""
