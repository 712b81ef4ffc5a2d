"""Exceptions for data quality failures, as opposed to invalid arguments."""

from pyspark.sql import DataFrame


class DataError(ValueError):
    """Raised when the requested result cannot be computed from the input data."""


class UnfilledNullsError(DataError):
    """Raised when nulls remain after gap filling. `gaps` lists the affected tickers and fields."""

    def __init__(self, message: str, gaps: DataFrame):
        super().__init__(message)
        self.gaps = gaps
