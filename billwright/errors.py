"""Exceptions raised by the library."""


class BillwrightError(Exception):
    """Base class for all billwright errors."""


class ConfigurationError(BillwrightError, ValueError):
    """A setting, mapping or parameter is missing or invalid."""


class MissingInputError(BillwrightError):
    """A required input table or column is missing."""


class MissingColumnError(MissingInputError):
    """``table`` is missing ``columns``. Nested fields use dot notation, e.g. ``compute.id``."""

    def __init__(self, table: str, columns: list[str]) -> None:
        super().__init__(f"{table} lacks the required columns: {', '.join(columns)}")
        self.table, self.columns = table, columns


class DataQualityError(BillwrightError):
    """A result failed a data quality check and was not published."""
