"""Column expressions for parsing file paths and raw CSV output from experiments."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    lit,
    replace,
    split,
    try_element_at,
    when,
)

from tickloom.functions.numeric import ColumnOrName, as_column, finite_or_null

_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_COUNT_PATTERN = r"\A\d{1,18}\z"
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def get_path_segment(path: ColumnOrName, index: int) -> Column:
    """Return the path segment at a 1-based index (-1 is the last), or null if out of range."""
    return try_element_at(split(path, "/"), lit(index))


def split_lines(content: ColumnOrName) -> Column:
    """Split text on LF or CRLF line endings and drop empty lines."""
    unix_text = replace(content, lit("\r\n"), lit("\n"))
    return array_remove(split(unix_text, "\n"), "")


def split_fields(line: ColumnOrName) -> Column:
    """Split a line on commas, without handling quotes or trimming whitespace."""
    return split(line, ",")


def find_field_index(header: ColumnOrName, name: str) -> Column:
    """Return the zero-based index of the first `name` in the header, or -1 if not found."""
    return array_position(header, name).cast("int") - 1


def parse_decimal(field: ColumnOrName) -> Column:
    """Parse a finite double with an optional sign and exponent, or return null if invalid."""
    return finite_or_null(_cast_if_matches(field, _DECIMAL_PATTERN, "double"))


def parse_count(field: ColumnOrName) -> Column:
    """Parse an unsigned integer of up to 18 digits as a bigint, or return null if invalid."""
    return _cast_if_matches(field, _COUNT_PATTERN, "long")


def parse_time(field: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss` as a timestamp, or return null if invalid."""
    return _cast_if_matches(field, _DATETIME_PATTERN, "timestamp_ntz")


def _cast_if_matches(field: ColumnOrName, pattern: str, data_type: str) -> Column:
    field = as_column(field)
    return when(field.rlike(pattern), field.try_cast(data_type))
