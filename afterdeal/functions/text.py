"""Parsing and normalization of manually entered names, numbers and paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
_INTEGER_PATTERN = r"\A([0-9]++)(?:\.0+)?\z"
_WHITESPACE_PATTERN = r"[ \t\n\r\xA0]+"


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, then collapse and trim its whitespace. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(name), _WHITESPACE_PATTERN, " "))


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation.

    Returns null for anything else, such as ``1,234`` or ``NaN``.
    """
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_id(text: Column) -> Column:
    """Parse digits as a 64-bit ID. Also accepts ``12.0``, which is how spreadsheets export 12."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def to_exact_long(number: Column) -> Column:
    """Cast a double to a 64-bit integer, returning null if the cast would be lossy."""
    return F.when(
        (number == F.rint(number)) & (number < 2.0**63), number.try_cast("bigint")
    )


def file_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_prefix(path: Column | str) -> Column:
    """Return a path up to and including its last slash, or an empty string if it has none."""
    return F.regexp_extract(path, r"(?s)\A.*/", 0)
