"""Strict parsing of numeric text cells into typed columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer cell: an optional minus sign and digits, nothing else ("365.0" is not one).
INTEGER_TEXT = r"^-?[0-9]+\z"
# Double cell: decimal or scientific notation, such as 0.25, 1.5E+06 or 3.985E+05.
DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
# A number as JSON writes it (no plus sign, no leading zeros, digits on both sides of a
# point), with white space allowed around it.
JSON_NUMBER_TEXT = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*\z"


def unquote(cell: Column) -> Column:
    """A cell wholly in double quotes stands for the text inside them."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    return F.when(quoted, F.substring(cell, 2, F.length(cell) - 2)).otherwise(cell)


def parse_integer(cell: Column, type_name: str = "int") -> Column:
    """Integer value of a cell, or NULL when the text is not an integer or overflows."""
    return F.when(cell.rlike(INTEGER_TEXT), cell.try_cast(type_name))


def parse_decimal(cell: Column) -> Column:
    """Double value of a cell in decimal or scientific notation, else NULL."""
    return F.when(cell.rlike(DECIMAL_TEXT), cell.try_cast("double"))


def json_number(text: Column) -> Column:
    """Double value of JSON field text that is a number or a string holding one.

    Arrays, objects, booleans, other text and numbers beyond the range of a double give NULL.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(JSON_NUMBER_TEXT) & (F.abs(number) < float("inf")), number)


def truncate_to_int(value: Column) -> Column:
    """Truncate a double toward zero into a 32-bit integer; NULL when out of range."""
    return value.try_cast("int")
