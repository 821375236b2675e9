"""Column expressions for parsing file names and delimited numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, left, length, lit, lower, split, when

# ASCII digits with optional sign, decimal point and exponent. Spark's cast alone would also accept NaN, 1d and 0x1p3.
# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_blank(line: Column) -> Column:
    """Check whether the line contains only spaces, tabs and carriage returns."""
    return ~line.rlike(r"[^ \t\r]")


def parse_tab_separated_numbers(line: Column) -> Column:
    """Parse tab-separated fields as doubles, allowing padding. Return null if any is not a decimal number."""
    field_pattern = rf"[ \r]*+{DECIMAL}[ \r]*+"
    return when(
        line.rlike(rf"\A{field_pattern}(?:\t{field_pattern})*+\z"),
        split(line, "\t").try_cast("array<double>"),
    )


def parse_space_separated_numbers(line: Column) -> Column:
    """Parse whitespace-separated fields as doubles. Return null if any is not a decimal number."""
    is_numeric = line.rlike(rf"\A[ \t\r]*+{DECIMAL}(?:[ \t\r]++{DECIMAL})*+[ \t\r]*+\z")
    return when(
        is_numeric,
        split(btrim(line, lit(" \t\r")), r"[ \t\r]+").try_cast("array<double>"),
    )


def has_extension(file_name: Column, extension: str) -> Column:
    """Check whether the file name ends with a dot followed by ``extension``, ignoring case."""
    return lower(file_name).endswith(f".{extension.lower()}")


def stem(file_name: Column, extension: str) -> Column:
    """Strip the dot and ``extension`` from a file name that is known to end with them."""
    return left(file_name, length(file_name) - len(extension) - 1)
