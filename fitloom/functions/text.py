"""Patterns and expressions for parsing whitespace, null markers, integers and numbers in raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.numeric import finite

# Space, tab, carriage return and the byte order mark.
WHITE_SPACE = " \t\r\N{ZERO WIDTH NO-BREAK SPACE}"
# Strings that represent a missing value.
NULL_MARKERS = ("", "NA", "NaN")
# Possessive quantifiers keep matching linear and free of recursion on very long lines.
INTEGER = r"[+-]?+[0-9]++"
NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
NUMBER_OR_EMPTY = rf"(?:{NUMBER}|NaN|NA)?+"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches the regex ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_content(line: Column) -> Column:
    """Return whether a line contains a non-whitespace character, or null for a null line."""
    return line.rlike(f"[^{WHITE_SPACE}]")


def to_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null on failure."""
    return F.when(matches(text, NUMBER), finite(text.try_cast("double")))


def to_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null on failure."""
    return F.when(matches(text, INTEGER), text.try_cast("bigint"))


def trim_fields(line: Column) -> Column:
    """Trim the whitespace around each field of a comma-separated line."""
    whitespace = f"[{WHITE_SPACE}]"
    leading = f"(?<![^,]{whitespace}){whitespace}*+"
    trailing = f"(?<!{whitespace}{whitespace}){whitespace}*+(?![^,])"
    return F.regexp_replace(line, f"{whitespace}(?:{leading}|{trailing})", "")
