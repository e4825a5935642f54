"""Column helpers for parsing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or all spaces."""
    return F.trim(text) == ""


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the whole text matches. Unlike ``$``, this does not ignore a final newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, or null. Casting null is free; failed casts are slow."""
    return empty_to_null(F.regexp_extract(text, pattern, group))


def second_line(text: Column) -> Column:
    """Return the second line, or null if there is none."""
    first_two_lines = F.substring_index(text, "\n", 2)
    return F.when(text.contains("\n"), F.substring_index(first_two_lines, "\n", -1))


def first_line_containing(text: Column, marker: str) -> Column:
    """Return the first line containing ``marker``, or null. Slices bytes to avoid decoding."""
    prefix = F.substring_index(text, marker, 1)
    remainder = F.substr(text.cast("binary"), F.octet_length(prefix) + 1).cast("string")
    line = F.concat(
        F.substring_index(prefix, "\n", -1), F.substring_index(remainder, "\n", 1)
    )
    return F.when(text.contains(marker), line)


def word(line: Column, position: int) -> Column:
    """Return the whitespace-delimited word at 1-based ``position``; empty if out of range."""
    return F.regexp_extract(line, rf"\A\s*+(?:\S++\s++){{{position - 1}}}(\S++)", 1)
