"""Strict parsers for the archive's text fields. Input is trimmed; invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from domewatch.functions.text import matches

UNKNOWN_MONTH = "unknown"

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = DATE_PATTERN + r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(matches(F.trim(text), pattern), F.trim(text).try_cast(data_type))


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def try_parse_timestamp(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS``, allowing a ``T`` separator and up to six decimals."""
    return _cast_if_matches(text, TIME_PATTERN, "timestamp_ntz")


def try_parse_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def try_parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent as a double."""
    number = _cast_if_matches(text, _NUMBER_PATTERN, "double")
    return F.when(is_finite(number), number)


def exposure_seconds(text: Column) -> Column:
    """Parse an exposure time for summing, treating invalid or negative values as zero."""
    return F.greatest(try_parse_number(text), F.lit(0.0))


def month_label(text: Column) -> Column:
    """Return ``YYYY-MM`` for a valid timestamp, otherwise :data:`UNKNOWN_MONTH`."""
    month = F.substring_index(F.trim(text), "-", 2)
    return F.when(try_parse_timestamp(text).isNotNull(), month).otherwise(UNKNOWN_MONTH)


def team_names(text: Column) -> Column:
    """Split a semicolon-separated team into distinct names, keeping the lead first."""
    return F.array_remove(F.array_distinct(F.split(F.trim(text), " *+; *+")), "")
