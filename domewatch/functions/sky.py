"""Sky coordinates: sexagesimal parsing and spherical geometry."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from domewatch.functions.exact import integer_divide
from domewatch.functions.text import matches

_MINUTES_SECONDS = r":[0-5]?\d:[0-5]?\d(?:\.\d++)?"
RA_PATTERN = rf"(?:[01]?\d|2[0-3]){_MINUTES_SECONDS}"
DEC_PATTERN = rf"[+-]?(?:[0-8]?\d{_MINUTES_SECONDS}|90:0?0:0?0(?:\.0++)?)"

ARCSEC_PER_DEGREE = 3600
_TIME_SECONDS_PER_DEGREE = 240


def _strip_sign(text: Column) -> Column:
    return F.btrim(text, F.lit(" +-"))


def _sexagesimal_to_seconds(unsigned_text: Column, seconds_type: str) -> Column:
    """Convert unsigned ``HH:MM:SS`` to seconds, or ``DD:MM:SS`` to arcseconds."""
    units = F.substring_index(unsigned_text, ":", 1).try_cast("long")
    minutes = F.substring_index(
        F.substring_index(unsigned_text, ":", 2), ":", -1
    ).try_cast("long")
    seconds = F.substring_index(unsigned_text, ":", -1).try_cast(seconds_type)
    return units * 3600 + minutes * 60 + seconds


def _whole_seconds(text: Column) -> Column:
    return _sexagesimal_to_seconds(F.substring_index(_strip_sign(text), ".", 1), "long")


def is_valid_ra(text: Column) -> Column:
    return matches(F.trim(text), RA_PATTERN)


def is_valid_dec(text: Column) -> Column:
    return matches(F.trim(text), DEC_PATTERN)


def ra_degrees(text: Column) -> Column:
    """Convert right ascension ``HH:MM:SS.ss`` to degrees, or null if invalid."""
    time_seconds = _sexagesimal_to_seconds(_strip_sign(text), "double")
    return F.when(is_valid_ra(text), time_seconds / _TIME_SECONDS_PER_DEGREE)


def dec_degrees(text: Column) -> Column:
    """Convert declination ``[+-]DD:MM:SS.s`` to degrees, or null. ``-00:30:00`` keeps its sign."""
    degrees = _sexagesimal_to_seconds(_strip_sign(text), "double") / ARCSEC_PER_DEGREE
    return F.when(
        is_valid_dec(text), F.when(text.contains("-"), 0 - degrees).otherwise(degrees)
    )


def ra_cell(text: Column, size_deg: int) -> Column:
    """Floor a valid right ascension to a multiple of ``size_deg``, without rounding error."""
    cell = integer_divide(_whole_seconds(text), size_deg * _TIME_SECONDS_PER_DEGREE)
    return (cell * size_deg).cast("int")


def dec_cell(text: Column, size_deg: int) -> Column:
    """Floor a valid declination to a multiple of ``size_deg``; +90 falls in the cell below it."""
    arcsec = _whole_seconds(text)
    has_fraction = text.rlike(r"\.0*+[1-9]").cast("long")
    floored = F.when(text.contains("-"), -arcsec - has_fraction).otherwise(
        F.least(arcsec, F.lit(90 * ARCSEC_PER_DEGREE - 1))
    )
    return (F.floor(floored / (size_deg * ARCSEC_PER_DEGREE)) * size_deg).cast("int")


def separation_degrees(
    ra: Column, dec: Column, other_ra: Column, other_dec: Column
) -> Column:
    """Compute angular separation with the haversine formula, which is accurate for small angles."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_product = F.cos(F.radians(dec)) * F.cos(F.radians(other_dec))
    hav_angle = haversine(dec - other_dec) + cos_product * haversine(ra - other_ra)
    return F.degrees(2 * F.atan2(F.sqrt(hav_angle), F.sqrt(F.abs(1 - hav_angle))))


def unit_vector(ra: Column, dec: Column) -> Column:
    """Convert to a unit vector ``(x, y, z)``, avoiding RA wraparound and polar singularities."""
    ra, dec = F.radians(ra), F.radians(dec)
    return F.struct(
        (F.cos(dec) * F.cos(ra)).alias("x"),
        (F.cos(dec) * F.sin(ra)).alias("y"),
        F.sin(dec).alias("z"),
    )


def chord_length(angle_arcsec: float) -> float:
    """Return the Euclidean distance between two unit vectors separated by the given angle."""
    return 2 * math.sin(math.radians(angle_arcsec / ARCSEC_PER_DEGREE) / 2)
