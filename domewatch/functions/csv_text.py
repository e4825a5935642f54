"""Validation and parsing of delivered CSV lines. Quotes in quoted fields are backslash-escaped.

The patterns use possessive quantifiers, so Java matches fields of any length without recursion.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from domewatch.functions.text import matches
from domewatch.schemas import OBSERVATION_COLUMNS, RAW_OBSERVATIONS

# Spark's CSV parser fails on a line with more fields than this, even if they would be dropped.
_PARSER_MAX_FIELDS = 20_480

N_FIELDS = len(OBSERVATION_COLUMNS)
HEADER_LINE = ",".join(OBSERVATION_COLUMNS)

QUOTED_CONTENT_PATTERN = r'(?:[^"\\]++|\\(?s:.))*+'
_QUOTED_FIELD_PATTERN = f'"{QUOTED_CONTENT_PATTERN}"'
VALID_FIELD_PATTERN = f'(?>{_QUOTED_FIELD_PATTERN}|[^,"]*+)'
_LENIENT_FIELD_PATTERN = f'(?>{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+'
_NON_EMPTY_LOOKAHEAD = r'(?!(?:"")?(?:,|\z))'


def is_complete_record(line: Column, required_columns: Collection[str] = ()) -> Column:
    """Check that the line has one well-formed field per column and no empty required columns."""
    field_patterns = (
        _NON_EMPTY_LOOKAHEAD * (name in required_columns) + VALID_FIELD_PATTERN
        for name in OBSERVATION_COLUMNS
    )
    return matches(line, ",".join(field_patterns))


def field_count(line: Column) -> Column:
    """Return the number of fields, or null if the line is not properly quoted."""
    n_separators = F.length(
        F.regexp_replace(line, f'{_QUOTED_FIELD_PATTERN}|[^,"]++', "")
    )
    return F.when(
        matches(line, f"{VALID_FIELD_PATTERN}(?:,{VALID_FIELD_PATTERN})*+"),
        n_separators + 1,
    )


def parse_record(line: Column, schema: StructType | str = RAW_OBSERVATIONS) -> Column:
    """Bind a line's fields to the columns of ``schema``, however many surplus fields it has."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    truncated_line = F.regexp_replace(
        line, rf"(?s)\A((?:{_LENIENT_FIELD_PATTERN},){{{len(struct_type)}}}).*", "$1"
    )
    safe_line = F.when(F.octet_length(line) < _PARSER_MAX_FIELDS, line).otherwise(
        truncated_line
    )
    return F.from_csv(safe_line, struct_type.toDDL())
