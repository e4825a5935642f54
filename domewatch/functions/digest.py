"""Row hashing, for comparing wide rows without shuffling them."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# These bytes never occur in UTF-8, so different rows cannot concatenate to the same string.
_SEPARATOR = b"\xff"
_NULL_SENTINEL = b"\xfe"


def row_digest(columns: Iterable[str], empty_is_null: bool = False) -> Column:
    """Return the 32-byte SHA-256 hash of the given string columns, for row equality checks."""
    null_marker = F.lit(b"" if empty_is_null else _NULL_SENTINEL).cast("string")
    fields = (F.coalesce(name, null_marker) for name in columns)
    concatenated = F.call_function(
        "concat_ws", F.lit(_SEPARATOR).cast("string"), *fields
    )
    return F.unhex(F.sha2(concatenated, 256))
