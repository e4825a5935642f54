"""URL host and path extraction. Both are empty if the URL is null or has no ``://``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from domewatch.llm.frames import ascii_lower

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path: after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)
