"""Row ID generation, type casting and derived columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions import sky, values
from domewatch.schemas import NUMERIC_COLUMNS


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, blocking predicate pushdown through their expressions.

    Spark pushes a filter through a projection by inlining the expression at every reference,
    which repeats expensive parsing. Filters on a generator's output are not pushed down.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, F.inline(F.array(computed)))


def add_row_id(df: DataFrame, name: str = "oid", start: int = 0) -> DataFrame:
    """Add a unique ID greater than or equal to ``start`` without a shuffle.

    IDs are not consecutive and depend on the input partitioning, so materialize them before reuse.
    """
    return df.withColumn(name, F.monotonically_increasing_id() + start)


def parse_floats(
    df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS, dtype: str = "float"
) -> DataFrame:
    """Cast string columns to ``dtype``. Non-numeric values become null, even in ANSI mode."""
    return df.withColumns({name: F.col(name).try_cast(dtype) for name in cols})


def with_degrees(observations: DataFrame) -> DataFrame:
    """Add ``ra_deg`` and ``dec_deg``, each null if its source coordinate is invalid."""
    return observations.withColumns(
        {
            "ra_deg": sky.ra_degrees(F.col("right_ascension")),
            "dec_deg": sky.dec_degrees(F.col("declination")),
        }
    )


def with_typed_columns(observations: DataFrame) -> DataFrame:
    """Add parsed timestamp, date and degree columns, and cast the measurements to double."""
    return with_degrees(
        observations.withColumns(
            {
                "observed_at": values.try_parse_timestamp(F.col("obs_timestamp")),
                "template_at": values.try_parse_timestamp(F.col("template_start")),
                "released_on": values.try_parse_date(F.col("release_date")),
                **{
                    name: values.try_parse_number(F.col(name))
                    for name in NUMERIC_COLUMNS
                },
            }
        )
    )


def with_month(observations: DataFrame) -> DataFrame:
    """Add ``obs_month``, the partition column for stored archives."""
    return observations.withColumn(
        "obs_month", values.month_label(F.col("obs_timestamp"))
    )
