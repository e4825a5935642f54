"""Parse the raw text of host replies into percentages, severity bands and display cells.

Unparseable text yields null, never a number that could be mistaken for a measurement.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions.exact import integer_divide, to_wide_decimal
from domewatch.functions.text import (
    regexp_extract_or_null,
    first_line_containing,
    second_line,
)

DEFAULT_INTERVAL_S = 5

# Exclusive lower bounds of the low, medium and high bands; any other percentage is idle.
CPU_THRESHOLDS = (10, 50, 90)
MEMORY_THRESHOLDS = (20, 50, 75)

# Format and width of a host's cell in the monitor display.
CELL_FORMAT = "CPU %3d%% MEM %3d%%"
CELL_WIDTH = 17

# Match the CPU summary line of `top` and its idle percentage.
_CPU_LINE_MARKER = "%Cpu(s):"
_CPU_IDLE_PATTERN = r",\s*([0-9.]+)%* id"

_INT_MAX = 2**31 - 1
_LONG_MAX = 2**63 - 1


def reply_deadline(interval_s: int) -> int:
    """Return the reply timeout in seconds: the refresh interval minus one, but at least one."""
    if interval_s < 1:
        raise ValueError("interval_s must be at least 1")
    return max(interval_s - 1, 1)


def is_timely(interval_s: int = DEFAULT_INTERVAL_S) -> Column:
    """Return whether the reply arrived before the deadline, or null if there was no reply."""
    return F.col("latency_s") < reply_deadline(interval_s)


def filter_timely_samples(
    samples: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Keep the samples whose reply arrived before the deadline."""
    return samples.filter(is_timely(interval_s))


def parse_memory(df: DataFrame, col: str = "free_text") -> DataFrame:
    """Add ``total_mib`` and ``used_mib`` from tokens 2 and 3 of the second line of ``free -m``."""

    def extract_number(token_index: int) -> Column:
        pattern = r"\A\s*+" + r"\S++\s++" * token_index + r"(\d++)(?!\S)"
        return regexp_extract_or_null(F.col("_line"), pattern).try_cast("long")

    return (
        df.withColumn("_line", second_line(F.col(col)))
        .withColumns({"total_mib": extract_number(1), "used_mib": extract_number(2)})
        .drop("_line")
    )


def memory_percent(
    df: DataFrame, used_col: str = "used_mib", total_col: str = "total_mib"
) -> DataFrame:
    """Add ``mem_pct``, truncated using integer arithmetic; doubles would give 28 for 29 of 100."""
    used_mib = F.col(used_col)
    total_mib = F.col(total_col)
    percent = (
        F.when(total_mib == 0, None)
        .when(
            used_mib <= _LONG_MAX // 100,
            integer_divide(used_mib.cast("long") * 100, total_mib),
        )
        .when(
            integer_divide(used_mib, total_mib) <= _INT_MAX,
            integer_divide(to_wide_decimal(used_mib) * 100, total_mib),
        )
    )
    return df.withColumn("mem_pct", percent.try_cast("int"))


def cpu_percent(df: DataFrame, col: str = "top_text") -> DataFrame:
    """Add ``cpu_pct``: 100 minus the idle percentage from ``top -bn1``, rounded half to even."""
    idle_text = F.col("_figure")
    idle_pct = F.col("_idle")
    last_idle_match = regexp_extract_or_null(
        first_line_containing(F.col(col), _CPU_LINE_MARKER),
        rf"(?s)\A.*{_CPU_IDLE_PATTERN}",
    )
    # After the first decimal place, rounding depends only on whether any digit is non-zero. Collapse
    # those digits into one so that a value beyond double precision is not mistaken for an exact tie.
    shortened_text = F.regexp_replace(idle_text, r"(\.\d)0*+[1-9]\d*+\z", r"$1\1")
    return (
        df.withColumn("_figure", last_idle_match)
        .withColumn(
            "_idle",
            F.when(F.length(idle_text) < 16, idle_text)
            .otherwise(shortened_text)
            .try_cast("double"),
        )
        .withColumn(
            "cpu_pct", F.when(idle_pct <= 100, 100 - F.rint(idle_pct)).cast("int")
        )
        .drop("_figure", "_idle")
    )


def with_percentages(samples: DataFrame) -> DataFrame:
    """Add ``cpu_pct`` and ``mem_pct`` from the raw command output of a poll."""
    return cpu_percent(memory_percent(parse_memory(samples))).drop(
        "total_mib", "used_mib"
    )


def severity_band(percent: Column, thresholds: Sequence[int]) -> Column:
    """Map a percentage to its severity band, preserving nulls."""
    low, medium, high = thresholds
    return (
        F.when(percent > high, "high")
        .when(percent > medium, "medium")
        .when(percent > low, "low")
        .when(percent.isNotNull(), "idle")
    )


def with_cpu_band(
    df: DataFrame, thresholds: Sequence[int] = CPU_THRESHOLDS
) -> DataFrame:
    """Add ``cpu_band`` from ``cpu_pct``."""
    return df.withColumn("cpu_band", severity_band(F.col("cpu_pct"), thresholds))


def with_memory_band(
    df: DataFrame, thresholds: Sequence[int] = MEMORY_THRESHOLDS
) -> DataFrame:
    """Add ``mem_band`` from ``mem_pct``."""
    return df.withColumn("mem_band", severity_band(F.col("mem_pct"), thresholds))


def with_bands(df: DataFrame) -> DataFrame:
    return with_memory_band(with_cpu_band(df))


def format_usage(
    df: DataFrame, cpu_col: str = "cpu_pct", mem_col: str = "mem_pct"
) -> DataFrame:
    """Add the display ``cell``, which is null if either percentage is null."""
    both_non_null = F.col(cpu_col).isNotNull() & F.col(mem_col).isNotNull()
    return df.withColumn(
        "cell", F.when(both_non_null, F.format_string(CELL_FORMAT, cpu_col, mem_col))
    )


def parse_usage(df: DataFrame, col: str = "cell") -> DataFrame:
    """Extract each metric's text and percentage from a cell, or nulls if missing or truncated."""
    for metric in ("cpu", "mem"):
        text_col = f"{metric}_text"
        df = df.withColumn(
            text_col,
            regexp_extract_or_null(F.col(col), rf"{metric.upper()}\s++\d++%", 0),
        )
        df = df.withColumn(
            f"{metric}_pct", F.regexp_extract(text_col, r"\d++", 0).try_cast("int")
        )
    return df
