"""Data quality checks for the raw archive, and reconciliation of load outputs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions.text import is_blank, word
from domewatch.functions.times import DAY_S, exact_epoch_seconds
from domewatch.functions.values import is_finite, try_parse_number
from domewatch.operators.columns import with_typed_columns
from domewatch.operators.skew import skew_join
from domewatch.schemas import NUMERIC_COLUMNS
from domewatch.sources.tables import create_dataframe
from domewatch.workspace import truncate_lineage

UNIX_EPOCH_MJD = 40_587
MJD_TOLERANCE_S = 2
# Elevations are recorded in whole degrees, which alone can shift the airmass by a few percent.
AIRMASS_TOLERANCE = 0.1

_CELL_SCHEMA = "column_name string, text string, n int"


def float_parse_audit(
    df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Report the values and precision lost by casting each string column to a 32-bit float."""
    text, float_value = F.col("text"), F.col("single")
    finite_value = F.when(is_finite(float_value), float_value)
    parsed = _unpivot_columns(df, cols).withColumn("single", text.try_cast("float"))
    return parsed.groupBy("column_name").agg(
        _count_where(text.isNull()).alias("n_null"),
        _count_where(is_blank(text)).alias("n_blank"),
        _count_where(is_finite(float_value)).alias("n_finite"),
        _count_where(~is_finite(float_value)).alias("n_nonfinite"),
        _count_where(float_value.isNull() & ~is_blank(text)).alias("n_bad"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.max(F.abs(finite_value.cast("double") - text.try_cast("double"))).alias(
            "max_error"
        ),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank and exact distinct counts, maximum length and mode."""
    text = F.col("text")
    frequencies = (
        _unpivot_columns(df, df.columns)
        .groupBy("column_name", "text")
        .agg(F.sum("n").alias("n"))
    )
    most_frequent = F.min(
        F.when(text.isNotNull(), F.struct((-F.col("n")).alias("rank"), text))
    )
    return frequencies.groupBy("column_name").agg(
        _count_where(text.isNull()).alias("n_null"),
        _count_where(is_blank(text)).alias("n_blank"),
        F.count(text).alias("n_distinct"),
        F.max(F.length(text)).alias("max_length"),
        most_frequent["text"].alias("top_value"),
        F.coalesce(-most_frequent["rank"], F.lit(0)).alias("top_count"),
    )


def _unpivot_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot ``cols`` into one row per value, each with a weight ``n`` of 1.

    A zero-weight placeholder row per column ensures that every column appears even for empty input.
    """
    unpivoted = df.unpivot([], list(cols), "column_name", "text").withColumn(
        "n", F.lit(1)
    )
    return unpivoted.union(
        create_dataframe(df.sparkSession, [(c, None, 0) for c in cols], _CELL_SCHEMA)
    )


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def find_key_conflicts(df: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Return the row count, distinct version count and differing columns of each duplicate key.

    Duplicate keys are found from the key column alone, and only their rows are compared.
    """
    non_key_cols = [name for name in df.columns if name != key]
    keyed_rows = df.filter(F.col(key).isNotNull())
    duplicate_keys = truncate_lineage(
        keyed_rows.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    versions = (
        skew_join(keyed_rows, duplicate_keys, [key], "left_semi")
        .groupBy(*df.columns)
        .count()
    )

    def name_if_differing(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    return versions.groupBy(key).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.concat_ws(",", *map(name_if_differing, non_key_cols)).alias(
            "differing_columns"
        ),
    )


def find_inconsistent_frames(observations: DataFrame) -> DataFrame:
    """Return one row per frame and cross-field validation ``rule`` that it violates.

    The Julian day must agree with the start time, and the airmass with the mount's elevation.
    Negative numbers are sentinels for unmeasured values and never cause a violation.
    """
    observed_at = F.col("observed_at")
    mjd, airmass, min_wavelength, max_wavelength = (
        F.when(F.col(name) >= 0, F.col(name))
        for name in ("obs_mjd", "airmass", "filter_lambda_min", "filter_lambda_max")
    )
    diff_days = (
        mjd - UNIX_EPOCH_MJD - exact_epoch_seconds(observed_at).cast("double") / DAY_S
    )
    elevation = F.radians(try_parse_number(word(F.col("position"), 2)))
    violation_conditions = {
        "mjd_disagrees": F.abs(diff_days) * DAY_S > MJD_TOLERANCE_S,
        "airmass_disagrees": F.abs(airmass * F.sin(elevation) - 1) > AIRMASS_TOLERANCE,
        "released_early": F.col("released_on") < observed_at.cast("date"),
        "template_starts_late": F.col("template_at") > observed_at,
        "filter_limits_swapped": min_wavelength > max_wavelength,
    }
    violated_rules = F.array(
        *(F.when(condition, rule) for rule, condition in violation_conditions.items())
    )
    return (
        with_typed_columns(observations)
        .select(
            "dataset_id",
            "instrument",
            "observed_at",
            F.explode(violated_rules).alias("rule"),
        )
        .dropna(subset=["rule"])
    )


def reconcile_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct IDs, missing IDs and non-null numeric values in each named load output.

    Only IDs and small counts are shuffled, once for all outputs.
    """
    n_numeric = sum(F.col(name).isNotNull().cast("int") for name in NUMERIC_COLUMNS)
    indexes = range(len(outputs))
    tagged_dfs = [
        df.select(F.lit(index).alias("output"), "oid", n_numeric.alias("n_numeric"))
        for index, df in enumerate(outputs.values())
    ]
    counts_per_id = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("oid")
        .agg(
            *(F.count_if(F.col("output") == i).alias(f"rows_{i}") for i in indexes),
            *(
                F.sum(F.when(F.col("output") == i, F.col("n_numeric"))).alias(
                    f"numeric_{i}"
                )
                for i in indexes
            ),
        )
    )

    def build_output_metrics(index: int, name: str) -> Column:
        row_count = F.col(f"rows_{index}")
        has_id = F.col("oid").isNotNull()
        return F.struct(
            F.lit(name).alias("output_name"),
            F.zeroifnull(F.sum(row_count)).alias("n_rows"),
            F.count_if(has_id & (row_count > 0)).alias("n_oids"),
            F.count_if(has_id & (row_count == 0)).alias("n_missing"),
            F.zeroifnull(F.sum(f"numeric_{index}")).alias("n_numeric"),
        )

    summary = counts_per_id.agg(
        F.array(*map(build_output_metrics, indexes, outputs)).alias("outputs")
    )
    return summary.select(F.inline("outputs"))


def count_staged_rows_per_file(staged: DataFrame, files: DataFrame) -> DataFrame:
    """Count staged rows, and those with a globally unique ID, for each ``file_no`` in ``files``."""
    row_counts = staged.groupBy("file_no").agg(F.count("*").alias("n_rows"))
    unique_id_counts = (
        staged.groupBy("oid")
        .agg(F.count("*").alias("n_holders"), F.min("file_no").alias("file_no"))
        .filter(F.col("n_holders") == 1)
        .groupBy("file_no")
        .agg(F.count("*").alias("n_unique_oids"))
    )
    file_metrics = row_counts.join(unique_id_counts, "file_no", "left")
    return files.distinct().join(file_metrics, "file_no", "left").fillna(0)
