"""Ordered per-key operations that avoid sending all rows of a key to one task.

Each operator splits a key's rows into blocks along the sort order. Rows are sorted only within a
block, and only a summary of one or two rows per block is combined across the whole key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domewatch.functions.times import MINUTE_S, period_start, seconds_between
from domewatch.workspace import truncate_lineage

BLOCK_S = 10 * MINUTE_S
STEPS_PER_BLOCK = 4096


def _preceding_rows_window(keys: Sequence[Column | str], order: Sequence[Column | str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    aggregate: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Add column ``name``: ``aggregate`` of ``value`` over the preceding rows of the same key.

    ``block`` must be non-decreasing in ``order``, and ``aggregate`` must be able to merge its own
    partial results, as ``max``, ``min`` and ``sum`` can. The maximum of a struct that starts with
    the order columns is the previous row, so this can also be used as ``lag``.
    """
    return with_preceding_aggregates(
        df, {name: value}, keys=keys, order=order, block=block, aggregate=aggregate
    )


def with_preceding_aggregates(
    df: DataFrame,
    values: Mapping[str, Column],
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    aggregate: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Apply :func:`with_preceding_aggregate` to several named ``values`` with no extra shuffles."""
    temp_cols = {name: f"_value_{index}" for index, name in enumerate(values)}
    data_rows = df.withColumns(
        {
            "_block": block,
            "_is_row": F.lit(True),
            **{temp_cols[name]: values[name] for name in values},
        }
    )
    preceding_blocks_window = _preceding_rows_window(keys, ["_block"])
    block_prefixes = (
        data_rows.groupBy(*keys, "_block")
        .agg(*(aggregate(col).alias(col) for col in temp_cols.values()))
        .withColumns(
            {
                col: aggregate(col).over(preceding_blocks_window)
                for col in temp_cols.values()
            }
        )
        .withColumn("_is_row", F.lit(False))
    )
    within_block_window = _preceding_rows_window([*keys, "_block"], ["_is_row", *order])
    return (
        data_rows.unionByName(block_prefixes, allowMissingColumns=True)
        .repartition(*keys, "_block")
        .withColumns(
            {
                name: aggregate(col).over(within_block_window)
                for name, col in temp_cols.items()
            }
        )
        .filter("_is_row")
        .drop("_block", "_is_row", *temp_cols.values())
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    block_s: int = BLOCK_S,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its ``time_col``.

    The new struct ``match`` holds that row's time and ``value_cols``, or null if there is no match.
    Ties go to the greatest ``value_cols``, and null keys match each other. Both sides are unioned
    into one timeline, so no row pairs are generated however old the match is. Duplicate left rows
    fall in the same block, so pre-aggregate them into counts if there may be many.
    """
    probes = left.withColumn("_is_left", F.lit(True))
    candidates = right.groupBy(*keys, time_col).agg(
        F.max(F.struct(time_col, *value_cols)).alias("_candidate")
    )
    timeline = with_preceding_aggregate(
        truncate_lineage(probes.unionByName(candidates, allowMissingColumns=True)),
        "match",
        F.col("_candidate"),
        keys=keys,
        order=[time_col, F.asc_nulls_first("_is_left")],
        block=period_start(F.col(time_col), block_s),
    )
    return timeline.filter("_is_left").select(*left.columns, "match")


def collapse_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    step_no: Column,
    peak: Column,
    steps_per_block: int = STEPS_PER_BLOCK,
) -> DataFrame:
    """Collapse each key's maximal runs of consecutive ``step_no`` integers into one row per run.

    Steps must be unique within a key. The result has the keys, ``first_step``, ``last_step``,
    ``n_steps`` and ``peak``, the maximum value of that expression in the run.
    """
    first_step = F.col("first_step")
    last_step = F.col("last_step")

    def merge_adjacent_runs(runs: DataFrame, scope: Column) -> DataFrame:
        cumulative_window = Window.partitionBy(*keys, "_scope").orderBy(first_step)
        return (
            runs.withColumn("_scope", scope)
            .withColumn("_run", last_step - F.sum("n_steps").over(cumulative_window))
            .groupBy(*keys, "_scope", "_run")
            .agg(
                F.min(first_step).alias("first_step"),
                F.max(last_step).alias("last_step"),
                F.sum("n_steps").alias("n_steps"),
                F.max("peak").alias("peak"),
            )
            .drop("_scope", "_run")
        )

    steps = df.select(
        *keys,
        step_no.alias("first_step"),
        step_no.alias("last_step"),
        F.lit(1).alias("n_steps"),
        peak.alias("peak"),
    )
    block_runs = merge_adjacent_runs(steps, F.floor(first_step / steps_per_block))
    # A run that touches neither block boundary is complete, and gets its own window partition.
    is_complete = (first_step % steps_per_block != 0) & (
        (last_step + 1) % steps_per_block != 0
    )
    return merge_adjacent_runs(block_runs, F.when(is_complete, first_step))


def summarise_time_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, block_s: int = BLOCK_S
) -> DataFrame:
    """Return ``n_rows``, ``first_at``, ``last_at`` and ``longest_gap_s`` for each key.

    Gaps are measured between consecutive rows. The longest is zero if all times are equal, and null
    for a single row.
    """

    def merge_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        previous_end = F.lag("last_at").over(
            Window.partitionBy(*group_cols).orderBy("first_at")
        )
        return (
            spans.withColumn("_gap_s", seconds_between(previous_end, F.col("first_at")))
            .groupBy(*group_cols)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.max(F.greatest("longest_gap_s", "_gap_s")).alias("longest_gap_s"),
            )
        )

    timestamp_spans = (
        df.groupBy(*keys, F.col(time_col).alias("first_at"))
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {
                "last_at": F.col("first_at"),
                "longest_gap_s": F.when(F.col("n_rows") > 1, 0.0),
                "_block": period_start(F.col("first_at"), block_s),
            }
        )
    )
    return merge_spans(merge_spans(timestamp_spans, [*keys, "_block"]), keys)


def with_running_offset(
    df: DataFrame, name: str, size_col: str, order: Sequence[str]
) -> DataFrame:
    """Add column ``name``: the sum of ``size_col`` over all preceding rows in ``order``.

    Range partitions serve as blocks, so the sort key's distribution need not be known. Their bounds
    are sampled; materialising the rows keeps them stable across both passes and task retries.
    """
    partitioned = truncate_lineage(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    partition_totals = dict(
        partitioned.groupBy("_range").agg(F.sum(size_col)).collect()
    )
    partition_offsets = [0]
    for partition_id in range(max(partition_totals, default=0)):
        partition_offsets.append(
            partition_offsets[-1] + partition_totals.get(partition_id, 0)
        )
    local_offset = F.coalesce(
        F.sum(size_col).over(_preceding_rows_window(["_range"], order)), F.lit(0)
    )
    return partitioned.withColumn(
        name, F.lit(partition_offsets)[F.col("_range")] + local_offset
    ).drop("_range")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep each key's first ``n`` rows in ``order`` and number them from 1 in column ``place``.

    Spark also applies a filter on ``row_number`` before the shuffle, so each task emits at most
    ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
