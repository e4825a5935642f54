"""Streaming host monitoring jobs over polls or short replies."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions.times import (
    floor_to_multiple,
    from_epoch_seconds,
    period_start,
)
from domewatch.operators import monitor, readings
from domewatch.operators.readings import DEFAULT_INTERVAL_S
from domewatch.schemas import HOST_KEY
from domewatch.sources.change_log import ChangeLog
from domewatch.streaming.job import (
    PERIOD_S,
    StreamJob,
    batch_number_column,
    bucket,
    cached,
    create_upsert_job,
    create_changelog_job,
    period,
    pin_settings,
    get_table_path,
)

_SAMPLE_ORDER_COLUMNS = ("ts", "sample_id")
_READING_SCHEMA = (
    "ts timestamp_ntz, sample_id bigint, cpu_pct int, mem_pct int, period string"
)
_CELLS_SCHEMA = f"cluster_id bigint, tick timestamp_ntz, position bigint, host string, {_READING_SCHEMA}"
_REPLIES_SCHEMA = f"cluster_id bigint, host string, tick_s bigint, {_READING_SCHEMA}"
_STATUS_LINE_SCHEMA = (
    "cluster_id bigint, tick timestamp_ntz, status_line string, batch_no bigint"
)
_LOADS_SCHEMA = """
    cluster_id bigint, slice_s bigint, sample_id bigint, cpu_pct int, mem_pct int, period string
"""
_WINDOWS_SCHEMA = """
    cluster_id bigint, window_start timestamp_ntz, n_samples bigint, avg_cpu double, max_mem int,
    batch_no bigint, period string
"""


def usage_stream(
    samples: DataFrame,
    roster: DataFrame,
    target: str,
    interval_s: int = DEFAULT_INTERVAL_S,
    period_s: int = PERIOD_S,
) -> StreamJob:
    """Maintain usage and severity bands per roster entry for each tick where a roster host replied.

    Each batch writes cells for its ticks from its own samples only. On read, the version with the
    latest sample wins and empty cells rank last, so a batch never needs to read stored rows.
    """
    spark = samples.sparkSession
    pin_settings(spark, target, interval_s=interval_s, period_s=period_s)
    cell_key = ("cluster_id", "tick", "position", "host")
    cells_log = ChangeLog(
        spark, get_table_path(target), _CELLS_SCHEMA, cell_key, _SAMPLE_ORDER_COLUMNS
    )
    roster_entries = roster.select(*HOST_KEY, "position")

    def write_batch(batch: DataFrame, _: int) -> None:
        roster_readings = batch.join(roster_entries, [*HOST_KEY], "left_semi")
        snapshot = monitor.get_latest_per_tick(roster_readings, interval_s)
        filled = monitor.fill_missing_hosts(snapshot, roster_entries, interval_s)
        cells_log.append(
            filled.select(
                "*",
                monitor.tick_timestamp(),
                period(monitor.tick_timestamp(), period_s),
            )
        )

    def read() -> DataFrame:
        is_answered = F.col("sample_id").isNotNull().alias("answered")
        usage = cells_log.read().select(*cell_key, is_answered, "cpu_pct", "mem_pct")
        return readings.with_bands(usage)

    timely_readings = monitor.get_timely_readings(samples, interval_s)
    return create_changelog_job(timely_readings, target, write_batch, read, [cells_log])


def status_line_stream(
    replies: DataFrame,
    roster: DataFrame,
    target: str,
    interval_s: int = DEFAULT_INTERVAL_S,
    period_s: int = PERIOD_S,
) -> StreamJob:
    """Maintain a status line per cluster and tick with any reply, even an empty or non-roster one.

    The ``current`` table holds the line for each cluster's latest tick, flagged ``is_current`` on
    read. A late reply updates the line for its own tick and never replaces a newer one.
    """
    spark = replies.sparkSession
    tick_key = ["cluster_id", "tick_s"]
    pin_settings(spark, target, interval_s=interval_s, period_s=period_s)
    replies_log = ChangeLog(
        spark,
        f"{target}/replies",
        _REPLIES_SCHEMA,
        [*HOST_KEY, "tick_s"],
        _SAMPLE_ORDER_COLUMNS,
    )
    lines_log = ChangeLog(
        spark,
        get_table_path(target),
        f"{_STATUS_LINE_SCHEMA}, period string",
        ["cluster_id", "tick"],
        ["batch_no"],
    )
    current_log = ChangeLog(
        spark,
        f"{target}/current",
        f"{_STATUS_LINE_SCHEMA}, bucket bigint",
        ["cluster_id"],
        ["tick", "batch_no"],
    )
    partition_col = period(monitor.tick_timestamp(), period_s)

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        replies_log.append(
            monitor.reply_snapshot(batch, interval_s).select("*", partition_col)
        )
        ticks = batch.select(
            "cluster_id", monitor.sample_tick_seconds(interval_s)
        ).distinct()
        stored = _read_versions_in_range(replies_log, ticks, "tick_s", period_s).join(
            ticks, tick_key, "left_semi"
        )
        spans = monitor.get_single_tick_spans(ticks)
        cells = monitor.fill_missing_hosts(
            replies_log.current(stored), roster, interval_s, spans
        )
        status_lines = monitor.status_line(cells.select("*", monitor.tick_timestamp()))
        with cached(status_lines.select("*", batch_number_column(batch_no))) as updates:
            lines_log.append(updates.select("*", period(F.col("tick"), period_s)))
            current_log.append(
                current_log.current(updates.select("*", bucket(["cluster_id"])))
            )

    def read() -> DataFrame:
        line_columns = ["cluster_id", "tick", "status_line"]
        current_lines = current_log.read().select(
            *line_columns, F.lit(True).alias("is_current")
        )
        return (
            lines_log.read()
            .select(line_columns)
            .join(current_lines, line_columns, "left")
            .fillna(False)
        )

    return create_changelog_job(
        replies, target, write_batch, read, [replies_log, lines_log, current_log]
    )


def latest_status_stream(
    samples: DataFrame, target: str, interval_s: int = DEFAULT_INTERVAL_S
) -> StreamJob:
    """Maintain each host's latest timely reading. State is one small row per host."""
    pin_settings(samples.sparkSession, target, interval_s=interval_s)
    return create_upsert_job(
        monitor.latest_status(samples, interval_s), target, HOST_KEY
    )


def sliding_load_stream(
    samples: DataFrame,
    target: str,
    interval_s: int = DEFAULT_INTERVAL_S,
    period_s: int = PERIOD_S,
    window_s: int = 60,
    slide_s: int = 15,
) -> StreamJob:
    """Maintain each cluster's mean CPU and peak memory usage over sliding windows.

    Readings are stored by slice, the longest fixed interval that never crosses a window boundary.
    Each batch recomputes the affected windows from the stored readings in their slices.
    """
    if not 0 < slide_s <= window_s:
        raise ValueError("slide_s must be positive, and at most window_s")
    spark = samples.sparkSession
    slice_key = ["cluster_id", "slice_s"]
    window_settings = {"window_s": window_s, "slide_s": slide_s}
    pin_settings(
        spark, target, interval_s=interval_s, period_s=period_s, **window_settings
    )
    readings_log = ChangeLog(
        spark, f"{target}/readings", _LOADS_SCHEMA, [*slice_key, "sample_id"]
    )
    window_key = ["cluster_id", "window_start"]
    windows_log = ChangeLog(
        spark, get_table_path(target), _WINDOWS_SCHEMA, window_key, ["batch_no"]
    )
    slice_s = math.gcd(window_s, slide_s)
    start = F.col("start_s")

    def explode_sequence(first: Column, last: Column, step_s: int) -> Column:
        return F.explode(F.sequence(first, last, F.lit(step_s)))

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        readings_log.append(
            batch.select("*", period(from_epoch_seconds(F.col("slice_s")), period_s))
        )
        first_start = floor_to_multiple(F.col("slice_s") - window_s, slide_s) + slide_s
        window_starts = explode_sequence(first_start, F.col("slice_s"), slide_s).alias(
            "start_s"
        )
        window_slices = (
            batch.select("cluster_id", window_starts)
            .distinct()
            .withColumn(
                "slice_s", explode_sequence(start, start + window_s - slice_s, slice_s)
            )
        )
        stored = _read_versions_in_range(
            readings_log, window_slices, "slice_s", period_s
        ).join(window_slices, slice_key, "left_semi")
        totals = _aggregate_window_totals(readings_log.current(stored), window_slices)
        partition_col = period(F.col("window_start"), period_s)
        windows_log.append(
            totals.select("*", batch_number_column(batch_no), partition_col)
        )

    sliced_readings = monitor.get_timely_readings(samples, interval_s).select(
        "cluster_id",
        period_start(F.col("ts"), slice_s).alias("slice_s"),
        *readings_log.schema.names[2:-1],
    )
    return create_changelog_job(
        sliced_readings,
        target,
        write_batch,
        lambda: windows_log.read().drop("batch_no", "period"),
        [readings_log, windows_log],
    )


def _read_versions_in_range(
    log: ChangeLog, keys_df: DataFrame, epoch_col: str, period_s: int
) -> DataFrame:
    """Read the versions in the partitions and time range of ``keys_df``, pruning other files."""
    partition_col = period(from_epoch_seconds(F.col(epoch_col)), period_s)
    partitions, min_s, max_s = keys_df.agg(
        F.collect_set(partition_col), F.min(epoch_col), F.max(epoch_col)
    ).first()
    return log.versions.read(partitions).filter(F.col(epoch_col).between(min_s, max_s))


def _aggregate_window_totals(
    sliced_readings: DataFrame, window_slices: DataFrame
) -> DataFrame:
    return (
        sliced_readings.groupBy("cluster_id", "slice_s")
        .agg(
            F.count("*").alias("n_samples"),
            F.count("cpu_pct").alias("n_cpu"),
            F.sum("cpu_pct").alias("total_cpu"),
            F.max("mem_pct").alias("max_mem"),
        )
        .join(window_slices, ["cluster_id", "slice_s"])
        .groupBy(
            "cluster_id", from_epoch_seconds(F.col("start_s")).alias("window_start")
        )
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.try_divide(F.sum("total_cpu"), F.sum("n_cpu")).alias("avg_cpu"),
            F.max("max_mem").alias("max_mem"),
        )
    )
