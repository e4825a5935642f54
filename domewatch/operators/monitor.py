"""Host monitoring reports with one row per roster entry and cluster tick.

A tick is a sample's timestamp floored to the refresh interval. It is represented internally as
epoch seconds in ``tick_s`` and converted to the ``tick`` timestamp only for output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domewatch.functions.times import (
    floor_to_multiple,
    from_epoch_seconds,
    period_start,
)
from domewatch.operators import readings
from domewatch.operators.readings import DEFAULT_INTERVAL_S
from domewatch.operators.roster import get_distinct_hosts
from domewatch.operators.skew import get_shuffle_partition_count, skew_join
from domewatch.schemas import HOST_KEY
from domewatch.workspace import truncate_lineage

# A cluster with no samples for longer than this is treated as unmonitored, not unresponsive.
MAX_GAP_S = 300

ROSTER_ENTRIES_PER_CHUNK = 16
MAX_SHARDS = 4096
MAX_BROADCAST_CLUSTERS = 1_000_000


def sample_tick_seconds(interval_s: int) -> Column:
    return period_start(F.col("ts"), interval_s).alias("tick_s")


def tick_timestamp() -> Column:
    return from_epoch_seconds(F.col("tick_s")).alias("tick")


def latest_reading() -> Column:
    """Aggregate to a struct of the latest sample's ``ts``, ``sample_id`` and usage percentages."""
    return F.max(F.struct("ts", "sample_id", "cpu_pct", "mem_pct"))


def get_timely_readings(
    samples: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Return on-time samples, replacing the large raw text columns with parsed percentages."""
    timely_readings = readings.with_percentages(
        readings.filter_timely_samples(samples, interval_s)
    )
    return timely_readings.drop("free_text", "top_text")


def latest_status(
    samples: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Return each host's latest on-time reading with severity bands. Supports streaming input."""
    return readings.with_bands(
        get_timely_readings(samples, interval_s)
        .groupBy(*HOST_KEY)
        .agg(latest_reading().alias("newest"))
        .select(
            *HOST_KEY,
            "newest.sample_id",
            "newest.ts",
            "newest.cpu_pct",
            "newest.mem_pct",
        )
    )


def tick_snapshot(
    samples: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Return the latest on-time sample per host and tick, even if it failed to parse."""
    return get_latest_per_tick(get_timely_readings(samples, interval_s), interval_s)


def reply_snapshot(
    replies: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Build a :func:`tick_snapshot` from short host replies, skipping blank (timed-out) ones."""
    received = replies.filter(F.col("reply_text").rlike(r"\S"))
    parsed = readings.parse_usage(received, "reply_text").withColumnRenamed(
        "reply_id", "sample_id"
    )
    return get_latest_per_tick(parsed, interval_s)


def get_latest_per_tick(parsed_samples: DataFrame, interval_s: int) -> DataFrame:
    return (
        parsed_samples.groupBy(*HOST_KEY, sample_tick_seconds(interval_s))
        .agg(latest_reading().alias("reading"))
        .select(*HOST_KEY, "tick_s", "reading.*")
    )


def get_monitored_spans(
    samples: DataFrame, interval_s: int = DEFAULT_INTERVAL_S, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Return each cluster's monitored spans, covering sampled ticks and short gaps between them.

    There is one span from ``first_s`` to ``last_s`` per cluster and time bucket. ``ends_watch``
    marks the end of continuous monitoring. Buckets are no longer than ``max_gap_s``, so only their
    first and last samples matter, and even the largest cluster yields a few hundred rows per day.
    """
    first_s = F.col("first_s")
    last_s = F.col("last_s")
    next_s = F.col("next_s")
    is_contiguous = F.coalesce(
        next_s - last_s <= max(max_gap_s, interval_s), F.lit(False)
    )
    return (
        samples.select("cluster_id", sample_tick_seconds(interval_s))
        .groupBy("cluster_id", floor_to_multiple(F.col("tick_s"), max_gap_s))
        .agg(F.min("tick_s").alias("first_s"), F.max("tick_s").alias("last_s"))
        .withColumn(
            "next_s",
            F.lead(first_s).over(Window.partitionBy("cluster_id").orderBy(first_s)),
        )
        .select(
            "cluster_id",
            first_s,
            F.when(is_contiguous, next_s - interval_s)
            .otherwise(last_s)
            .alias("last_s"),
            (~is_contiguous).alias("ends_watch"),
        )
    )


def get_single_tick_spans(snapshot: DataFrame) -> DataFrame:
    """Return a single-tick span for each distinct cluster and tick in the snapshot."""
    ticks = snapshot.select("cluster_id", "tick_s").distinct()
    return ticks.selectExpr("cluster_id", "tick_s AS first_s", "tick_s AS last_s")


def explode_span_ticks(interval_s: int) -> Column:
    """Generate one row per tick from ``first_s`` to ``last_s``, inclusive."""
    return F.explode(F.sequence("first_s", "last_s", F.lit(interval_s)))


def expand_spans(
    roster_entries: DataFrame, spans: DataFrame, interval_s: int
) -> DataFrame:
    """Repeat each roster entry for every ``tick_s`` in its cluster's spans.

    A large cluster's roster is split into shards that are expanded in parallel. Spans are
    replicated once per shard, so small clusters need no replication.
    """
    shard = F.pmod(
        F.xxhash64(F.floor(F.col("position") / ROSTER_ENTRIES_PER_CHUNK)),
        F.lit(MAX_SHARDS),
    )
    n_partitions = get_shuffle_partition_count(spans)
    shard_key = ["cluster_id", "_shard"]
    # Repartition both sides of the join, since Spark may broadcast either one.
    sharded_roster = roster_entries.withColumn("_shard", shard).repartition(
        n_partitions, *shard_key
    )
    return (
        spans.join(sharded_roster.select(*shard_key).distinct(), "cluster_id")
        .repartition(n_partitions, *shard_key)
        .join(sharded_roster, shard_key)
        .withColumn("tick_s", explode_span_ticks(interval_s))
        .drop("_shard")
    )


def fill_missing_hosts(
    snapshot: DataFrame,
    roster: DataFrame,
    interval_s: int = DEFAULT_INTERVAL_S,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Return one row per roster entry and tick, with ``answered`` false if there is no reading.

    Ticks come from ``spans`` if provided, otherwise from the cluster's ticks in the snapshot.
    Missing readings are not forward-filled, and hosts not in the roster are excluded.
    """
    spans = get_single_tick_spans(snapshot) if spans is None else spans
    grid = expand_spans(roster, spans, interval_s).select(
        *HOST_KEY, "tick_s", "position"
    )
    return grid.join(snapshot, [*HOST_KEY, "tick_s"], "left").withColumn(
        "answered", F.col("sample_id").isNotNull()
    )


def usage_report(
    samples: DataFrame, roster: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Return usage percentages and severity bands for each roster entry and monitored tick."""
    snapshot = tick_snapshot(samples, interval_s)
    spans = get_monitored_spans(samples, interval_s)
    return _select_cells_with_bands(
        fill_missing_hosts(snapshot, roster, interval_s, spans)
    )


def reply_report(
    replies: DataFrame, roster: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Build a :func:`usage_report` from short host replies."""
    snapshot = reply_snapshot(replies, interval_s)
    spans = get_monitored_spans(replies, interval_s)
    return _select_cells_with_bands(
        fill_missing_hosts(snapshot, roster, interval_s, spans)
    )


def _select_cells_with_bands(cells: DataFrame) -> DataFrame:
    output_cols = ("position", "host", "answered", "cpu_pct", "mem_pct")
    return readings.with_bands(
        cells.select("cluster_id", tick_timestamp(), *output_cols)
    )


def status_line(report: DataFrame) -> DataFrame:
    """Format one status line per cluster and tick, with fixed-width cells in roster order.

    Cells with unknown usage are blank. Each group collects only one line's cells, so its size is
    bounded by the length of that line.
    """
    cell = F.coalesce("cell", F.lit(" " * readings.CELL_WIDTH)).alias("cell")
    sorted_cells = F.sort_array(F.collect_list(F.struct("position", cell)))["cell"]
    line = F.concat(F.lit("| "), F.array_join(sorted_cells, " | "), F.lit(" |")).alias(
        "status_line"
    )
    return readings.format_usage(report).groupBy("cluster_id", "tick").agg(line)


def get_latest_status_lines(
    samples: DataFrame, roster: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Return the status line for each cluster's latest tick.

    Finding that tick reads only ``cluster_id`` and ``ts``. Samples from other ticks are filtered
    out before parsing, unless there are too many clusters to broadcast.
    """
    ticks = samples.select("cluster_id", sample_tick_seconds(interval_s))
    latest_ticks = truncate_lineage(
        ticks.groupBy("cluster_id").agg(F.max("tick_s").alias("tick_s"))
    )
    if latest_ticks.count() <= MAX_BROADCAST_CLUSTERS:
        samples_with_tick = samples.select("*", sample_tick_seconds(interval_s))
        samples = samples_with_tick.join(
            F.broadcast(latest_ticks), latest_ticks.columns, "left_semi"
        ).drop("tick_s")
    snapshot = tick_snapshot(samples, interval_s)
    cells = fill_missing_hosts(
        snapshot, roster, interval_s, get_single_tick_spans(latest_ticks)
    )
    return status_line(cells.select("*", tick_timestamp()))


def latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest status line for each cluster."""
    latest = F.max(F.struct("tick", "status_line")).alias("newest")
    return lines.groupBy("cluster_id").agg(latest).select("cluster_id", "newest.*")


def validate_samples(
    samples: DataFrame, roster: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Deduplicate samples and add usage percentages and the first failure ``reason``, if any.

    Raw text is kept only for invalid samples, so valid ones are deduplicated as narrow rows.
    """
    clusters = roster.select(
        "cluster_id", F.lit("unlisted_host").alias("reason")
    ).distinct()
    unlisted_hosts = truncate_lineage(
        samples.select(*HOST_KEY)
        .distinct()
        .join(get_distinct_hosts(roster), [*HOST_KEY], "left_anti")
    )
    host_errors = skew_join(unlisted_hosts, clusters, ["cluster_id"], "left").fillna(
        "no_roster"
    )
    sample_error = (
        F.when(F.col("latency_s").isNull(), "no_reply")
        .when(~readings.is_timely(interval_s), "late")
        .when(F.col("cpu_pct").isNull(), "bad_cpu")
        .when(F.col("mem_pct").isNull(), "bad_memory")
    )
    is_invalid = F.col("reason").isNotNull()
    return (
        readings.with_percentages(
            skew_join(samples, truncate_lineage(host_errors), HOST_KEY, "left")
        )
        .select(
            *samples.columns,
            "cpu_pct",
            "mem_pct",
            F.coalesce("reason", sample_error).alias("reason"),
        )
        .withColumns(
            {
                name: F.when(is_invalid, F.col(name))
                for name in ("free_text", "top_text")
            }
        )
        .distinct()
    )
