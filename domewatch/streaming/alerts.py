"""Detect severity band changes and silences between a host's consecutive samples.

An event is written as soon as it is detected. A late sample that falls between two others retracts
or updates it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domewatch.functions.times import seconds_to_interval
from domewatch.operators import readings
from domewatch.operators.readings import CPU_THRESHOLDS, DEFAULT_INTERVAL_S
from domewatch.schemas import HOST_KEY
from domewatch.sources import filesystem
from domewatch.sources.change_log import ChangeLog
from domewatch.streaming.job import (
    PERIOD_S,
    StreamJob,
    batch_number_column,
    create_changelog_job,
    period,
    pin_settings,
    read_pinned_settings,
    get_table_path,
)
from domewatch.streaming.timeline import HostTimeline

SILENT_INTERVALS = 3

_METADATA_COLUMNS = ("is_live", "batch_no", "period")
_CPU_SAMPLE_SCHEMA = "ts timestamp_ntz, sample_id long, cpu_pct int"
_BAND_CHANGES_SCHEMA = """
    sample_id bigint, cluster_id bigint, host string, ts timestamp_ntz, from_band string,
    to_band string, cpu_pct int, is_live boolean, batch_no bigint, period string
"""
_ALERTS_SCHEMA = """
    cluster_id bigint, host string, last_seen timestamp_ntz, resumed_at timestamp_ntz,
    is_live boolean, batch_no bigint, period string
"""


def band_change_stream(
    samples: DataFrame,
    target: str,
    interval_s: int = DEFAULT_INTERVAL_S,
    period_s: int = PERIOD_S,
) -> StreamJob:
    """Maintain a row for each timely, valid sample whose CPU band differs from the previous one."""
    spark = samples.sparkSession
    pin_settings(spark, target, interval_s=interval_s, period_s=period_s)
    timeline = HostTimeline(spark, target, _CPU_SAMPLE_SCHEMA, period_s)
    changes_log = ChangeLog(
        spark, get_table_path(target), _BAND_CHANGES_SCHEMA, ["sample_id"], ["batch_no"]
    )
    from_band = readings.severity_band(F.col("earlier.cpu_pct"), CPU_THRESHOLDS)
    to_band = readings.severity_band(F.col("later.cpu_pct"), CPU_THRESHOLDS)

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        with timeline.adding(batch) as pairs:
            changes_log.append(
                pairs.filter((from_band != to_band) | F.col("is_late")).select(
                    *HOST_KEY,
                    "later.*",
                    from_band.alias("from_band"),
                    to_band.alias("to_band"),
                    (from_band != to_band).alias("is_live"),
                    batch_number_column(batch_no),
                    period(F.col("later.ts"), period_s),
                )
            )

    cpu_readings = readings.cpu_percent(
        readings.filter_timely_samples(samples, interval_s)
    )
    sample = F.struct("ts", "sample_id", "cpu_pct").alias("sample")
    return create_changelog_job(
        cpu_readings.filter(F.col("cpu_pct").isNotNull()).select(*HOST_KEY, sample),
        target,
        write_batch,
        lambda: changes_log.read().drop(*_METADATA_COLUMNS),
        [changes_log, *timeline.logs],
    )


def silence_alert_stream(
    samples: DataFrame,
    target: str,
    interval_s: int = DEFAULT_INTERVAL_S,
    period_s: int = PERIOD_S,
) -> StreamJob:
    """Maintain an alert for each gap of more than three intervals in a host's timely replies.

    The alert is opened, with ``resumed_at`` null, once a batch contains a poll past the timeout. It
    is closed when the host resumes, or retracted if late data shows it replied in time. Each batch
    uses its own maximum event time as the current time, so a bad timestamp does not affect other
    batches. Processing time is not used.
    """
    spark = samples.sparkSession
    last_poll_path = f"{target}/_LAST_POLL"
    pin_settings(spark, target, interval_s=interval_s, period_s=period_s)
    timeline, alerts_log = _get_alert_tables(spark, target, period_s)
    timeout = seconds_to_interval(SILENT_INTERVALS * interval_s)
    exceeds_timeout = F.col("later.ts") > F.col("earlier.ts") + timeout

    def find_newly_overdue_hosts(
        timely_polls: DataFrame, max_event_time: str | None
    ) -> DataFrame:
        """Return the overdue hosts, excluding those already detected by the previous batch."""
        event_times = (filesystem.read_text_line(spark, last_poll_path), max_event_time)
        previous_ts, current_ts = (
            F.lit(text).cast("timestamp_ntz") for text in event_times
        )
        stored = timeline.newest.versions.read().select(
            *HOST_KEY, "sample", F.lit(False)
        )
        deadline = F.col("sample.ts") + timeout
        return (
            timely_polls.select(*HOST_KEY, "sample", F.lit(True).alias("is_new"))
            .union(stored)
            .groupBy(*HOST_KEY)
            .agg(F.max("sample").alias("sample"), F.bool_or("is_new").alias("is_new"))
            .filter(
                (deadline < current_ts)
                & (F.col("is_new") | previous_ts.isNull() | (deadline >= previous_ts))
            )
        )

    def write_batch(polls: DataFrame, batch_no: int) -> None:
        max_event_time = polls.agg(F.max("sample.ts").cast("string")).first()[0]
        if max_event_time is None:
            return
        timely_polls = polls.filter("is_timely")
        with timeline.adding(timely_polls) as pairs:
            may_have_alert = F.col("is_late") | ~F.col("is_earlier_new")
            alert_updates = pairs.filter(exceeds_timeout | may_have_alert).select(
                *HOST_KEY,
                F.col("earlier.ts").alias("last_seen"),
                F.col("later.ts").alias("resumed_at"),
                exceeds_timeout.alias("is_live"),
                batch_number_column(batch_no),
                period(F.col("earlier.ts"), period_s),
            )
            alerts_log.append(
                alert_updates.union(
                    _build_open_alerts(
                        find_newly_overdue_hosts(timely_polls, max_event_time), period_s
                    )
                )
            )
        filesystem.write_text_line(spark, last_poll_path, max_event_time)

    is_timely = readings.is_timely(interval_s).alias("is_timely")
    return create_changelog_job(
        samples.select(*HOST_KEY, F.struct("ts").alias("sample"), is_timely),
        target,
        write_batch,
        lambda: alerts_log.read().drop(*_METADATA_COLUMNS),
        [alerts_log, *timeline.logs],
    )


def raise_pending_alerts(spark: SparkSession, target: str) -> None:
    """Flush the pending alerts of a stopped :func:`silence_alert_stream`.

    Once polling ends, event time stops advancing, so the most recently seen hosts never time
    out. This opens their alerts. The stream can still be resumed afterwards.
    """
    settings = read_pinned_settings(spark, target)
    if settings is None:
        raise ValueError(f"No stream was ever started in {target}")
    timeline, alerts_log = _get_alert_tables(spark, target, settings["period_s"])
    alerts_log.append(_build_open_alerts(timeline.newest.read(), settings["period_s"]))


def _get_alert_tables(
    spark: SparkSession, target: str, period_s: int
) -> tuple[HostTimeline, ChangeLog]:
    return (
        HostTimeline(spark, target, "ts timestamp_ntz", period_s),
        ChangeLog(
            spark,
            get_table_path(target),
            _ALERTS_SCHEMA,
            [*HOST_KEY, "last_seen"],
            ["batch_no"],
        ),
    )


def _build_open_alerts(latest_samples: DataFrame, period_s: int) -> DataFrame:
    """Build open alerts with version -1, so any batch in which the host resumes supersedes them."""
    return latest_samples.select(
        *HOST_KEY,
        F.col("sample.ts").alias("last_seen"),
        F.lit(None).cast("timestamp_ntz").alias("resumed_at"),
        F.lit(True).alias("is_live"),
        batch_number_column(-1),
        period(F.col("sample.ts"), period_s),
    )
