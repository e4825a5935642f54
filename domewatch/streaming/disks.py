"""Streaming join of the disk listings taken before and after a cleanup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domewatch.functions.times import period_start, seconds_to_interval
from domewatch.operators.disks import CLEANUP_KEY, MAIN_DISK, PHASES, max_used_percent
from domewatch.operators.skew import skew_join
from domewatch.sources.change_log import ChangeLog
from domewatch.streaming.job import (
    PERIOD_S,
    StreamJob,
    batch_number_column,
    cached,
    create_changelog_job,
    period,
    pin_settings,
    get_table_path,
)

_CLEANUP_KEY_SCHEMA = "run_id bigint, cluster_id bigint, host string"
_LISTINGS_SCHEMA = f"report_id bigint, {_CLEANUP_KEY_SCHEMA}, phase string, ts timestamp_ntz, pct int, period string"
_PAIRS_SCHEMA = f"""
    before_id bigint, after_id bigint, {_CLEANUP_KEY_SCHEMA}, before_pct int, after_pct int,
    is_live boolean, batch_no bigint, period string
"""


def disk_pairing_stream(
    reports: DataFrame,
    target: str,
    period_s: int = PERIOD_S,
    within_s: int = 60,
    device: str = MAIN_DISK,
) -> StreamJob:
    """Join each ``before`` listing to its cleanup's ``after`` listings up to ``within_s`` later.

    An unmatched listing is written immediately, exposing cleanups that have not reported back, and
    is retracted when a match arrives. A stream-stream outer join would instead delay unmatched rows
    until the watermark passed, and drop later data. Each batch is joined with the stored listings
    in nearby time partitions, and writes only the pairs that it completes.
    """
    if not 0 < within_s <= period_s:
        raise ValueError("within_s must be positive, and at most period_s")
    spark = reports.sparkSession
    pin_settings(spark, target, within_s=within_s, period_s=period_s, device=device)
    listings_log = ChangeLog(
        spark, f"{target}/listings", _LISTINGS_SCHEMA, ["report_id"]
    )
    pairs_log = ChangeLog(
        spark,
        get_table_path(target),
        _PAIRS_SCHEMA,
        ["before_id", "after_id"],
        ["batch_no"],
    )
    period_exprs = (
        period(F.col("ts") + seconds_to_interval(n * within_s), period_s)
        for n in (-1, 0, 1)
    )
    nearby_periods = F.explode(F.array(*period_exprs)).alias("period")

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        listings_log.append(batch)
        stored = listings_log.versions.read(
            listings_log.versions.partitions_of(batch.select(nearby_periods))
        )
        cleanup_keys = batch.select(*CLEANUP_KEY).distinct()
        candidates = listings_log.current(
            stored.join(cleanup_keys, cleanup_keys.columns, "left_semi")
        )
        batch = listings_log.current(batch)
        matched_pairs = (
            _join_before_after(batch, candidates, within_s)
            .union(_join_before_after(candidates, batch, within_s))
            .distinct()
        )
        with cached(matched_pairs):
            changes = matched_pairs.withColumn("is_live", F.lit(True)).unionByName(
                _build_unpaired_updates(batch, matched_pairs), allowMissingColumns=True
            )
            partition_col = period(F.col("before_ts"), period_s)
            pairs_log.append(
                changes.select("*", batch_number_column(batch_no), partition_col)
            )

    disk_usage = reports.filter(F.col("phase").isin(*PHASES)).withColumns(
        {"pct": max_used_percent(device), "period": period(F.col("ts"), period_s)}
    )
    return create_changelog_job(
        disk_usage.drop("df_text"),
        target,
        write_batch,
        lambda: pairs_log.read().drop("is_live", "batch_no", "period"),
        [listings_log, pairs_log],
    )


def _select_phase(listings: DataFrame, phase: str) -> DataFrame:
    phase_df = listings.filter(F.col("phase") == phase).select(
        *CLEANUP_KEY, "report_id", "ts", "pct"
    )
    return phase_df.toDF(*CLEANUP_KEY, f"{phase}_id", f"{phase}_ts", f"{phase}_pct")


def _join_before_after(
    before_df: DataFrame, after_df: DataFrame, within_s: int
) -> DataFrame:
    """Range join on ``within_s`` time bins. A matching ``after`` is in the same bin or the next."""
    start, end = F.col("before_ts"), F.col("after_ts")
    time_bin = period_start(start, within_s)
    candidate_bins = F.explode(F.array(time_bin, time_bin + within_s))
    left = _select_phase(before_df, "before").withColumn("span", candidate_bins)
    right = _select_phase(after_df, "after").withColumn(
        "span", period_start(end, within_s)
    )
    joined = skew_join(left, right, [*CLEANUP_KEY, "span"])
    return joined.filter(
        end.between(start, start + seconds_to_interval(within_s))
    ).drop("span")


def _build_unpaired_updates(
    new_listings: DataFrame, matched_pairs: DataFrame
) -> DataFrame:
    """Build live rows for new unmatched ``before`` listings, and tombstones for matched ones."""
    before_df = _select_phase(new_listings, "before")
    return (
        before_df.withColumn("is_live", F.lit(True))
        .union(matched_pairs.select(*before_df.columns, F.lit(False)))
        .groupBy(before_df.columns)
        .agg(F.bool_and("is_live").alias("is_live"))
    )
