"""Test streaming jobs with out-of-order, duplicate and late rows, and across restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from domewatch.jobs.monitoring import read_roster
from domewatch.plans import streams, streams_sql
from domewatch.schemas import TABLE_SCHEMAS
from domewatch.sources.change_log import ChangeLog
from domewatch.sources.tables import create_dataframe, read_table_stream
from domewatch.streaming import (
    alerts,
    deliveries,
    disks,
    integers,
    job,
    monitor,
    replay,
)
from tests.builders import (
    timestamp_at,
    csv_line,
    make_observation,
    make_disk_report,
    sample,
    write_table,
)
from tests.compare import assert_matches_sql, assert_same_rows

DAY_S = 86_400
ROSTER_SCHEMA = "cluster_id long, position long, host string"

STREAMS = {
    monitor.usage_stream: ("usage_samples", streams_sql.ANSWERED_TICKS),
    monitor.status_line_stream: ("usage_replies", streams_sql.REPLY_LINES),
    monitor.latest_status_stream: ("usage_samples", streams_sql.LATEST_STATUS),
    monitor.sliding_load_stream: ("usage_samples", streams_sql.SLIDING_LOAD),
    alerts.band_change_stream: ("usage_samples", streams_sql.BAND_CHANGES),
    alerts.silence_alert_stream: ("usage_samples", streams_sql.SILENCE_ALERTS),
    disks.disk_pairing_stream: ("disk_reports", streams_sql.DISK_PAIRS),
    integers.running_squares_stream: ("integer_values", streams_sql.SERIES_SQUARES),
}
STREAMS_WITH_ROSTER = (monitor.usage_stream, monitor.status_line_stream)

parametrize_streams = pytest.mark.parametrize(
    "stream", STREAMS, ids=lambda stream: stream.__name__
)


class StreamFeeder:
    """Feed rows to a stream one file at a time, with one micro-batch and one restart per file."""

    def __init__(self, spark, base_dir, stream, **stream_kwargs):
        self.name = STREAMS[stream][0]
        self.inbox = base_dir / "inbox"
        self.target = base_dir / "target"
        self.inbox.mkdir()
        if stream in STREAMS_WITH_ROSTER and "roster" not in stream_kwargs:
            roster_rows = [(1, 0, "a"), (1, 1, "b")]
            stream_kwargs["roster"] = create_dataframe(
                spark, roster_rows, ROSTER_SCHEMA
            )
        source_df = read_table_stream(spark, str(self.inbox), TABLE_SCHEMAS[self.name])
        self.job = stream(source_df, target=str(self.target), **stream_kwargs)

    def put(self, rows):
        write_table(
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet", self.name, rows
        )

    def send(self, *rows):
        self.put(rows)
        self.job.run()
        return self.job.read().collect()

    def files(self):
        return set(self.target.rglob("part-*.parquet"))


@parametrize_streams
def test_output_is_unaffected_by_arrival_order_restarts_and_compaction(
    spark, tmp_path, monkeypatch, odd_dir, stream
):
    table_name, sql = STREAMS[stream]
    stream_kwargs = (
        {"roster": read_roster(spark, odd_dir)} if stream in STREAMS_WITH_ROSTER else {}
    )
    feeder = StreamFeeder(spark, tmp_path, stream, **stream_kwargs)
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{odd_dir}/{table_name}.parquet").to_pylist()
    ]
    random.Random(8).shuffle(rows)
    original_append = ChangeLog.append

    def fail_after_last_append(log, changes):
        original_append(log, changes)
        if log is feeder.job.logs[-1]:
            raise InterruptedError

    feeder.send(*rows[0::3])
    feeder.put(rows[1::3])
    with monkeypatch.context() as patch:
        patch.setattr(ChangeLog, "append", fail_after_last_append)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            feeder.job.run()
    feeder.job.compact()
    feeder.send(*rows[2::3])
    if stream is alerts.silence_alert_stream:
        alerts.raise_pending_alerts(spark, feeder.job.target)
    assert_matches_sql(feeder.job.read(), sql, odd_dir)


@parametrize_streams
def test_small_batch_appends_few_rows_without_rewriting_files(spark, tmp_path, stream):
    def make_row(n, host):
        return {
            "usage_samples": sample(n, 5 * n, cpu=95 * (n % 2), host=host),
            "usage_replies": (n, 1, host, timestamp_at(5 * n), "CPU   1% MEM   2%"),
            "disk_reports": make_disk_report(n, "before", 5 * n, 50, run=n, host=host),
            "integer_values": (n, n % 500, n),
        }[feeder.name]

    feeder = StreamFeeder(spark, tmp_path, stream)
    assert (
        len(
            feeder.send(
                *(make_row(n, "a" if n % 3 else f"h{n}") for n in range(100, 900))
            )
        )
        > 200
    )
    files_before = feeder.files()
    feeder.send(make_row(900, "a"))
    assert files_before < feeder.files()
    assert (
        sum(pq.read_metadata(path).num_rows for path in feeder.files() - files_before)
        <= 5
    )


def test_late_sample_retracts_and_updates_band_changes_across_long_gaps(
    spark, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, alerts.band_change_stream)
    assert feeder.send(sample(1, 0, cpu=5), sample(2, 9 * DAY_S, cpu=95)) == [
        (2, 1, "a", timestamp_at(9 * DAY_S), "idle", "high", 95)
    ]
    assert feeder.send(sample(3, 4 * DAY_S, cpu=99)) == [
        (3, 1, "a", timestamp_at(4 * DAY_S), "idle", "high", 99)
    ]


def test_future_dated_poll_does_not_drop_other_rows(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, alerts.band_change_stream)
    feeder.send(sample(1, 0), sample(2, 3 * DAY_S, cluster=2))
    feeder.send(sample(3, 5))
    assert feeder.send(sample(4, 10, cpu=95)) == [
        (4, 1, "a", timestamp_at(10), "idle", "high", 95)
    ]


def test_silence_alert_is_raised_by_event_time_and_closed_on_recovery(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, alerts.silence_alert_stream)
    assert feeder.send(sample(1, 0), sample(2, 15), sample(3, 30, latency=None)) == []
    assert feeder.send(sample(4, 30.001, latency=4.0)) == [
        (1, "a", timestamp_at(15), None)
    ]
    future_sample = sample(7, 3 * DAY_S, latency=None)
    provisional_alerts = feeder.send(sample(5, 40), future_sample)
    assert_same_rows(
        provisional_alerts,
        [
            (1, "a", timestamp_at(15), timestamp_at(40)),
            (1, "a", timestamp_at(40), None),
        ],
    )
    assert feeder.send(sample(6, 27), sample(8, 45)) == []
    alerts.raise_pending_alerts(spark, feeder.job.target)
    assert feeder.job.read().collect() == [(1, "a", timestamp_at(45), None)]


def test_unmatched_disk_report_is_emitted_immediately_then_replaced_by_matches(
    spark, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, disks.disk_pairing_stream)
    assert feeder.send(make_disk_report(1, "before", 59, 80, 13)) == [
        (1, None, 1, 1, "a", 80, None)
    ]
    after_reports = [
        make_disk_report(n, "after", seconds, n)
        for n, seconds in enumerate((58, 59, 119, 119.1), 2)
    ]
    assert_same_rows(
        feeder.send(*after_reports),
        [(1, 3, 1, 1, "a", 80, 3), (1, 4, 1, 1, "a", 80, 4)],
    )


def test_late_reply_updates_its_status_line_without_replacing_newer_lines(
    spark, tmp_path
):
    cell, blank = "CPU   7% MEM 100%", " " * 17
    feeder = StreamFeeder(spark, tmp_path, monitor.status_line_stream, interval_s=10)
    feeder.send(
        (1, 1, "a", timestamp_at(9), f"{cell}\n"),
        (2, 1, "unlisted", timestamp_at(DAY_S), None),
    )
    assert sorted(feeder.send((3, 1, "b", timestamp_at(0), cell))) == [
        (1, timestamp_at(0), f"| {cell} | {cell} |", False),
        (1, timestamp_at(DAY_S), f"| {blank} | {blank} |", True),
    ]


def test_fragmented_partitions_are_compacted_while_streaming(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(job, "BATCHES_PER_COMPACTION", 4)
    feeder = StreamFeeder(spark, tmp_path, integers.running_squares_stream)
    for n in range(1, 5):
        feeder.send((n, None, n))
    stored_df = spark.read.parquet(f"{feeder.target}/table")
    assert stored_df.select("series_id", "n_values", "sum_squares").collect() == [
        (None, 4, 30)
    ]


@pytest.mark.parametrize(
    "stream",
    [
        monitor.latest_status_stream,
        monitor.sliding_load_stream,
        alerts.band_change_stream,
        alerts.silence_alert_stream,
    ],
)
def test_stream_rejects_restart_with_different_interval(spark, tmp_path, stream):
    feeder = StreamFeeder(spark, tmp_path, stream)
    polls_df = read_table_stream(
        spark, str(feeder.inbox), TABLE_SCHEMAS["usage_samples"]
    )
    with pytest.raises(ValueError, match="was started with"):
        stream(polls_df, feeder.job.target, interval_s=10)


def test_large_backfill_uses_more_batches_and_finer_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "ROWS_PER_WAVE", 10)
    polls = [
        sample(n, 500 * (n // 2) + n % 2, host="ab"[n % 3 == 0]) for n in range(40)
    ]
    write_table(tmp_path / "usage_samples.parquet", "usage_samples", reversed(polls))
    monkeypatch.setattr(streams, "new_folder", lambda *_: f"{tmp_path}/replay")
    result_df = streams.silence_alert_stream(spark, str(tmp_path))
    assert_matches_sql(result_df, streams_sql.SILENCE_ALERTS, str(tmp_path))
    assert len(list(tmp_path.glob("replay/checkpoint/commits/[0-9]"))) == 4
    assert len(list(tmp_path.glob("replay/table/period=*"))) > 10


@pytest.mark.parametrize(
    "stream", [deliveries.incremental_file_load, deliveries.observations_ingest_stream]
)
def test_files_are_loaded_exactly_once_after_lost_commit(spark, tmp_path, stream):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    loader = stream(deliveries.read_deliveries(spark, str(input_dir)), str(tmp_path))

    def ingest_files(modified_at=None, **row_counts):
        for name, n_rows in row_counts.items():
            path = input_dir / f"{name}.csv"
            path.write_text(f"{csv_line(make_observation())}\n" * n_rows + " \n")
            if modified_at:
                os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
        loader.run()
        return loader.read().collect()

    ingest_files(night_001=2, night_002=1)
    ingest_files(night_003=0)
    rows_before = ingest_files(night_004=2)
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in ("2", ".2.crc"):
        (tmp_path / "checkpoint" / "commits" / commit_file).unlink()
    rows_after = ingest_files(night_005=1, modified_at=timestamp_at(0))
    assert sorted(row.file_no for row in rows_after) == [1, 1, 2, 4, 4, 5]
    assert set(rows_before) < set(rows_after)
    assert_same_rows(ingest_files(), rows_after)
    if stream is deliveries.incremental_file_load:
        assert len({row.oid for row in rows_after}) == 6
