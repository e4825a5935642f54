"""Boundary tests for the monitoring rules, with hand-computed expected values."""

import logging

import pytest
from pyspark.sql import functions as F

from domewatch.jobs import monitoring
from domewatch.operators import disks, fleet, monitor, readings
from domewatch.operators.roster import build_host_roster
from domewatch.sources.tables import create_dataframe
from tests.builders import (
    timestamp_at,
    free_text,
    make_disk_report,
    sample,
    make_table,
    top_text,
)
from tests.compare import assert_same_rows


@pytest.fixture
def host_lists(spark):
    masters_df = make_table(
        spark, "cluster_masters", [(1, "m", None), (2, "alone", None)]
    )
    return masters_df, make_table(
        spark, "cluster_workers", [(1, 1, " a "), (1, 2, ""), (1, 3, "b")]
    )


@pytest.fixture
def roster(host_lists):
    return build_host_roster(*host_lists)


def test_deadline_is_interval_minus_one_with_one_second_minimum():
    assert [readings.reply_deadline(interval) for interval in (1, 2, 5, 10)] == [
        1,
        1,
        4,
        9,
    ]
    with pytest.raises(ValueError, match="at least 1"):
        readings.reply_deadline(0)


def test_cpu_percent_rounds_half_to_even_and_is_null_when_invalid(spark):
    cpu_by_idle = {
        "100.0": 0,
        "49.5": 50,
        "48.5": 52,
        "9.5": 90,
        "100.5": None,
        "1.2.3": None,
    }
    cpu_by_idle |= {"48.5" + "0" * 50: 52, "48.5" + "0" * 50 + "1": 51}
    expected = [(top_text(idle), cpu_pct) for idle, cpu_pct in cpu_by_idle.items()] + [
        ("%Cpu(s): ?", None)
    ]
    input_df = create_dataframe(spark, [row[:1] for row in expected], "top_text string")
    assert_same_rows(readings.cpu_percent(input_df).collect(), expected)


def test_memory_percent_is_truncated_exactly(spark):
    cases = {(100, 29): 29, (3, 2): 66, (1000, 999): 99, (10, 25): 250, (0, 0): None}
    cases |= {(2**63 - 1, 2**63 - 2): 99, (1, 2**31): None}
    input_df = create_dataframe(
        spark, [(free_text(*sizes),) for sizes in cases], "free_text string"
    )
    result_df = readings.memory_percent(readings.parse_memory(input_df)).drop(
        "free_text"
    )
    assert_same_rows(
        result_df.collect(), [(*sizes, pct) for sizes, pct in cases.items()]
    )


def test_band_lower_bounds_are_exclusive(spark):
    pairs = [(10, 20), (11, 21), (50, 50), (51, 51), (90, 75), (91, 76), (None, None)]
    expected_bands = ["idle", "low", "low", "medium", "medium", "high", None]
    banded_df = readings.with_bands(
        create_dataframe(spark, pairs, "cpu_pct int, mem_pct int")
    )
    assert [row[2:] for row in banded_df.collect()] == [
        (band, band) for band in expected_bands
    ]


def test_format_and_parse_usage_round_trip(spark):
    pairs = [(0, 0), (7, 45), (100, 1234)]
    cells_df = readings.format_usage(
        create_dataframe(spark, pairs, "cpu_pct int, mem_pct int")
    )
    parsed_df = readings.parse_usage(cells_df.select("cell"))
    assert parsed_df.select("cpu_pct", "mem_pct").collect() == pairs


def test_missing_worker_list_is_reported_as_nonfatal_error(
    spark, tmp_path, caplog, host_lists
):
    monitoring.report_roster_errors(*host_lists, str(tmp_path))
    roster_df = build_host_roster(*host_lists).select("position", "host")
    assert_same_rows(roster_df.collect(), [(0, "m"), (1, "a"), (3, "b")])
    errors_df = spark.read.parquet(f"{tmp_path}/roster_errors")
    assert errors_df.collect() == [(2, "alone", "no worker list")]
    assert [record.levelno for record in caplog.records] == [logging.ERROR]


def test_unresponsive_hosts_get_nulls_without_forward_fill(spark, roster):
    samples_df = make_table(
        spark, "usage_samples", [sample(1, 0, cpu=30), sample(2, 60, host="unlisted")]
    )
    cells_df = monitor.fill_missing_hosts(monitor.tick_snapshot(samples_df), roster)
    rows = cells_df.select(monitor.tick_timestamp(), "host", "cpu_pct").collect()
    actual = {(row.tick, row.host): row.cpu_pct for row in rows}
    assert actual == {
        (timestamp_at(t), host): None for t in (0, 60) for host in "mab"
    } | {(timestamp_at(0), "a"): 30}


def test_large_roster_expansion_is_spread_across_partitions(spark):
    masters_df = make_table(spark, "cluster_masters", [(1, "m", None)])
    workers_df = make_table(
        spark, "cluster_workers", [(1, n, f"w{n}") for n in range(1, 2000)]
    )
    spans_df = monitor.get_monitored_spans(
        make_table(spark, "usage_samples", [sample(1, 0), sample(2, 10)])
    )
    grid_df = monitor.expand_spans(
        build_host_roster(masters_df, workers_df), spans_df, 5
    )
    partition_sizes = [
        row["count"]
        for row in grid_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3 * 2000
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_status_lines_leave_missing_readings_blank_and_overwrite_latest(
    spark, tmp_path, roster
):
    blank_cell = " " * 17
    samples = [
        sample(1, 0, 7, 45, "m"),
        sample(2, 1, 100, 9, "b"),
        sample(3, 10, 1, None, "a"),
    ]
    for cumulative_samples in (samples[:1], samples):
        samples_df = make_table(spark, "usage_samples", cumulative_samples)
        lines_df = monitoring.write_status_lines(samples_df, roster, str(tmp_path))
    blank_line = f"| {blank_cell} | {blank_cell} | {blank_cell} |"
    assert lines_df.orderBy("tick").collect() == [
        (
            1,
            timestamp_at(0),
            f"| CPU   7% MEM  45% | {blank_cell} | CPU 100% MEM   9% |",
        ),
        (1, timestamp_at(5), blank_line),
        (1, timestamp_at(10), blank_line),
    ]
    assert spark.read.parquet(f"{tmp_path}/latest_lines").collect() == [
        (1, timestamp_at(10), blank_line)
    ]


@pytest.mark.parametrize("interval_s", [1, 7, 60, 600])
def test_gaps_up_to_five_minutes_are_filled_at_any_interval(spark, roster, interval_s):
    sample_times = [0, 3, 290, 590, 899, 1205, 1206, 4000]
    samples_df = make_table(
        spark, "usage_samples", [sample(t, t, host="unlisted") for t in sample_times]
    )
    epoch_offset = int(
        (timestamp_at(0) - timestamp_at(0).replace(1970, 1, 1, 0, 0)).total_seconds()
    )
    sampled_ticks = sorted(
        {
            (t + epoch_offset) // interval_s * interval_s - epoch_offset
            for t in sample_times
        }
    )
    expected_ticks = set(sampled_ticks).union(
        *(
            range(start, end, interval_s)
            for start in sampled_ticks
            for end in sampled_ticks
            if end - start <= 300
        )
    )
    report_df = monitor.usage_report(samples_df, roster, interval_s).select(
        "tick", "host", "answered"
    )
    assert_same_rows(
        report_df.collect(),
        [(timestamp_at(t), host, False) for t in expected_ticks for host in "mab"],
    )


def test_unresponsive_period_is_marked_recovered_only_after_a_reply(spark, roster):
    samples = [sample(1, 0), sample(2, 5, latency=4.0), sample(3, 15, cpu=None)]
    samples.append(sample(4, 20, host="m"))
    periods_df = fleet.find_unresponsive_periods(
        make_table(spark, "usage_samples", samples), roster
    ).filter("host = 'a'")
    assert_same_rows(
        periods_df.collect(),
        [
            (1, "a", timestamp_at(5), timestamp_at(10), 2, True),
            (1, "a", timestamp_at(20), timestamp_at(20), 1, False),
        ],
    )


def test_each_sample_is_either_clean_or_quarantined_with_raw_text(
    spark, tmp_path, roster
):
    valid_sample = sample(1, 0, 30, 40)
    invalid_sample = sample(2, 0, None, 40)
    samples_df = make_table(spark, "usage_samples", [valid_sample, invalid_sample] * 2)
    quarantined_df = monitoring.quarantine_samples(samples_df, roster, str(tmp_path))
    assert quarantined_df.collect() == [(*invalid_sample, "bad_cpu")]
    assert spark.read.parquet(f"{tmp_path}/clean_samples").collect() == [
        (*valid_sample[:5], 30, 40)
    ]


def test_cleanup_message_shows_latest_disk_usage_verbatim(spark):
    reports = [
        make_disk_report(1, "before", 0, 99),
        make_disk_report(2, "before", 1, 80, "-"),
    ]
    reports.append(make_disk_report(3, "after", 2))
    row = disks.cleanup_report(make_table(spark, "disk_reports", reports)).first()
    assert row.message == "Cleaning up a: from 80%\n-% to "


def test_trend_is_exact_for_points_microseconds_apart(spark):
    reports = [make_disk_report(n, "after", n * 1e-6, 10 + n, run=n) for n in (0, 1, 3)]
    row = disks.forecast_disk_fill(make_table(spark, "disk_reports", reports)).first()
    assert row[3:] == pytest.approx((3, 86_400e6, 86_400e6 + 13), rel=1e-14)
