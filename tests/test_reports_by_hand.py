"""Test reports on small synthetic datasets against hand-computed results."""

import pytest

from domewatch.operators import monitor
from domewatch.operators.calibration import match_calibrations
from domewatch.operators.disks import missed_cleanups
from domewatch.operators.fleet import find_idle_cluster_periods
from domewatch.operators.quality import find_inconsistent_frames
from domewatch.operators.roster import build_host_roster
from tests.builders import (
    timestamp_at,
    make_observation,
    make_disk_report,
    sample,
    make_table,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def roster(spark):
    masters = make_table(spark, "cluster_masters", [(1, "m", None), (2, "m", None)])
    workers = make_table(
        spark, "cluster_workers", [(1, 1, "a"), (1, 2, "b"), (2, 1, "a")]
    )
    return build_host_roster(masters, workers)


def test_missed_cleanups_lists_all_workers_including_never_cleaned_clusters(
    spark, roster
):
    reports = [
        make_disk_report(1, "before", 0, 50),
        make_disk_report(2, "after", 9, 40),
        make_disk_report(3, "after", 99, 40, run=2),
        make_disk_report(4, "before", 200, 50, run=3, host="b"),
        make_disk_report(5, "before", 201, 50, run=3, host="b"),
    ]
    result_df = missed_cleanups(make_table(spark, "disk_reports", reports), roster)
    assert_same_rows(
        result_df.collect(),
        [
            (1, "a", 3, 1, 1, timestamp_at(9), 1),
            (1, "b", 3, 0, 1, None, 2),
            (2, "a", 0, 0, 0, None, 0),
        ],
    )


def test_inconsistent_frames_treats_negative_values_as_missing(spark):
    overrides = {
        "sound": {},
        "unmeasured": dict.fromkeys(
            ["airmass", "obs_mjd", "filter_lambda_max"], "-999"
        ),
        "mjd_disagrees": {"obs_mjd": "60065.126"},
        "airmass_disagrees": {"position": "180 30"},
        "released_early": {"release_date": "2023-04-30"},
        "template_starts_late": {"template_start": "2023-05-01T03:00:01"},
        "filter_limits_swapped": {"filter_lambda_max": "399"},
    }
    frames = [
        make_observation(dataset_id=name, **fields)
        for name, fields in overrides.items()
    ]
    result_df = find_inconsistent_frames(
        make_table(spark, "observations", frames)
    ).select("dataset_id", "rule")
    assert_same_rows(
        result_df.collect(), [(name, name) for name in list(overrides)[2:]]
    )


def test_calibration_matches_latest_flat_with_same_setup(spark):
    def make_frame(name, hour, **overrides):
        return make_observation(
            dataset_id=name, obs_timestamp=f"2023-05-01 0{hour}:00:00", **overrides
        )

    flat_fields = {"category": "CALIB", "obs_type": "FLAT,LAMP"}
    frames = [
        *(
            make_frame(name, hour, **flat_fields)
            for name, hour in [("f1", 2), ("f2", 4), ("f3", 4), ("f4", 8)]
        ),
        make_frame("unfiltered flat", 5, filter=None, **flat_fields),
        make_frame("bias", 6, category="CALIB", obs_type="BIAS"),
        *[
            make_frame("early", 1),
            make_frame("at once", 2),
            make_frame("late", 7),
            make_frame("open", 7, filter=None),
        ],
    ]
    result_df = match_calibrations(make_table(spark, "observations", frames))
    assert_same_rows(
        result_df.select("dataset_id", "calibration_id", "age_s").collect(),
        [
            ("early", None, None),
            ("at once", "f1", 0.0),
            ("late", "f3", 10_800.0),
            ("open", "unfiltered flat", 7_200.0),
        ],
    )


def test_idle_periods_end_on_busy_worker_or_missing_tick_but_not_busy_master(
    spark, roster
):
    polls = [
        (0, "a", 3),
        (0, "m", 99),
        (5, "a", 10),
        (5, "b", None),
        (10, "a", 2),
        (10, "b", 11),
    ]
    polls += [(15, "b", 4), (25, "b", 5)]
    samples = [
        sample(n, seconds, cpu, host=host)
        for n, (seconds, host, cpu) in enumerate(polls)
    ]
    result_df = find_idle_cluster_periods(
        make_table(spark, "usage_samples", samples), roster
    )
    assert_same_rows(
        result_df.collect(),
        [
            (1, timestamp_at(0), timestamp_at(5), 2, 10),
            (1, timestamp_at(15), timestamp_at(15), 1, 4),
            (1, timestamp_at(25), timestamp_at(25), 1, 5),
        ],
    )


def test_reply_report_uses_latest_non_empty_reply(spark, roster):
    replies = [
        (1, 2, "m", timestamp_at(0), "CPU   1% MEM   1%\n"),
        (2, 2, "m", timestamp_at(1), "CPU  91% MEM  51%\n"),
        (3, 2, "m", timestamp_at(2), "\n"),
        (4, 2, "a", timestamp_at(5), "CPU  11% ME"),
        (5, 2, "stranger", timestamp_at(5), "CPU   1% MEM   1%\n"),
    ]
    result_df = monitor.reply_report(
        make_table(spark, "usage_replies", replies), roster
    )
    assert sorted(result_df.collect()) == [
        (2, timestamp_at(0), 0, "m", True, 91, 51, "high", "medium"),
        (2, timestamp_at(0), 1, "a", False, None, None, None, None),
        (2, timestamp_at(5), 0, "m", False, None, None, None, None),
        (2, timestamp_at(5), 1, "a", True, 11, None, "low", None),
    ]


@pytest.mark.parametrize("max_clusters", [0, monitor.MAX_BROADCAST_CLUSTERS])
def test_latest_status_line_uses_last_poll_even_if_reply_timed_out(
    spark, roster, monkeypatch, max_clusters
):
    monkeypatch.setattr(monitor, "MAX_BROADCAST_CLUSTERS", max_clusters)
    samples = [sample(1, 0), sample(2, 7, latency=9.0), sample(3, 0, cpu=42, cluster=2)]
    blank = " " * 17
    lines_df = monitor.get_latest_status_lines(
        make_table(spark, "usage_samples", samples), roster
    )
    assert sorted(lines_df.collect()) == [
        (1, timestamp_at(5), f"| {blank} | {blank} | {blank} |"),
        (2, timestamp_at(0), f"| {blank} | CPU  42% MEM  10% |"),
    ]
