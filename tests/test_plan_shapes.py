"""Test physical plan properties that results on small datasets cannot verify."""

import re

import pytest

from domewatch.catalog import discover_queries
from domewatch.jobs.history import FrameHistory
from domewatch.operators.columns import add_row_id, parse_floats
from domewatch.plans import archive, hosts, steps
from domewatch.sources.tables import read_table
from tests.builders import (
    csv_line,
    make_observation,
    make_observation_lines,
    make_table,
)

PYTHON_WORKER_QUERIES = {"python_map", "python_reduce"}
EMPTY_INPUT_ROW_COUNTS = {
    "column_profile": 32,
    "float_parse_audit": 6,
    "load_reconciliation": 3,
    "python_reduce": 2,
    "sum_of_squares": 2,
    "distinct_targets_estimate": 1,
    "reduce_sum": 1,
    "row_count": 1,
}


@pytest.fixture
def plan(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_tables_and_avoids_cartesian_product(
    spark, empty_dir, plan, name
):
    result_df = discover_queries()[name](spark, empty_dir)
    plan_text = plan(result_df)
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_text)
    assert bool(re.search("EvalPython|MapInArrow", plan_text)) == (
        name in PYTHON_WORKER_QUERIES
    )
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_load_does_not_shuffle(spark, small_dir, plan):
    loaded_df = parse_floats(add_row_id(read_table(spark, small_dir, "observations")))
    assert "Exchange" not in plan(loaded_df)


def test_history_shuffles_payload_only_for_frames_with_multiple_rows(
    spark, uncoalesced, tmp_path, plan, monkeypatch
):
    n_frames = 200
    title = "t" * 4096
    shuffled_kib = []
    original_add_run = FrameHistory._add_run

    def make_frames(prefix):
        return [
            make_observation(dataset_id=f"{prefix}.{n}", title=title)
            for n in range(n_frames)
        ]

    def collect_and_measure_shuffle(df):
        rows = df.collect()
        sizes = re.findall(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", plan(df))
        kib_per_unit = {"B": 1 / 1024, "KiB": 1, "MiB": 1024}
        shuffled_kib.append(
            sum(float(size) * kib_per_unit[unit] for size, unit in sizes)
        )
        return rows

    def measure_and_add_run(self, versions_df):
        collect_and_measure_shuffle(versions_df)
        original_add_run(self, versions_df)

    monkeypatch.setattr(FrameHistory, "_add_run", measure_and_add_run)
    history = FrameHistory(spark, str(tmp_path))
    history.start(
        make_table(spark, "observations", make_frames("old") + make_frames("old")[:2])
    )
    incoming_rows = [
        *make_frames("new"),
        make_observation(dataset_id="old.0"),
        make_observation(dataset_id="new.0"),
    ]
    history.add_deliveries(make_observation_lines(spark, map(csv_line, incoming_rows)))
    versions = collect_and_measure_shuffle(history.read())

    assert len(versions) == 2 * n_frames + 2
    assert sorted(row.dataset_id for row in versions if row.to_line_no) == [
        "new.0",
        "old.0",
    ]
    payload_kib = n_frames * len(title) / 1024
    assert [0 < kib < payload_kib / 10 for kib in shuffled_kib] == [
        True
    ] * 3, shuffled_kib


def test_deadline_filter_is_pushed_down_to_scan(spark, small_dir, plan):
    for query in (steps.deadline_filter, hosts.usage_report):
        assert re.search(
            r"PushedFilters: .*LessThan\(latency_s,4", plan(query(spark, small_dir))
        )


@pytest.mark.parametrize("query", [hosts.host_availability, hosts.silent_spells])
def test_reply_count_queries_prune_raw_text_columns(spark, small_dir, plan, query):
    assert not re.search("free_text|top_text", plan(query(spark, small_dir)))


@pytest.mark.parametrize(
    "query", [hosts.usage_report, hosts.band_totals, hosts.worker_imbalance]
)
def test_raw_text_is_parsed_once(spark, small_dir, plan, query):
    assert plan(query(spark, small_dir)).count("regexp_extract(") == 3


def test_filters_avoid_reparsing_and_preserve_column_pruning(spark, small_dir, plan):
    plan_text = plan(archive.template_runs(spark, small_dir))
    assert plan_text.count("RLIKE(") == 2
    assert re.search(r"ReadSchema: struct<(.*)>", plan_text)[1].count(":string") == 4


def test_top_targets_limit_is_applied_before_shuffle(spark, small_dir, plan):
    assert "row_number(), 10, Partial" in plan(archive.top_targets(spark, small_dir))
