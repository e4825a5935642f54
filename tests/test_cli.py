import shutil

import pytest

from domewatch import cli
from domewatch.catalog import discover_queries
from tests.builders import timestamp_at, csv_line, make_observation, sample, write_table
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, monkeypatch):
    """Return a CLI runner that uses the shared test SparkSession without stopping it."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(spark, "stop", lambda: None)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_load_and_reconcile(run, tmp_path, capsys):
    source = tmp_path / "night.csv"
    source.write_text(csv_line(make_observation()))
    run("load", source.as_uri(), tmp_path / "out", "night")
    run("reconcile", source.as_uri(), tmp_path / "out", "night")
    assert "parsed_parquet" in capsys.readouterr().out


def test_compact_files_merges_small_files(spark, run, tmp_path, caplog):
    spark.range(0, 9, numPartitions=3).write.parquet(f"{tmp_path}/dataset")
    run("compact-files", tmp_path / "dataset", "--file-mib", 1)
    assert "had 3 files and 9 rows, and has 1 files and 9 rows" in caplog.text


def test_sum_of_squares_accepts_stop_and_slices_options(run, caplog):
    run("sum-of-squares", "--stop", 4, "--slices", 9)
    assert "Sum of squares: 14" in caplog.messages


def test_usage_report_accepts_interval_option(spark, run, tmp_path, small_dir):
    run("usage-report", small_dir, tmp_path, "--interval", 30)
    ticks = spark.read.parquet(f"{tmp_path}/usage_report").select("tick").collect()
    assert {row.tick.second for row in ticks} == {0, 30}


def test_stream_processes_input_directory(spark, run, tmp_path, small_dir):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{small_dir}/disk_reports.parquet", tmp_path / "inbox")
    run("stream", "disk-pairs", tmp_path / "inbox", tmp_path, "--compact")
    assert not spark.read.parquet(f"{tmp_path}/table").isEmpty()


def test_raise_alerts_flushes_pending_alerts(spark, run, tmp_path):
    write_table(tmp_path / "inbox" / "polls.parquet", "usage_samples", [sample(1, 0)])
    stream_args = (
        "stream",
        "silence-alerts",
        tmp_path / "inbox",
        tmp_path,
        "--period",
        60,
    )
    run(*stream_args)
    run("raise-alerts", tmp_path)
    run(*stream_args, "--output", tmp_path / "alerts")
    assert spark.read.parquet(f"{tmp_path}/alerts").collect() == [
        (1, "a", timestamp_at(0), None)
    ]


def test_latest_history_snapshot_matches_merged_archive(
    spark, run, tmp_path, small_dir
):
    run("create-archive", small_dir, tmp_path / "archive")
    run("merge", small_dir, tmp_path / "archive", tmp_path / "quarantine")
    run("compact-archive", tmp_path / "archive")
    run("add-history", small_dir, tmp_path / "history")
    run("archive-as-of", tmp_path / "history", 2**62, tmp_path / "latest")
    latest_df = spark.read.parquet(f"{tmp_path}/latest")
    merged_df = (
        spark.read.parquet(f"{tmp_path}/archive")
        .select(latest_df.columns)
        .replace("", None)
    )
    assert_same_rows(
        latest_df.collect(), merged_df.dropna(subset="dataset_id").distinct().collect()
    )


def test_query_writes_its_result(spark, run, tmp_path, small_dir):
    run("query", "column_profile", small_dir, "--output", tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 32


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in discover_queries().items()
    )
