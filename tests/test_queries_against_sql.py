"""Compare every query expressible in SQL with its DuckDB reference result."""

import pytest

from domewatch.plans import (
    archive,
    archive_sql,
    disks,
    disks_sql,
    hosts,
    hosts_sql,
    integers,
    integers_sql,
    loads,
    loads_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from domewatch.session import temporary_settings
from tests.compare import assert_matches_sql

EXACT_MATCH_QUERIES = {
    integers.sum_of_squares: integers_sql.SUM_OF_SQUARES,
    integers.map_square: integers_sql.MAP_SQUARE,
    integers.reduce_sum: integers_sql.REDUCE_SUM,
    integers.series_moments: integers_sql.SERIES_MOMENTS,
    loads.load_reconciliation: loads_sql.LOAD_RECONCILIATION,
    loads.csv_line_quarantine: loads_sql.CSV_LINE_QUARANTINE,
    loads.consecutive_row_numbers: loads_sql.CONSECUTIVE_ROW_NUMBERS,
    loads.delivery_changes: loads_sql.DELIVERY_CHANGES,
    loads.upsert_observations: loads_sql.UPSERT_OBSERVATIONS,
    loads.frame_history: loads_sql.FRAME_HISTORY,
    loads.csv_lossless_export: loads_sql.ALL_OBSERVATIONS,
    loads.typed_observations: loads_sql.TYPED_OBSERVATIONS,
    loads.partitioned_publish: loads_sql.PARTITIONED_PUBLISH,
    archive.float_parse_audit: archive_sql.FLOAT_PARSE_AUDIT,
    archive.column_profile: archive_sql.COLUMN_PROFILE,
    archive.dataset_id_conflicts: archive_sql.DATASET_ID_CONFLICTS,
    archive.inconsistent_frames: archive_sql.INCONSISTENT_FRAMES,
    archive.calibration_matches: archive_sql.CALIBRATION_MATCHES,
    archive.program_totals: archive_sql.PROGRAM_TOTALS,
    archive.instrument_nights: archive_sql.INSTRUMENT_NIGHTS,
    archive.template_runs: archive_sql.TEMPLATE_RUNS,
    archive.top_targets: archive_sql.TOP_TARGETS,
    archive.wavelength_coverage: archive_sql.WAVELENGTH_COVERAGE,
    archive.investigator_totals: archive_sql.INVESTIGATOR_TOTALS,
    archive.investigator_groups: archive_sql.INVESTIGATOR_GROUPS,
    archive.sky_coverage: archive_sql.SKY_COVERAGE,
    archive.cone_search: archive_sql.CONE_SEARCH,
    archive.repeat_pointings: archive_sql.REPEAT_POINTINGS,
    archive.sky_fields: archive_sql.SKY_FIELDS,
    archive.seeing_airmass_fit: archive_sql.SEEING_AIRMASS_FIT,
    hosts.host_roster: hosts_sql.HOST_ROSTER,
    hosts.memory_percent: hosts_sql.MEMORY_PERCENT,
    hosts.cpu_percent: hosts_sql.CPU_PERCENT,
    hosts.tick_snapshot: hosts_sql.TICK_SNAPSHOT,
    hosts.parse_usage: hosts_sql.PARSE_USAGE,
    hosts.usage_report: hosts_sql.USAGE_REPORT,
    hosts.reply_report: hosts_sql.REPLY_REPORT,
    hosts.usage_status_lines: hosts_sql.USAGE_STATUS_LINES,
    hosts.sample_quarantine: hosts_sql.SAMPLE_QUARANTINE,
    hosts.host_availability: hosts_sql.HOST_AVAILABILITY,
    hosts.silent_spells: hosts_sql.SILENT_SPELLS,
    hosts.band_totals: hosts_sql.BAND_TOTALS,
    hosts.high_load_episodes: hosts_sql.HIGH_LOAD_EPISODES,
    hosts.idle_cluster_spells: hosts_sql.IDLE_CLUSTER_SPELLS,
    hosts.cluster_minute_rollup: hosts_sql.CLUSTER_MINUTE_ROLLUP,
    hosts.worker_imbalance: hosts_sql.WORKER_IMBALANCE,
    disks.disk_cleanup_report: disks_sql.DISK_CLEANUP_REPORT,
    disks.disk_usage: disks_sql.DISK_USAGE,
    disks.disk_before_after: disks_sql.DISK_BEFORE_AFTER,
    disks.disk_regrowth: disks_sql.DISK_REGROWTH,
    disks.disk_fill_forecast: disks_sql.DISK_FILL_FORECAST,
    disks.load_before_cleanup: disks_sql.LOAD_BEFORE_CLEANUP,
    disks.missed_cleanups: disks_sql.MISSED_CLEANUPS,
    streams.usage_stream: streams_sql.ANSWERED_TICKS,
    streams.status_line_stream: streams_sql.REPLY_LINES,
    streams.latest_status_stream: streams_sql.LATEST_STATUS,
    streams.sliding_load_stream: streams_sql.SLIDING_LOAD,
    streams.band_change_stream: streams_sql.BAND_CHANGES,
    streams.silence_alert_stream: streams_sql.SILENCE_ALERTS,
    streams.disk_pairing_stream: streams_sql.DISK_PAIRS,
    streams.running_squares_stream: streams_sql.SERIES_SQUARES,
    streams.observations_ingest_stream: streams_sql.INGESTED_OBSERVATIONS,
    streams.incremental_file_load: streams_sql.ROWS_PER_FILE,
    steps.csv_scan: loads_sql.STAGED_WITHOUT_IDS,
    steps.csv_sink: steps_sql.TRIMMED_OBSERVATIONS,
    steps.parquet_scan: loads_sql.ALL_OBSERVATIONS,
    steps.parquet_sink: loads_sql.ALL_OBSERVATIONS,
    steps.row_count: steps_sql.ROW_COUNT,
    steps.parse_floats: steps_sql.PARSED_FLOATS,
    steps.deadline_filter: steps_sql.TIMELY_POLLS,
    steps.parse_memory: steps_sql.PARSED_MEMORY,
    steps.cpu_band: steps_sql.CPU_BANDS,
    steps.memory_band: steps_sql.MEMORY_BANDS,
    steps.format_usage: steps_sql.USAGE_CELLS,
    steps.fill_missing_hosts: steps_sql.CELL_SAMPLES,
    steps.status_line: steps_sql.LATEST_STATUS_LINES,
}

NONDETERMINISTIC_ID_QUERIES = {
    loads.observations_etl: loads_sql.LOADED_WITHOUT_IDS,
    loads.stage_observations: loads_sql.STAGED_WITHOUT_IDS,
    loads.publish_observations: loads_sql.PUBLISHED_WITHOUT_IDS,
    steps.add_row_id: steps_sql.DATASET_IDS,
}


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request, spark):
    """Yield each data directory, disabling auto-broadcast for odd_dir to test large-table plans."""
    settings = (
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        if request.param == "odd_dir"
        else {}
    )
    with temporary_settings(spark, settings):
        yield request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", EXACT_MATCH_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), EXACT_MATCH_QUERIES[query], tables)


@pytest.mark.parametrize(
    "query", NONDETERMINISTIC_ID_QUERIES, ids=lambda query: query.__name__
)
def test_query_matches_sql_and_has_unique_ids(spark, tables, query):
    result_df = query(spark, tables)
    assert result_df.dtypes[-1] == ("oid", "bigint")
    ids = [row.oid for row in result_df.select("oid").collect()]
    assert len(set(ids) - {None}) == len(ids)
    assert_matches_sql(
        result_df.drop("oid"), NONDETERMINISTIC_ID_QUERIES[query], tables
    )
