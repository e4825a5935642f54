"""DuckDB SQL batch equivalents of the final output tables of :mod:`domewatch.plans.streams`."""

from domewatch.plans.disks_sql import DISK_LINES_CTE
from domewatch.plans.hosts_sql import (
    USAGE_CELL_EXPR,
    CPU_BAND_EXPR,
    MEM_BAND_EXPR,
    READINGS_CTE,
    REPLY_REPORT,
    REPORT_CTE,
)
from domewatch.plans.integers_sql import SERIES_MOMENTS
from domewatch.plans.loads_sql import COLUMN_LIST, DELIVERED_CTE

ANSWERED_TICKS = f"""
WITH {REPORT_CTE} SELECT * FROM report QUALIFY bool_or(answered) OVER (PARTITION BY cluster_id, tick)
"""

REPLY_LINES = f"""
SELECT cluster_id, tick,
    '| ' || string_agg(coalesce({USAGE_CELL_EXPR}, repeat(' ', 17)), ' | ' ORDER BY position) || ' |'
        AS status_line,
    tick = max(tick) OVER (PARTITION BY cluster_id) AS is_current
FROM ({REPLY_REPORT})
SEMI JOIN (SELECT cluster_id, time_bucket(INTERVAL 5 SECONDS, ts) AS tick FROM usage_replies)
    USING (cluster_id, tick)
GROUP BY cluster_id, tick
"""

LATEST_STATUS = f"""
WITH {READINGS_CTE}
SELECT cluster_id, host, sample_id, ts, cpu_pct, mem_pct,
    {CPU_BAND_EXPR} AS cpu_band, {MEM_BAND_EXPR} AS mem_band
FROM readings WHERE latency_s < 4
QUALIFY row_number() OVER (PARTITION BY cluster_id, host ORDER BY ts DESC, sample_id DESC) = 1
"""

SLIDING_LOAD = f"""
WITH {READINGS_CTE},
spread AS (
    SELECT *, time_bucket(INTERVAL 15 SECONDS, ts) - to_seconds(unnest([0, 15, 30, 45]))
        AS window_start
    FROM (SELECT DISTINCT * FROM readings WHERE latency_s < 4)
)
SELECT cluster_id, window_start, count(*) AS n_samples, avg(cpu_pct) AS avg_cpu,
    max(mem_pct) AS max_mem
FROM spread GROUP BY ALL
"""

BAND_CHANGES = f"""
WITH {READINGS_CTE},
banded AS (
    SELECT DISTINCT *, {CPU_BAND_EXPR} AS band FROM readings WHERE latency_s < 4 AND cpu_pct IS NOT NULL
)
SELECT sample_id, cluster_id, host, ts,
    lag(band) OVER (PARTITION BY cluster_id, host ORDER BY ts, sample_id) AS from_band,
    band AS to_band, cpu_pct
FROM banded QUALIFY from_band <> to_band
"""

SILENCE_ALERTS = """
SELECT cluster_id, host, ts AS last_seen,
    lead(ts) OVER (PARTITION BY cluster_id, host ORDER BY ts) AS resumed_at
FROM (SELECT DISTINCT cluster_id, host, ts FROM usage_samples WHERE latency_s < 4)
QUALIFY resumed_at IS NULL OR resumed_at > last_seen + INTERVAL 15 SECONDS
"""

DISK_PAIRS = f"""
WITH {DISK_LINES_CTE},
listings AS (
    SELECT DISTINCT * FROM disk_reports
    LEFT JOIN (SELECT report_id, max(used_pct) AS pct FROM disk_lines GROUP BY ALL)
        USING (report_id)
)
SELECT b.report_id AS before_id, a.report_id AS after_id, b.run_id, b.cluster_id, b.host,
    b.pct AS before_pct, a.pct AS after_pct
FROM listings b LEFT JOIN listings a
    ON a.phase = 'after' AND a.run_id = b.run_id AND a.cluster_id = b.cluster_id AND a.host = b.host
    AND a.ts BETWEEN b.ts AND b.ts + INTERVAL 60 SECONDS
WHERE b.phase = 'before'
"""

SERIES_SQUARES = f"SELECT series_id, n_values, sum_squares FROM ({SERIES_MOMENTS})"

INGESTED_OBSERVATIONS = (
    f"WITH {DELIVERED_CTE} SELECT {COLUMN_LIST}, file_no FROM parsed"
)

ROWS_PER_FILE = """
SELECT file_no, count(*) FILTER (trim(line_text, ' ') <> '') AS n_rows, n_rows AS n_unique_oids
FROM observation_lines GROUP BY file_no
"""
