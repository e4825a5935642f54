"""DuckDB reference queries for :mod:`domewatch.plans.disks`."""

from domewatch.plans.hosts_sql import READINGS_CTE, ROSTER_CTE, WORD_PATTERN

DISK_LINES_CTE = f"""
all_lines AS (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (SELECT *, string_split(df_text, chr(10)) AS lines FROM disk_reports)
),
disk_lines AS (
    SELECT *, words[1] AS device,
        TRY_CAST(regexp_extract(words[5], '^([0-9]{{1,3}})%$', 1) AS INTEGER) AS used_pct
    FROM (SELECT *, regexp_extract_all(line, '{WORD_PATTERN}') AS words FROM all_lines)
    WHERE contains(line, '/dev/nvme0')
)"""

CLEANUPS_CTE = f"""{DISK_LINES_CTE},
paired AS (
    SELECT run_id, cluster_id, host, device,
        max(used_pct) FILTER (phase = 'before') AS before_pct,
        max(used_pct) FILTER (phase = 'after') AS after_pct,
        before_pct - after_pct AS freed_pct
    FROM disk_lines WHERE phase IN ('before', 'after') GROUP BY run_id, cluster_id, host, device
),
started AS (
    SELECT run_id, cluster_id, host, epoch_us(min(ts)) AS micros FROM disk_reports GROUP BY ALL
),
timed AS (SELECT * FROM paired JOIN started USING (run_id, cluster_id, host))"""

DISK_CLEANUP_REPORT = f"""
WITH listings AS (
    SELECT *, coalesce(rtrim(array_to_string([
        coalesce(regexp_extract_all(line, '{WORD_PATTERN}')[5], '')
        FOR line IN string_split(df_text, chr(10)) IF contains(line, '/dev/nvme0')
    ], chr(10)), chr(10)), '') AS used
    FROM disk_reports
)
SELECT run_id, cluster_id, host,
    coalesce(last(used ORDER BY ts, report_id) FILTER (phase = 'before'), '') AS used_before,
    coalesce(last(used ORDER BY ts, report_id) FILTER (phase = 'after'), '') AS used_after,
    'Cleaning up ' || host || ': from ' || used_before || ' to ' || used_after AS message
FROM listings GROUP BY run_id, cluster_id, host
"""

DISK_USAGE = (
    f"WITH {DISK_LINES_CTE} SELECT report_id, line_no, device, used_pct FROM disk_lines"
)

DISK_BEFORE_AFTER = f"WITH {CLEANUPS_CTE} SELECT * FROM paired"

DISK_REGROWTH = f"""
WITH {CLEANUPS_CTE}
SELECT cluster_id, host, device, run_id, lag(run_id) OVER history AS previous_run_id,
    (micros - lag(micros) OVER history) / 1e6 AS gap_s,
    before_pct - lag(after_pct) OVER history AS regrown_pct
FROM timed
WINDOW history AS (PARTITION BY cluster_id, host, device ORDER BY micros, run_id)
QUALIFY previous_run_id IS NOT NULL
"""

DISK_FILL_FORECAST = f"""
WITH {CLEANUPS_CTE},
points AS (
    SELECT *, (micros - max(micros) OVER (PARTITION BY cluster_id, host, device)) / 86400e6 AS days
    FROM timed WHERE after_pct IS NOT NULL
),
fits AS (
    SELECT cluster_id, host, device, count(*) AS n_runs, regr_slope(after_pct, days) AS slope,
        regr_intercept(after_pct, days) + slope AS forecast
    FROM points GROUP BY cluster_id, host, device HAVING count(DISTINCT micros) >= 3
)
SELECT cluster_id, host, device, n_runs, if(abs(slope) < 1e-6, 0, slope) AS pct_per_day,
    if(abs(forecast) < 1e-6, 0, forecast) AS forecast_pct
FROM fits
"""

LOAD_BEFORE_CLEANUP = f"""
WITH {READINGS_CTE}
SELECT report_id, sample_id, (epoch_us(d.ts) - epoch_us(r.ts)) / 1e6 AS age_s, cpu_pct, mem_pct
FROM disk_reports d LEFT JOIN readings r
    ON r.cluster_id = d.cluster_id AND r.host = d.host AND r.ts <= d.ts AND r.latency_s < 4
WHERE phase = 'before'
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY r.ts DESC, sample_id DESC) = 1
"""

MISSED_CLEANUPS = f"""
WITH {ROSTER_CTE},
phased AS (SELECT * FROM disk_reports WHERE phase IN ('before', 'after')),
visits AS (
    SELECT cluster_id, host, run_id, count(DISTINCT phase) AS n_phases,
        max(ts) FILTER (phase = 'after') AS ended_at
    FROM roster LEFT JOIN (SELECT DISTINCT cluster_id, run_id FROM phased) USING (cluster_id)
    LEFT JOIN phased USING (cluster_id, run_id, host)
    WHERE role = 'worker' GROUP BY cluster_id, host, run_id
)
SELECT cluster_id, host, count(run_id) AS n_runs,
    count(*) FILTER (n_phases = 2) AS n_complete, count(*) FILTER (n_phases = 1) AS n_partial,
    max(ended_at) FILTER (n_phases = 2) AS last_cleaned_at,
    count(run_id) FILTER (n_phases = 0) AS n_missed
FROM visits GROUP BY ALL
"""
