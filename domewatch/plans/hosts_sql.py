"""DuckDB SQL equivalents of the queries in :mod:`domewatch.plans.hosts`.

Results are computed without optimisation, from the full grid of hosts and ticks.
"""

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"

CPU_BAND_EXPR = """CASE WHEN cpu_pct > 90 THEN 'high' WHEN cpu_pct > 50 THEN 'medium'
    WHEN cpu_pct > 10 THEN 'low' WHEN cpu_pct <= 10 THEN 'idle' END"""
MEM_BAND_EXPR = """CASE WHEN mem_pct > 75 THEN 'high' WHEN mem_pct > 50 THEN 'medium'
    WHEN mem_pct > 20 THEN 'low' WHEN mem_pct <= 20 THEN 'idle' END"""
USAGE_CELL_EXPR = "printf('CPU %3d%% MEM %3d%%', cpu_pct, mem_pct)"

READINGS_CTE = f"""
pieces AS (
    SELECT *,
        regexp_extract_all(string_split(free_text, chr(10))[2], '{WORD_PATTERN}') AS words,
        regexp_extract_all(
            [line FOR line IN string_split(top_text, chr(10)) IF contains(line, '%Cpu(s):')][1],
            ',{WHITESPACE_PATTERN}*([0-9.]+)%* id', 1
        )[-1] AS idle_text
    FROM usage_samples
),
numbers AS (
    SELECT *,
        CASE WHEN words[2] ~ '^[0-9]+$' THEN TRY_CAST(words[2] AS BIGINT) END AS total_mib,
        CASE WHEN words[3] ~ '^[0-9]+$' THEN TRY_CAST(words[3] AS BIGINT) END AS used_mib,
        100 - TRY_CAST(idle_text AS DECIMAL(35, 30)) AS busy
    FROM pieces
),
readings AS (
    SELECT sample_id, cluster_id, host, ts, latency_s, total_mib, used_mib,
        time_bucket(INTERVAL 5 SECONDS, ts) AS tick,
        TRY_CAST(100 * used_mib::HUGEINT // nullif(total_mib, 0) AS INTEGER) AS mem_pct,
        CASE WHEN busy < 0 THEN NULL
            WHEN busy = floor(busy) + 0.5 AND floor(busy)::INTEGER % 2 = 0 THEN floor(busy)
            ELSE round(busy) END::INTEGER AS cpu_pct
    FROM numbers
)"""

ROSTER_CTE = """
roster AS (
    SELECT * FROM (
        SELECT cluster_id, 0::BIGINT AS position, trim(host, ' ') AS host, 'master' AS role
        FROM cluster_masters SEMI JOIN cluster_workers USING (cluster_id)
        UNION ALL
        SELECT cluster_id, line_no, trim(host, ' '), 'worker'
        FROM cluster_workers SEMI JOIN cluster_masters USING (cluster_id)
    ) WHERE host <> ''
)"""

_REPORT_FROM_READINGS_CTE = f"""{ROSTER_CTE},
sampled AS (
    SELECT *, lead(tick) OVER (PARTITION BY cluster_id ORDER BY tick) AS next_tick
    FROM (SELECT DISTINCT cluster_id, tick FROM readings)
),
ticks AS (
    SELECT DISTINCT cluster_id, unnest(generate_series(
        tick, if(next_tick <= tick + INTERVAL 5 MINUTES, next_tick, tick), INTERVAL 5 SECONDS
    )) AS tick
    FROM sampled
),
shown AS (
    SELECT * FROM readings WHERE latency_s < 4
    QUALIFY row_number() OVER (
        PARTITION BY cluster_id, host, tick ORDER BY ts DESC, sample_id DESC) = 1
),
report AS (
    SELECT cluster_id, tick, position, host, sample_id IS NOT NULL AS answered, cpu_pct, mem_pct,
        {CPU_BAND_EXPR} AS cpu_band, {MEM_BAND_EXPR} AS mem_band
    FROM roster JOIN ticks USING (cluster_id) LEFT JOIN shown USING (cluster_id, host, tick)
),
cells AS (SELECT DISTINCT * EXCLUDE (position) FROM report)"""

REPORT_CTE = f"{READINGS_CTE}, {_REPORT_FROM_READINGS_CTE}"

HOST_ROSTER = f"WITH {ROSTER_CTE} SELECT * FROM roster"

MEMORY_PERCENT = f"""
WITH {READINGS_CTE} SELECT sample_id, total_mib, used_mib, mem_pct, {MEM_BAND_EXPR} AS mem_band FROM readings
"""

CPU_PERCENT = f"WITH {READINGS_CTE} SELECT sample_id, cpu_pct, {CPU_BAND_EXPR} AS cpu_band FROM readings"

TICK_SNAPSHOT = f"""
WITH {READINGS_CTE},
slow AS (SELECT * REPLACE (time_bucket(INTERVAL 10 SECONDS, ts) AS tick) FROM readings)
SELECT cluster_id, host, tick, sample_id, cpu_pct, mem_pct, {USAGE_CELL_EXPR} AS cell
FROM slow WHERE latency_s < 9
QUALIFY row_number() OVER (PARTITION BY cluster_id, host, tick ORDER BY ts DESC, sample_id DESC) = 1
"""

PARSE_USAGE = f"""
WITH halves AS (
    SELECT reply_id,
        nullif(regexp_extract(reply_text, 'CPU{WHITESPACE_PATTERN}+[0-9]+%'), '') AS cpu_text,
        TRY_CAST(regexp_extract(cpu_text, '[0-9]+') AS INTEGER) AS cpu_pct,
        nullif(regexp_extract(reply_text, 'MEM{WHITESPACE_PATTERN}+[0-9]+%'), '') AS mem_text,
        TRY_CAST(regexp_extract(mem_text, '[0-9]+') AS INTEGER) AS mem_pct
    FROM usage_replies
)
SELECT reply_id, cpu_text, cpu_pct, {CPU_BAND_EXPR} AS cpu_band,
    mem_text, mem_pct, {MEM_BAND_EXPR} AS mem_band
FROM halves
"""

USAGE_REPORT = f"WITH {REPORT_CTE} SELECT * FROM report"

REPLY_REPORT = f"""
WITH readings AS (
    SELECT reply_id AS sample_id, cluster_id, host, ts, cpu_pct, mem_pct,
        time_bucket(INTERVAL 5 SECONDS, ts) AS tick,
        CASE WHEN regexp_matches(reply_text, '{WORD_PATTERN}') THEN 0 END AS latency_s
    FROM usage_replies JOIN ({PARSE_USAGE}) USING (reply_id)
), {_REPORT_FROM_READINGS_CTE}
SELECT * FROM report
"""

USAGE_STATUS_LINES = f"""
WITH {REPORT_CTE}
SELECT cluster_id, tick,
    '| ' || string_agg(coalesce({USAGE_CELL_EXPR}, repeat(' ', 17)), ' | ' ORDER BY position) || ' |'
        AS status_line
FROM report GROUP BY ALL
"""

SAMPLE_QUARANTINE = f"""
WITH {READINGS_CTE}, {ROSTER_CTE},
vetted AS (
    SELECT DISTINCT sample_id, cluster_id, host, CASE
        WHEN cluster_id NOT IN (SELECT cluster_id FROM roster) THEN 'no_roster'
        WHEN position IS NULL THEN 'unlisted_host'
        WHEN latency_s IS NULL THEN 'no_reply'
        WHEN NOT latency_s < 4 THEN 'late'
        WHEN cpu_pct IS NULL THEN 'bad_cpu'
        WHEN mem_pct IS NULL THEN 'bad_memory'
    END AS reason
    FROM readings LEFT JOIN roster USING (cluster_id, host)
)
SELECT * FROM vetted WHERE reason IS NOT NULL
"""

HOST_AVAILABILITY = f"""
WITH {REPORT_CTE},
replies AS (
    SELECT DISTINCT cluster_id, host, tick, true AS replied
    FROM readings WHERE latency_s IS NOT NULL
)
SELECT cluster_id, host, count(*) AS n_ticks,
    count(*) FILTER (answered) AS n_answered,
    count(*) FILTER (replied AND NOT answered) AS n_late,
    count(*) FILTER (replied IS NULL) AS n_silent,
    n_answered / n_ticks AS availability
FROM cells LEFT JOIN replies USING (cluster_id, host, tick)
GROUP BY cluster_id, host
"""

SILENT_SPELLS = f"""
WITH {REPORT_CTE},
numbered AS (
    SELECT *,
        epoch(tick) - 5 * row_number() OVER (PARTITION BY cluster_id, host ORDER BY tick) AS run
    FROM cells WHERE NOT answered
),
spells AS (
    SELECT cluster_id, host, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS n_ticks
    FROM numbered GROUP BY cluster_id, host, run
)
SELECT s.*, coalesce(c.answered, false) AS recovered
FROM spells s LEFT JOIN cells c
    ON c.cluster_id = s.cluster_id AND c.host = s.host AND c.tick = s.last_tick + INTERVAL 5 SECONDS
"""

BAND_TOTALS = f"""
WITH {REPORT_CTE}
SELECT (3 - bit_count(grouping(machine_type, cpu_band, mem_band)))::INTEGER AS depth,
    machine_type, cpu_band, mem_band,
    count(*) AS n_readings, avg(cpu_pct) AS avg_cpu, avg(mem_pct) AS avg_mem
FROM cells JOIN cluster_masters USING (cluster_id)
WHERE cpu_pct IS NOT NULL AND mem_pct IS NOT NULL
GROUP BY ROLLUP (machine_type, cpu_band, mem_band) HAVING count(*) > 0
"""

HIGH_LOAD_EPISODES = f"""
WITH {REPORT_CTE},
high AS (
    SELECT cluster_id, host, tick, 'cpu' AS resource, cpu_pct AS pct FROM cells WHERE cpu_pct > 90
    UNION ALL
    SELECT cluster_id, host, tick, 'memory', mem_pct FROM cells WHERE mem_pct > 75
),
numbered AS (
    SELECT *, epoch(tick) - 5 * row_number() OVER (
        PARTITION BY cluster_id, host, resource ORDER BY tick) AS run
    FROM high
)
SELECT cluster_id, host, resource, min(tick) AS first_tick, max(tick) AS last_tick,
    count(*) AS n_ticks, max(pct) AS peak_pct
FROM numbered GROUP BY cluster_id, host, resource, run
"""

IDLE_CLUSTER_SPELLS = f"""
WITH {REPORT_CTE},
idle AS (
    SELECT cluster_id, tick, max(cpu_pct) AS busiest,
        epoch(tick) - 5 * row_number() OVER (PARTITION BY cluster_id ORDER BY tick) AS run
    FROM report WHERE position > 0 GROUP BY cluster_id, tick HAVING bool_and(cpu_band = 'idle')
)
SELECT cluster_id, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS n_ticks,
    max(busiest) AS peak_cpu
FROM idle GROUP BY cluster_id, run
"""

CLUSTER_MINUTE_ROLLUP = f"""
WITH {REPORT_CTE}
SELECT cluster_id, date_trunc('minute', tick) AS minute_start,
    count(*) AS n_cells, count(*) FILTER (answered) AS n_answered,
    avg(cpu_pct) AS avg_cpu, max(cpu_pct) AS max_cpu,
    avg(mem_pct) AS avg_mem, max(mem_pct) AS max_mem
FROM cells GROUP BY ALL
"""

WORKER_IMBALANCE = f"""
WITH {REPORT_CTE},
workers AS (
    SELECT cluster_id, tick, host, cpu_pct, min(position) AS first_position
    FROM report WHERE position > 0 AND cpu_pct IS NOT NULL GROUP BY ALL
)
SELECT cluster_id, tick, count(*) AS n_workers,
    min(cpu_pct) AS min_cpu, median(cpu_pct)::DOUBLE AS median_cpu, max(cpu_pct) AS max_cpu,
    first(host ORDER BY cpu_pct DESC, first_position) AS busiest_host
FROM workers GROUP BY ALL HAVING count(*) >= 2
"""
