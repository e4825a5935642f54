"""DuckDB SQL equivalents of the queries in :mod:`domewatch.plans.steps`."""

from domewatch.plans.hosts_sql import (
    USAGE_CELL_EXPR,
    CPU_BAND_EXPR,
    MEM_BAND_EXPR,
    READINGS_CTE,
    REPORT_CTE,
    USAGE_STATUS_LINES,
)
from domewatch.plans.loads_sql import FLOAT_CASTS, trim_columns_sql
from domewatch.schemas import OBSERVATION_COLUMNS

TRIMMED_OBSERVATIONS = (
    f"SELECT {trim_columns_sql(OBSERVATION_COLUMNS)} FROM observations"
)

ROW_COUNT = "SELECT count(*) AS n_rows FROM observations"

DATASET_IDS = "SELECT dataset_id FROM observations"

PARSED_FLOATS = f"SELECT dataset_id, {FLOAT_CASTS} FROM observations"

TIMELY_POLLS = (
    "SELECT * EXCLUDE (free_text, top_text) FROM usage_samples WHERE latency_s < 4"
)

PARSED_MEMORY = (
    f"WITH {READINGS_CTE} SELECT sample_id, total_mib, used_mib FROM readings"
)

CPU_BANDS = (
    f"WITH {READINGS_CTE} SELECT sample_id, {CPU_BAND_EXPR} AS cpu_band FROM readings"
)

MEMORY_BANDS = (
    f"WITH {READINGS_CTE} SELECT sample_id, {MEM_BAND_EXPR} AS mem_band FROM readings"
)

USAGE_CELLS = (
    f"WITH {READINGS_CTE} SELECT sample_id, {USAGE_CELL_EXPR} AS cell FROM readings"
)

CELL_SAMPLES = f"""
WITH {REPORT_CTE}
SELECT cluster_id, tick, position, host, sample_id
FROM report LEFT JOIN shown USING (cluster_id, host, tick)
"""

LATEST_STATUS_LINES = f"""
SELECT * FROM ({USAGE_STATUS_LINES}) QUALIFY tick = max(tick) OVER (PARTITION BY cluster_id)
"""
