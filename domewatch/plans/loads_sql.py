"""DuckDB SQL equivalents of the queries in :mod:`domewatch.plans.loads`.

Non-consecutive row ids are unpredictable, so the ``*_WITHOUT_IDS`` statements omit ``oid``.
"""

from domewatch.plans.archive_sql import TYPED_CTE, parse_float_sql
from domewatch.schemas import NUMERIC_COLUMNS, OBSERVATION_COLUMNS

_QUOTED_CONTENT = r'(?:[^"\\]|\\.)*'
_WELL_FORMED_FIELD = f'(?:"{_QUOTED_CONTENT}"|[^,"]*)'
# After a misplaced quote, the field is read verbatim up to the next comma.
_ANY_FIELD = rf',("{_QUOTED_CONTENT}(?:"[^,]*|\\?$)|[^,]*)'

COLUMN_LIST = ", ".join(f'"{name}"' for name in OBSERVATION_COLUMNS)
FLOAT_CASTS = ", ".join(
    f"{parse_float_sql(name)} AS {name}" for name in NUMERIC_COLUMNS
)


def trim_columns_sql(column_names) -> str:
    """Build SQL that mimics a default CSV round trip: trim values and null out empty strings."""
    padding_pattern = r"^[\x00-\x20]+|[\x00-\x20]+$"
    return ", ".join(
        f"""nullif(regexp_replace("{name}", '{padding_pattern}', '', 'g'), '') AS "{name}" """
        for name in column_names
    )


_FIELDS_AS_COLUMNS = ", ".join(
    f"""nullif(fields[{index}], '') AS "{name}" """
    for index, name in enumerate(OBSERVATION_COLUMNS, start=1)
)

DELIVERED_CTE = rf"""
split_lines AS (
    SELECT *, [
        CASE WHEN field <> '"' AND regexp_full_match(field, '"{_QUOTED_CONTENT}"?')
            THEN regexp_replace(regexp_extract(field, '^"({_QUOTED_CONTENT})', 1), '\\(["\\])', '\1', 'g')
            ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, '{_ANY_FIELD}', 1)
    ] AS fields
    FROM observation_lines WHERE trim(line_text, ' ') <> ''
),
delivered AS (
    SELECT {_FIELDS_AS_COLUMNS}, file_no, line_no, line_text,
        CASE WHEN regexp_full_match(line_text, '{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*')
            THEN len(fields)::INTEGER END AS n_fields,
        CASE WHEN n_fields IS NULL THEN 'bad_quoting'
            WHEN n_fields < 32 THEN 'too_few_fields'
            WHEN n_fields > 32 THEN 'too_many_fields'
            WHEN line_text = '{",".join(OBSERVATION_COLUMNS)}' THEN 'header'
        END AS reason
    FROM split_lines
),
parsed AS (SELECT * REPLACE ({FLOAT_CASTS}) FROM delivered),
winners AS (
    SELECT * FROM delivered WHERE reason IS NULL AND dataset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY file_no DESC, line_no DESC) = 1
)"""

STAGED_WITHOUT_IDS = f"WITH {DELIVERED_CTE} SELECT {COLUMN_LIST} FROM delivered"

LOADED_WITHOUT_IDS = f"WITH {DELIVERED_CTE} SELECT {COLUMN_LIST} FROM parsed"

PUBLISHED_WITHOUT_IDS = f"""
SELECT * REPLACE (
    {FLOAT_CASTS}, {trim_columns_sql(name for name in OBSERVATION_COLUMNS if name not in NUMERIC_COLUMNS)}
) FROM observations
"""

_NUMERIC_COUNT_EXPR = " + ".join(f"count({name})" for name in NUMERIC_COLUMNS)

LOAD_RECONCILIATION = f"""
WITH {DELIVERED_CTE},
outputs(output_name, n, n_numeric) AS (
    SELECT 'staged', count(*), {_NUMERIC_COUNT_EXPR} FROM delivered
    UNION ALL SELECT 'parsed_csv', count(*), {_NUMERIC_COUNT_EXPR} FROM parsed
    UNION ALL SELECT 'parsed_parquet', count(*), {_NUMERIC_COUNT_EXPR} FROM parsed
)
SELECT output_name, n AS n_source, n AS n_rows, n AS n_oids, 0::BIGINT AS n_missing, n_numeric
FROM outputs
"""

CSV_LINE_QUARANTINE = f"""
WITH {DELIVERED_CTE}
SELECT file_no, line_no, reason, n_fields, line_text FROM delivered WHERE reason IS NOT NULL
"""

CONSECUTIVE_ROW_NUMBERS = """
SELECT file_no, line_no, row_number() OVER (ORDER BY file_no, line_no) - 1 AS oid
FROM observation_lines WHERE trim(line_text, ' ') <> ''
"""

_FIELDS_EQUAL_EXPR = " AND ".join(
    f"""nullif(o."{name}", '') IS NOT DISTINCT FROM w."{name}" """
    for name in OBSERVATION_COLUMNS
)

DELIVERY_CHANGES = f"""
WITH {DELIVERED_CTE}
SELECT w.dataset_id, file_no, line_no, count(o.dataset_id) AS n_stored,
    CASE WHEN n_stored = 0 THEN 'new' WHEN bool_or({_FIELDS_EQUAL_EXPR}) THEN 'same' ELSE 'changed' END
        AS change_kind
FROM winners w LEFT JOIN observations o ON o.dataset_id = w.dataset_id
GROUP BY w.dataset_id, file_no, line_no
"""

UPSERT_OBSERVATIONS = f"""
WITH {DELIVERED_CTE}
SELECT *, 'kept' AS origin FROM observations ANTI JOIN winners USING (dataset_id)
UNION ALL
SELECT {COLUMN_LIST}, 'replaced' FROM winners SEMI JOIN observations USING (dataset_id)
UNION ALL
SELECT {COLUMN_LIST}, 'inserted' FROM winners ANTI JOIN observations USING (dataset_id)
"""

_EMPTY_AS_NULL = ", ".join(
    f"""nullif("{name}", '') AS "{name}" """ for name in OBSERVATION_COLUMNS
)

FRAME_HISTORY = f"""
WITH {DELIVERED_CTE},
originals AS (SELECT DISTINCT {_EMPTY_AS_NULL} FROM observations WHERE dataset_id <> ''),
sole AS (
    SELECT dataset_id, [{COLUMN_LIST}] AS original FROM originals
    QUALIFY count(*) OVER (PARTITION BY dataset_id) = 1
),
changes AS (
    SELECT {COLUMN_LIST}, file_no, line_no FROM delivered LEFT JOIN sole USING (dataset_id)
    WHERE reason IS NULL AND dataset_id IS NOT NULL
    QUALIFY [{COLUMN_LIST}] IS DISTINCT FROM coalesce(
        lag([{COLUMN_LIST}]) OVER (PARTITION BY dataset_id ORDER BY file_no, line_no), original)
),
versions AS (
    SELECT *, 0::BIGINT AS version_no, NULL::BIGINT AS from_file_no, NULL::BIGINT AS from_line_no
    FROM originals
    UNION ALL
    SELECT {COLUMN_LIST}, row_number() OVER (PARTITION BY dataset_id ORDER BY file_no, line_no),
        file_no, line_no
    FROM changes
)
SELECT v.*, n.from_file_no AS to_file_no, n.from_line_no AS to_line_no
FROM versions v
LEFT JOIN versions n ON n.dataset_id = v.dataset_id AND n.version_no = v.version_no + 1
"""

ALL_OBSERVATIONS = "SELECT * FROM observations"

TYPED_OBSERVATIONS = f"""
WITH {TYPED_CTE}
SELECT dataset_id, observed_at, template_at, released_on, ra_deg, dec_deg,
    {", ".join(f"{name}_value AS {name}" for name in NUMERIC_COLUMNS)}
FROM typed
"""

PARTITIONED_PUBLISH = f"""
WITH {TYPED_CTE}
SELECT coalesce(strftime(observed_at, '%Y-%m'), 'unknown') AS obs_month,
    count(*) AS n_rows, count(DISTINCT dataset_id) AS n_datasets
FROM typed GROUP BY ALL
"""
