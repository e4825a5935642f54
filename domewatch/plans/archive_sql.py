"""DuckDB reference queries for :mod:`domewatch.plans.archive`.

Sky matching compares all pairs and grouping uses full transitive closures. This keeps the queries
simple, but suitable for small datasets only.
"""

from domewatch.plans.hosts_sql import WORD_PATTERN
from domewatch.schemas import NUMERIC_COLUMNS, OBSERVATION_COLUMNS

_DATE = r"(000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d{3})-\d\d-\d\d"
_TIME = _DATE + r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_SEXAGESIMAL = r"\d\d?:[0-5]?\d:[0-5]?\d(\.\d+)?"


def _try_cast_sql(column: str, pattern: str, data_type: str) -> str:
    text = f"trim({column}, ' ')"
    return f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS {data_type}), NULL)"


def _finite_number_sql(column: str) -> str:
    number = _try_cast_sql(column, _NUMBER, "DOUBLE")
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def _sexagesimal_seconds_sql(column: str, sign_pattern: str) -> str:
    text = f"trim({column}, ' ')"
    units, minutes, seconds = (
        f"split_part(ltrim({text}, '+-'), ':', {index})" for index in (1, 2, 3)
    )
    return f"""CASE WHEN regexp_full_match({text}, '{sign_pattern}{_SEXAGESIMAL}')
        THEN if({text} LIKE '-%', -1, 1) * (3600 * {units}::INT + 60 * {minutes}::INT + {seconds}::DECIMAL(27, 25))
        END"""


def _angular_separation_sql(ra: str, dec: str, other_ra: str, other_dec: str) -> str:
    return f"""degrees(2 * asin(least(1, sqrt(
        sin(radians({dec} - {other_dec}) / 2) ** 2 + cos(radians({dec})) * cos(radians({other_dec}))
        * sin(radians({ra} - {other_ra}) / 2) ** 2))))"""


TYPED_CTE = f"""
sexagesimal AS (
    SELECT *, {_sexagesimal_seconds_sql("right_ascension", "")} AS any_ra_s,
        {_sexagesimal_seconds_sql("declination", "[+-]?")} AS any_dec_s
    FROM observations
),
typed AS (
    SELECT *,
        {_try_cast_sql("obs_timestamp", _TIME, "TIMESTAMP")} AS observed_at,
        {_try_cast_sql("template_start", _TIME, "TIMESTAMP")} AS template_at,
        {_try_cast_sql("release_date", _DATE, "DATE")} AS released_on,
        CASE WHEN any_ra_s < 24 * 3600 THEN any_ra_s END AS ra_s,
        CASE WHEN abs(any_dec_s) <= 90 * 3600 THEN any_dec_s END AS dec_s,
        ra_s::DOUBLE / 240 AS ra_deg, dec_s::DOUBLE / 3600 AS dec_deg,
        {", ".join(f"{_finite_number_sql(name)} AS {name}_value" for name in NUMERIC_COLUMNS)},
        if(exposition_time_value >= 0, exposition_time_value, 0) AS exposure
    FROM sexagesimal
),
science AS (
    SELECT * FROM typed WHERE category = 'SCIENCE' AND ra_deg IS NOT NULL AND dec_deg IS NOT NULL
)"""

_CELLS_CTE = """
cells AS (
    SELECT * FROM observations UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)"""

_INVESTIGATOR_NAMES = """[
    trim(name, ' ') FOR name IN string_split(investigators, ';') IF trim(name, ' ') <> '']"""

_WITHIN_ARCMINUTE = f"""b.dec_deg BETWEEN a.dec_deg - 0.02 AND a.dec_deg + 0.02
    AND {_angular_separation_sql("a.ra_deg", "a.dec_deg", "b.ra_deg", "b.dec_deg")} <= 1 / 60"""


def parse_float_sql(text: str, data_type: str = "FLOAT") -> str:
    """Build a SQL expression that matches the lenient number parsing used during ingestion."""
    trimmed = rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return f"""TRY_CAST(CASE
        WHEN regexp_full_match({trimmed}, '{_NUMBER}[fFdD]?') THEN rtrim({trimmed}, 'fFdD')
        WHEN regexp_full_match({trimmed}, '(?i)[+-]?inf(inity)?|nan') THEN {trimmed}
    END AS {data_type})"""


FLOAT_PARSE_AUDIT = f"""
WITH {_CELLS_CTE},
parsed AS (
    SELECT *, {parse_float_sql("text")} AS narrow, {parse_float_sql("text", "DOUBLE")} AS wide
    FROM cells WHERE column_name IN {NUMERIC_COLUMNS}
)
SELECT column_name,
    count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (trim(text, ' ') = '') AS n_blank,
    count(*) FILTER (isfinite(narrow)) AS n_finite,
    count(*) FILTER (NOT isfinite(narrow)) AS n_nonfinite,
    count(*) - n_null - n_blank - n_finite - n_nonfinite AS n_bad,
    min(narrow) FILTER (isfinite(narrow)) AS min_value,
    max(narrow) FILTER (isfinite(narrow)) AS max_value,
    max(abs(narrow::DOUBLE - wide)) FILTER (isfinite(narrow)) AS max_error
FROM parsed GROUP BY column_name
"""

COLUMN_PROFILE = f"""
WITH {_CELLS_CTE},
counted AS (SELECT *, count(text) OVER (PARTITION BY column_name, text) AS n FROM cells)
SELECT column_name,
    count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (trim(text, ' ') = '') AS n_blank,
    count(DISTINCT text) AS n_distinct,
    max(length(text))::INTEGER AS max_length,
    first(text ORDER BY n DESC, text) AS top_value,
    max(n) AS top_count
FROM counted GROUP BY column_name
"""

_DIFFERING_COLUMNS = ", ".join(
    f"""CASE WHEN count(DISTINCT ["{name}"]) > 1 THEN '{name}' END"""
    for name in OBSERVATION_COLUMNS
)

DATASET_ID_CONFLICTS = f"""
SELECT dataset_id, count(*) AS n_rows, count(DISTINCT observations) AS n_versions,
    concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM observations WHERE dataset_id IS NOT NULL GROUP BY dataset_id HAVING count(*) > 1
"""

INCONSISTENT_FRAMES = f"""
WITH {TYPED_CTE},
pointed AS (
    SELECT *, regexp_extract_all(position, '{WORD_PATTERN}')[2] AS elevation_text,
        {_finite_number_sql("elevation_text")} AS elevation
    FROM typed
),
vetted AS (
    SELECT dataset_id, instrument, observed_at,
        obs_mjd_value >= 0 AND abs((obs_mjd_value - 40587) * 86400 - epoch(observed_at)) > 2
            AS mjd_disagrees,
        airmass_value >= 0 AND abs(airmass_value * sin(radians(elevation)) - 1) > 0.1
            AS airmass_disagrees,
        released_on < observed_at::DATE AS released_early,
        template_at > observed_at AS template_starts_late,
        filter_lambda_min_value > filter_lambda_max_value AND filter_lambda_max_value >= 0
            AS filter_limits_swapped
    FROM pointed
)
SELECT dataset_id, instrument, observed_at, rule
FROM vetted
UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (dataset_id, instrument, observed_at))))
WHERE is_broken
"""

CALIBRATION_MATCHES = f"""
WITH {TYPED_CTE},
frames AS (
    SELECT *, row_number() OVER () AS frame_no FROM typed
    WHERE category = 'SCIENCE' AND instrument IS NOT NULL AND observed_at IS NOT NULL
),
flats AS (
    SELECT * FROM typed
    WHERE category = 'CALIB' AND obs_type = 'FLAT,LAMP' AND dataset_id IS NOT NULL
)
SELECT f.dataset_id, f.instrument, f."filter", f.observed_at, c.dataset_id AS calibration_id,
    (epoch_us(f.observed_at) - epoch_us(c.observed_at)) / 1e6 AS age_s
FROM frames f LEFT JOIN flats c ON c.instrument = f.instrument
    AND c."filter" IS NOT DISTINCT FROM f."filter" AND c.observed_at <= f.observed_at
QUALIFY row_number() OVER (PARTITION BY frame_no ORDER BY c.observed_at DESC, c.dataset_id DESC) = 1
"""

PROGRAM_TOTALS = f"""
WITH {TYPED_CTE}
SELECT program_id, count(*) AS n_frames, count(DISTINCT obs_id) AS n_blocks,
    sum(exposure) AS exposure_s, sum(if(category = 'SCIENCE', exposure, 0)) AS science_s,
    min(observed_at) AS first_at, max(observed_at) AS last_at
FROM (SELECT DISTINCT * FROM typed) GROUP BY program_id
"""

INSTRUMENT_NIGHTS = f"""
WITH {TYPED_CTE},
frames AS (
    SELECT instrument, (observed_at - INTERVAL 12 HOURS)::DATE AS night, exposure,
        (epoch_us(observed_at) - epoch_us(night::TIMESTAMP)) / 1e6 AS start_s
    FROM typed
    WHERE instrument IS NOT NULL AND observed_at IS NOT NULL
        AND exposition_time_value BETWEEN 0 AND 86400
),
swept AS (
    SELECT *, max(start_s + exposure) OVER (
        PARTITION BY instrument, night ORDER BY start_s
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached_s
    FROM frames
)
SELECT instrument, night, count(*) AS n_frames, sum(exposure) AS exposure_s,
    sum(greatest(0, start_s + exposure - greatest(start_s, reached_s))) AS open_s,
    max(start_s + exposure) - min(start_s) AS span_s
FROM swept GROUP BY ALL
"""

TEMPLATE_RUNS = f"""
WITH {TYPED_CTE},
frames AS (
    SELECT obs_id, template_id, template_at, epoch_us(observed_at) AS micros,
        lag(micros) OVER (PARTITION BY obs_id, template_id, template_at ORDER BY micros) AS previous
    FROM typed
    WHERE obs_id IS NOT NULL AND template_id IS NOT NULL
        AND template_at IS NOT NULL AND observed_at IS NOT NULL
)
SELECT obs_id, template_id, template_at, count(*) AS n_frames,
    (min(micros) - epoch_us(template_at)) / 1e6 AS setup_s,
    max(micros - previous) / 1e6 AS longest_gap_s
FROM frames GROUP BY obs_id, template_id, template_at
"""

TOP_TARGETS = """
WITH targets AS (
    SELECT instrument, trim(object, ' ') AS target, count(*) AS n_frames,
        count(DISTINCT program_id) AS n_programs
    FROM observations WHERE category = 'SCIENCE' AND instrument IS NOT NULL AND target <> ''
    GROUP BY ALL
)
SELECT instrument,
    row_number() OVER (PARTITION BY instrument ORDER BY n_frames DESC, target)::INTEGER AS place,
    target, n_frames, n_programs
FROM targets QUALIFY place <= 10
"""

WAVELENGTH_COVERAGE = f"""
WITH {TYPED_CTE}
SELECT instrument, bin::INTEGER AS bin_from_nm, count(*) AS n_frames, sum(exposure) AS exposure_s
FROM typed JOIN range(0, 100000, 50) AS bins(bin)
    ON bin < filter_lambda_max_value AND bin + 50 > filter_lambda_min_value
WHERE instrument IS NOT NULL AND 0 < filter_lambda_min_value
    AND filter_lambda_min_value < filter_lambda_max_value AND filter_lambda_max_value <= 100000
GROUP BY ALL
"""

INVESTIGATOR_TOTALS = f"""
WITH {TYPED_CTE},
credits AS (
    SELECT program_id, exposure, names[1] AS leader, unnest(list_distinct(names)) AS investigator
    FROM (SELECT *, {_INVESTIGATOR_NAMES} AS names FROM typed)
)
SELECT investigator, count(*) AS n_frames, count(DISTINCT program_id) AS n_programs,
    count(DISTINCT program_id) FILTER (investigator = leader) AS n_led, sum(exposure) AS exposure_s
FROM credits GROUP BY investigator
"""

INVESTIGATOR_GROUPS = f"""
WITH RECURSIVE
members AS (SELECT DISTINCT investigators AS team, unnest({_INVESTIGATOR_NAMES}) AS name FROM observations),
links AS (SELECT DISTINCT a.team, b.team AS other FROM members a JOIN members b USING (name)),
reach(team, other) AS (
    SELECT * FROM links
    UNION
    SELECT reach.team, links.other FROM reach JOIN links ON links.team = reach.other
),
first_names AS (SELECT team AS other, min(name) AS first_name FROM members GROUP BY team),
named AS (
    SELECT team, min(first_name) AS group_name
    FROM reach JOIN first_names USING (other) GROUP BY team
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size
FROM (SELECT DISTINCT name AS investigator, group_name FROM members JOIN named USING (team))
"""

SKY_COVERAGE = f"""
WITH {TYPED_CTE}
SELECT (10 * floor(floor(ra_s) / 2400))::INTEGER AS ra_from,
    least(10 * floor(floor(dec_s) / 36000), 80)::INTEGER AS dec_from,
    count(*) AS n_frames, count(DISTINCT program_id) AS n_programs, sum(exposure) AS exposure_s
FROM science GROUP BY ALL
"""

CONE_SEARCH = f"""
WITH {TYPED_CTE}
SELECT dataset_id, object, ra_deg, dec_deg,
    {_angular_separation_sql("ra_deg", "dec_deg", "1", "(-30)")} AS separation_deg
FROM typed WHERE ra_deg IS NOT NULL AND dec_deg IS NOT NULL AND separation_deg <= 5
"""

REPEAT_POINTINGS = f"""
WITH {TYPED_CTE},
pointings AS (
    SELECT DISTINCT program_id, right_ascension, declination, ra_deg, dec_deg
    FROM science WHERE program_id IS NOT NULL
)
SELECT a.program_id, a.right_ascension, a.declination,
    count(DISTINCT b.program_id) FILTER (b.program_id <> a.program_id) AS n_other_programs
FROM pointings a JOIN pointings b ON {_WITHIN_ARCMINUTE}
GROUP BY ALL
"""

SKY_FIELDS = f"""
WITH RECURSIVE {TYPED_CTE},
positions AS (SELECT DISTINCT [right_ascension, declination] AS spot, ra_deg, dec_deg FROM science),
links AS (SELECT a.spot, b.spot AS other FROM positions a JOIN positions b ON {_WITHIN_ARCMINUTE}),
reach(spot, other) AS (
    SELECT * FROM links
    UNION
    SELECT reach.spot, links.other FROM reach JOIN links ON links.spot = reach.other
)
SELECT spot[1] AS right_ascension, spot[2] AS declination,
    min(other)[1] AS field_ra, min(other)[2] AS field_dec, count(*) AS field_size
FROM reach GROUP BY spot
"""

SEEING_AIRMASS_FIT = f"""
WITH {TYPED_CTE},
points AS (
    SELECT instrument, airmass_value, ln(airmass_value) AS x, ln(seeing_value) AS y
    FROM typed WHERE instrument IS NOT NULL AND airmass_value >= 1 AND seeing_value > 0
),
fits AS (
    SELECT instrument, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM points GROUP BY instrument HAVING count(DISTINCT airmass_value) >= 3
)
SELECT instrument, count(*) AS n_rows, exp(a) AS zenith_seeing, b AS exponent,
    sqrt(avg((y - a - b * x) ** 2)) AS rmse
FROM points LEFT JOIN fits USING (instrument) GROUP BY instrument, a, b
"""
