"""Builders for small test inputs. All names and measurements are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from domewatch.schemas import OBSERVATION_COLUMNS, TABLE_SCHEMAS
from domewatch.sources.tables import create_dataframe

# One minute before the daylight saving time gap in the test session's time zone.
START = datetime(2025, 3, 9, 1, 59)

DEFAULT_OBSERVATION = dict.fromkeys(OBSERVATION_COLUMNS) | {
    "object": "Abc 1",
    "right_ascension": "10:00:00.00",
    "declination": "-20:00:00.0",
    "obs_timestamp": "2023-05-01 03:00:00",
    "program_id": "P1",
    "investigators": "Ames, A.; Bell, B.",
    "obs_mode": "queue",
    "title": "Dust rings",
    "program_type": "normal",
    "instrument": "CAM",
    "category": "SCIENCE",
    "obs_type": "OBJECT",
    "obs_nature": "IMAGE",
    "dataset_id": "CAM.1",
    "obs_file": "cam_1.fits",
    "release_date": "2024-05-01",
    "obs_name": "block",
    "obs_id": "0001",
    "template_id": "CAM_img",
    "template_start": "2023-05-01T02:59:00",
    "exposition_time": "30.0",
    "filter_lambda_min": "400.0",
    "filter_lambda_max": "550.0",
    "filter": "G",
    "obs_mjd": "60065.125000",
    "airmass": "1.2",
    "seeing": "0.8",
    "position": "180 60",
}


def timestamp_at(offset_s: float) -> datetime:
    return START + timedelta(seconds=offset_s)


def make_observation(**overrides: str | None) -> tuple:
    """Build an ``observations`` row."""
    assert overrides.keys() <= DEFAULT_OBSERVATION.keys()
    return tuple((DEFAULT_OBSERVATION | overrides).values())


def csv_line(fields: Iterable[str | None]) -> str:
    """Format ``fields`` as a CSV line, quoting and escaping as needed."""

    def format_field(text: str | None) -> str:
        if text is None or not any(char in text for char in ',"\n'):
            return text or ""
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'

    return ",".join(map(format_field, fields))


def top_text(idle: float | str) -> str:
    return f"top - up 1 min\n%Cpu(s):  1.0 us,  0.0 ni,{idle:>5} id,  0.0 wa\n"


def free_text(total: int | str, used: int | str) -> str:
    return f"      total  used  free\nMem:  {total}  {used}  1\nSwap:  0  0  0\n"


def sample(
    sample_id, offset_s, cpu=5, mem=10, host="a", cluster=1, latency=0.5
) -> tuple:
    """Build a ``usage_samples`` row. A ``None`` percentage produces unparseable command output."""
    top_output = "top: failed" if cpu is None else top_text(100.0 - cpu)
    free_output = None if mem is None else free_text(100, mem)
    return (
        sample_id,
        cluster,
        host,
        timestamp_at(offset_s),
        latency,
        free_output,
        top_output,
    )


def make_df_output(*usage_pcts: int | str) -> str:
    lines = (
        f"/dev/nvme0n1p{n}  100  1  99  {pct}% /m{n}\n"
        for n, pct in enumerate(usage_pcts, 1)
    )
    return "Filesystem Blocks Used Free Use% Mounted\ntmpfs 9 0 9 0% /run\n" + "".join(
        lines
    )


def make_disk_report(
    report_id, phase, offset_s, *usage_pcts, run=1, host="a", cluster=1
) -> tuple:
    """Build a ``disk_reports`` row."""
    return (
        report_id,
        run,
        cluster,
        host,
        phase,
        timestamp_at(offset_s),
        make_df_output(*usage_pcts),
    )


def to_sexagesimal(ra_deg: float, dec_deg: float) -> dict[str, str]:
    """Convert coordinates in degrees to an observation's two sexagesimal string columns."""

    def format_coordinate(hundredths: int) -> str:
        minutes, remainder = divmod(hundredths, 6000)
        return f"{minutes // 60:02}:{minutes % 60:02}:{remainder / 100:05.2f}"

    return {
        "right_ascension": format_coordinate(round(ra_deg * 24000) % 8_640_000),
        "declination": "+-"[dec_deg < 0]
        + format_coordinate(round(abs(dec_deg) * 360000)),
    }


def make_table(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return create_dataframe(spark, rows, TABLE_SCHEMAS[table_name])


def make_observation_lines(
    spark: SparkSession, lines: Iterable[str], file_no: int = 1
) -> DataFrame:
    rows = [(file_no, line_no, line) for line_no, line in enumerate(lines, start=1)]
    return make_table(spark, "observation_lines", rows)


def write_table(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write ``rows`` to a single Parquet file using the schema of ``table_name``."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
