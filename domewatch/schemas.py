"""Schemas of the input tables and observation datasets."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fields of an observation record, in file order.
OBSERVATION_COLUMNS = (
    "object",
    "right_ascension",
    "declination",
    "obs_timestamp",
    "program_id",
    "investigators",
    "obs_mode",
    "title",
    "program_type",
    "instrument",
    "category",
    "obs_type",
    "obs_nature",
    "dataset_id",
    "obs_file",
    "release_date",
    "obs_name",
    "obs_id",
    "template_id",
    "template_start",
    "exposition_time",
    "filter_lambda_min",
    "filter_lambda_max",
    "filter",
    "grism",
    "grating",
    "slit",
    "obs_mjd",
    "airmass",
    "seeing",
    "distance",
    "position",
)

# Measurement columns, published with numeric types.
NUMERIC_COLUMNS = (
    "exposition_time",
    "filter_lambda_min",
    "filter_lambda_max",
    "obs_mjd",
    "airmass",
    "seeing",
)

# Host names are not unique across clusters, so a machine is identified by a composite key.
HOST_KEY = ("cluster_id", "host")

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RAW_COLUMN_TYPES = dict.fromkeys(OBSERVATION_COLUMNS, _TEXT)
_PARSED_COLUMN_TYPES = _RAW_COLUMN_TYPES | dict.fromkeys(NUMERIC_COLUMNS, FloatType())

RAW_OBSERVATIONS = _build_schema(**_RAW_COLUMN_TYPES)
PUBLISHED_OBSERVATIONS = _build_schema(**_PARSED_COLUMN_TYPES, oid=_LONG)
MONTHLY_OBSERVATIONS = _build_schema(**_PARSED_COLUMN_TYPES, obs_month=_TEXT)
INGESTED_OBSERVATIONS = _build_schema(**_PARSED_COLUMN_TYPES, file_no=_LONG)
ARCHIVED_OBSERVATIONS = _build_schema(
    **_RAW_COLUMN_TYPES, origin=_TEXT, merge_no=_LONG, obs_month=_TEXT
)
STAGED_LINES = _build_schema(**_RAW_COLUMN_TYPES, file_no=_LONG, oid=_LONG)
STAGED_DELIVERIES = _build_schema(
    **_RAW_COLUMN_TYPES, file_no=_LONG, oid=_LONG, load_no=_LONG
)
FRAME_VERSIONS = _build_schema(
    **_RAW_COLUMN_TYPES,
    version_no=_LONG,
    from_file_no=_LONG,
    from_line_no=_LONG,
    digest=BinaryType(),
    is_first=BooleanType(),
    run_no=_LONG,
)

TABLE_SCHEMAS = {
    "observations": RAW_OBSERVATIONS,
    "observation_lines": _build_schema(file_no=_LONG, line_no=_LONG, line_text=_TEXT),
    "cluster_masters": _build_schema(cluster_id=_LONG, host=_TEXT, machine_type=_TEXT),
    "cluster_workers": _build_schema(cluster_id=_LONG, line_no=_LONG, host=_TEXT),
    "usage_samples": _build_schema(
        sample_id=_LONG,
        cluster_id=_LONG,
        host=_TEXT,
        ts=_TIME,
        latency_s=DoubleType(),
        free_text=_TEXT,
        top_text=_TEXT,
    ),
    "usage_replies": _build_schema(
        reply_id=_LONG, cluster_id=_LONG, host=_TEXT, ts=_TIME, reply_text=_TEXT
    ),
    "disk_reports": _build_schema(
        report_id=_LONG,
        run_id=_LONG,
        cluster_id=_LONG,
        host=_TEXT,
        phase=_TEXT,
        ts=_TIME,
        df_text=_TEXT,
    ),
    "integer_values": _build_schema(value_id=_LONG, series_id=_LONG, x=_LONG),
}
