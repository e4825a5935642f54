"""Recover frames from malformed CSV deliveries.

Valid lines pass through without a shuffle. Malformed lines go through three steps: multiline
records are reassembled, the text is split into fields using lenient quoting rules, and the fields
are realigned on anchors, the columns that can be recognised by a regex pattern.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions import csv_text
from domewatch.functions.csv_text import (
    QUOTED_CONTENT_PATTERN,
    N_FIELDS,
    VALID_FIELD_PATTERN,
)
from domewatch.functions.sky import RA_PATTERN
from domewatch.functions.text import is_blank, matches
from domewatch.functions.values import DATE_PATTERN, TIME_PATTERN
from domewatch.operators.columns import with_pushdown_barrier
from domewatch.operators.deliveries import (
    LINES_PER_BLOCK,
    is_valid_line,
    parse_line_fields,
)
from domewatch.operators.ordered import with_preceding_aggregates
from domewatch.operators.skew import skew_join
from domewatch.schemas import OBSERVATION_COLUMNS
from domewatch.workspace import truncate_lineage

# (column that absorbs extra fields, anchor column after it, anchor pattern). Investigator names
# start with an initial, so their anchor is the first field that does not.
_ANCHOR_FIELDS = (
    ("object", "obs_timestamp", TIME_PATTERN),
    ("investigators", "obs_mode", r"(?!\p{L}\.).*"),
    ("title", "category", "SCIENCE|CALIB|ACQUISITION|TEST|TECHNICAL"),
    ("obs_type", "release_date", DATE_PATTERN),
    ("obs_name", "template_start", TIME_PATTERN),
    ("filter", "obs_mjd", r"[4-7]\d{4}\.\d+"),
)

# Inside quotes, only a quote before a comma or the end of the text closes the field.
_LENIENT_QUOTED_CONTENT = r'(?:[^"\\]++|\\.?|""|"(?!,|\z))*+'
_LENIENT_FIELD = rf'(?s),("{_LENIENT_QUOTED_CONTENT}"?|[^,]*+)'
_ENDS_IN_UNCLOSED_FIELD = (
    f'(?s)(?:(?>"{_LENIENT_QUOTED_CONTENT}"|(?!")[^,]*+),)*+"{_LENIENT_QUOTED_CONTENT}'
)
_ENDS_IN_OPEN_QUOTE = f'(?:{VALID_FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}'
_RECORD_START_PATTERN = rf"\A{VALID_FIELD_PATTERN},(?: *{RA_PATTERN} *,|(?:{VALID_FIELD_PATTERN},){{2}} *{DATE_PATTERN}[ T])"


def repair_records(lines: DataFrame) -> DataFrame:
    """Return one row per record in ``lines``, skipping only blank, header and ``#`` comment lines.

    Besides the observation columns, each row has the ``file_no`` and ``line_no`` where it starts,
    ``n_lines``, the comma-separated ``repairs`` applied, and a ``status``:

    - ``intact``: no repair was needed;
    - ``repaired``: all fields were recovered;
    - ``partial``: some fields are missing and left null, but the frame's ``dataset_id`` is known;
    - ``unrecoverable``: fields are missing, including the ``dataset_id``.

    ``damaged_text`` preserves the original text of every record that was not intact.
    """
    intact_records = parse_line_fields(lines.filter(is_valid_line())).withColumns(
        {"n_lines": F.lit(1), "status": F.lit("intact"), "repairs": F.lit("")}
    )
    text = F.col("damaged_text")
    is_comment = text.startswith("#") & ~text.rlike(_RECORD_START_PATTERN)
    malformed_records = rejoin_lines(
        truncate_lineage(lines.filter(~is_valid_line()))
    ).filter(~is_blank(text) & ~is_comment & (text != csv_text.HEADER_LINE))
    return _map_fields_to_columns(
        _realign_fields(_split_fields(malformed_records))
    ).unionByName(intact_records, allowMissingColumns=True)


def rejoin_lines(malformed_lines: DataFrame) -> DataFrame:
    """Group malformed lines into records: ``file_no``, ``line_no``, ``n_lines``, ``damaged_text``.

    A record's first line is merged with the fewest consecutive lines that complete it, or left alone
    if none do. A truncated line is therefore never merged with the next record.

    Each line is parsed independently. Only the quote state and field count propagate between lines,
    so a record may span any number of lines, and unrelated lines are never collected together.
    """
    line_no = F.col("line_no")
    lines = truncate_lineage(
        _resolve_quote_state(
            truncate_lineage(_parse_both_quote_states(malformed_lines))
        )
    )
    lines_with_end = skew_join(
        lines, _find_record_ends(lines), ["file_no", "start"], "left"
    )
    record_starts = lines_with_end.filter(line_no <= F.col("end")).select(
        "file_no", "line_no", "start"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    return (
        malformed_lines.join(record_starts, ["file_no", "line_no"], "left")
        .groupBy("file_no", F.coalesce("start", line_no).alias("start"))
        .agg(
            F.count("*").cast("int").alias("n_lines"),
            F.array_join(sorted_lines, "\n").alias("damaged_text"),
        )
        .withColumnRenamed("start", "line_no")
    )


def _line_window_args(*keys: str) -> dict:
    block = F.floor(F.col("line_no") / LINES_PER_BLOCK)
    return {"keys": keys, "order": ["line_no"], "block": block}


def _parse_both_quote_states(malformed_lines: DataFrame) -> DataFrame:
    """Parse each line for both possible initial states: ``inside`` and ``outside`` quotes."""
    line = F.col("line_text")
    opens_quote = matches(line, _ENDS_IN_OPEN_QUOTE) & ~line.startswith('",')
    is_start = (
        opens_quote | line.rlike(_RECORD_START_PATTERN) | (line == csv_text.HEADER_LINE)
    )

    def parse_with_prefix(prefix: str) -> Column:
        text = F.when(F.col("is_start"), line).otherwise(F.concat(F.lit(prefix), line))
        ends_in_open_quote = matches(text, _ENDS_IN_OPEN_QUOTE)
        return F.struct(
            (F.size(_extract_raw_fields(text)) - 1).alias("n_commas"),
            ends_in_open_quote.alias("ends_open"),
            (~ends_in_open_quote & csv_text.field_count(text).isNull()).alias(
                "is_misquoted"
            ),
            matches(F.concat(text, F.lit("\n")), _ENDS_IN_UNCLOSED_FIELD).alias(
                "leaves_open"
            ),
        )

    parse_results = parse_with_prefix('"').alias("inside"), parse_with_prefix(
        "x"
    ).alias("outside")
    return malformed_lines.withColumn("is_start", is_start).select(
        "file_no", "line_no", "is_start", *parse_results
    )


def _resolve_quote_state(parsed_lines: DataFrame) -> DataFrame:
    """Resolve each line's initial quote state and select the matching parse result as ``own``.

    ``start`` and ``first`` are the line number and parse result of the record's first line. A line
    either preserves the incoming quote state or sets it, so each line begins in the last state set.
    """
    inside = F.col("inside")
    outside = F.col("outside")
    preserves_state = inside["leaves_open"] & ~outside["leaves_open"]
    start_marker = F.when(F.col("is_start"), F.struct("line_no", outside))
    state_updates = {
        "begun": start_marker,
        "set": F.when(~preserves_state, F.struct("line_no", inside)),
    }
    record_start = F.coalesce(start_marker, "begun")
    return (
        with_preceding_aggregates(
            parsed_lines, state_updates, **_line_window_args("file_no")
        )
        .filter(record_start.isNotNull())
        .select(
            "file_no",
            "line_no",
            record_start["line_no"].alias("start"),
            record_start["outside"].alias("first"),
            F.when(F.col("set.inside.leaves_open"), inside)
            .otherwise(outside)
            .alias("own"),
        )
    )


def _find_record_ends(lines: DataFrame) -> DataFrame:
    """Find the ``end`` line of each multiline record.

    Extra fields are accepted only when valid quoting shows that the lines belong together.
    """
    line_counts = {
        "n_lines": F.lit(1),
        "n_commas": F.col("own.n_commas"),
        "n_misquoted": F.col("own.is_misquoted").cast("int"),
    }
    n_lines, n_commas, n_misquoted = (
        F.col(name) + increment for name, increment in line_counts.items()
    )
    has_all_fields = n_commas + 1 == N_FIELDS
    is_complete = F.when(
        F.col("first.ends_open"),
        ~F.col("own.ends_open")
        & (has_all_fields | (n_commas >= N_FIELDS) & (n_misquoted == 0)),
    ).otherwise(has_all_fields & (F.col("first.n_commas") + 1 < N_FIELDS))
    return (
        with_preceding_aggregates(
            lines, line_counts, aggregate=F.sum, **_line_window_args("file_no", "start")
        )
        .filter(is_complete & (n_lines == F.col("line_no") - F.col("start") + 1))
        .groupBy("file_no", "start")
        .agg(F.min("line_no").alias("end"))
    )


def _extract_raw_fields(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_LENIENT_FIELD))


def _split_fields(records: DataFrame) -> DataFrame:
    """Split each record into a ``fields`` array, tolerating doubled, stray and unclosed quotes."""

    def parse_field(field: Column) -> Column:
        quoted_content = F.regexp_extract(
            field, rf'(?s)\A"({_LENIENT_QUOTED_CONTENT})', 1
        )
        unescaped = F.regexp_replace(quoted_content, r'\\(["\\])|"(")', "$1$2")
        # Keep newlines in quoted fields; elsewhere they come from line wrapping and are removed.
        return F.when(field.startswith('"'), unescaped).otherwise(
            F.replace(field, F.lit("\n"))
        )

    return records.withColumn(
        "fields", F.transform(_extract_raw_fields(F.col("damaged_text")), parse_field)
    )


def _realign_fields(records: DataFrame) -> DataFrame:
    """Shift each anchor field back to its expected index, and set ``realigned`` if any moved.

    An anchor after its expected index indicates an unquoted comma, so the split value is rejoined.
    An anchor before it indicates a missing field. Any column since the previous anchor could be the
    missing one, so all of them become null and ``has_holes`` is set.
    """
    fields, shift = F.col("fields"), F.col("shift")
    records = records.withColumns(
        {"realigned": F.lit(False), "has_holes": F.lit(False)}
    )
    n_aligned = 0
    for merge_col, anchor_col, pattern in _ANCHOR_FIELDS:
        merge_index, anchor_index = map(
            OBSERVATION_COLUMNS.index, (merge_col, anchor_col)
        )
        remaining_fields = F.slice(fields, anchor_index + shift + 1, F.size(fields))
        merged_fields = F.concat(
            F.slice(fields, 1, merge_index),
            F.array(F.array_join(F.slice(fields, merge_index + 1, shift + 1), ",")),
            F.slice(fields, merge_index + shift + 2, F.size(fields)),
        )
        padding = F.array_repeat(F.lit(""), anchor_index - n_aligned)
        records = with_pushdown_barrier(
            records.withColumn(
                "shift", _find_anchor_shift(anchor_index, pattern, n_aligned)
            ),
            fields=F.when(shift > 0, merged_fields)
            .when(
                shift < 0,
                F.concat(F.slice(fields, 1, n_aligned), padding, remaining_fields),
            )
            .otherwise(fields),
            realigned=F.col("realigned") | (shift != 0),
            has_holes=F.col("has_holes") | (shift < 0),
        )
        n_aligned = anchor_index + 1
    return records


def _find_anchor_shift(anchor_index: int, pattern: str, n_aligned: int) -> Column:
    """Return the smallest shift at which the anchor pattern matches, or 0 if there is none.

    The search is bounded by the number of extra or missing fields.
    """
    fields = F.col("fields")
    shift_limit = F.greatest(F.size(fields) - N_FIELDS, F.lit(n_aligned - anchor_index))
    matching_shifts = F.filter(
        F.sequence(F.lit(0), shift_limit),
        lambda shift: matches(F.trim(F.get(fields, anchor_index + shift)), pattern),
    )
    anchor_in_bounds = F.size(fields) > anchor_index
    return F.coalesce(F.when(anchor_in_bounds, F.get(matching_shifts, 0)), F.lit(0))


def _map_fields_to_columns(records: DataFrame) -> DataFrame:
    """Map ``fields`` to the observation columns, and add ``status`` and ``repairs``.

    The last field of a truncated record may be incomplete, so it is discarded.
    """
    n_fields = F.size("fields")
    is_truncated = n_fields < N_FIELDS
    repair_flags = {
        "rejoined": F.col("n_lines") > 1,
        "requoted": csv_text.field_count(F.col("damaged_text")).isNull()
        & ~is_truncated,
        "realigned": F.col("realigned"),
        "trimmed": n_fields > N_FIELDS,
        "padded": is_truncated,
    }
    trusted_fields = F.transform(
        F.slice("fields", 1, n_fields - is_truncated.cast("int")),
        lambda text: F.when(text != "", text),
    )
    dataset_id = F.get("trusted", OBSERVATION_COLUMNS.index("dataset_id"))
    status = (
        F.when(~is_truncated & ~F.col("has_holes"), "repaired")
        .when(dataset_id.isNotNull(), "partial")
        .otherwise("unrecoverable")
    )
    return records.withColumn("trusted", trusted_fields).select(
        "file_no",
        "line_no",
        "n_lines",
        status.alias("status"),
        F.concat_ws(
            ",", *(F.when(applied, name) for name, applied in repair_flags.items())
        ).alias("repairs"),
        *(
            F.get("trusted", index).alias(name)
            for index, name in enumerate(OBSERVATION_COLUMNS)
        ),
        "damaged_text",
    )
