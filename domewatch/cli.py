"""Spark jobs for a telescope archive and for the compute clusters that process it."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from domewatch.catalog import discover_queries
from domewatch.jobs import archive, cluster_check, compaction, load, monitoring
from domewatch.jobs.history import FrameHistory
from domewatch.operators.monitor import usage_report
from domewatch.operators.readings import DEFAULT_INTERVAL_S
from domewatch.schemas import TABLE_SCHEMAS
from domewatch.session import build_session
from domewatch.sources.files import parquet_scan, parquet_sink
from domewatch.sources.tables import read_table, read_table_stream
from domewatch.streaming import alerts, deliveries, disks, integers, monitor
from domewatch.streaming.job import PERIOD_S, StreamJob

log = logging.getLogger(__name__)

Args = argparse.Namespace

STREAMS = (
    "usage",
    "status-lines",
    "latest-status",
    "sliding-load",
    "band-changes",
    "silence-alerts",
    "disk-pairs",
    "running-squares",
    "ingest",
    "stage-new-files",
)


def run_load(spark: SparkSession, args: Args) -> None:
    """Stage observation CSV with row ids, then publish it with parsed floats."""
    load.load_observations(spark, args.source, args.target, args.name)


def run_stage(spark: SparkSession, args: Args) -> None:
    """Store observation CSV as raw Parquet with row ids."""
    load.stage_observations(spark, args.source, args.target, args.name)


def run_publish(spark: SparkSession, args: Args) -> None:
    """Publish staged observations as CSV and Parquet with parsed floats."""
    load.publish_observations(spark, args.target, args.name)


def run_reconcile(spark: SparkSession, args: Args) -> None:
    """Check that the three outputs of a load account for its source, and fail if not."""
    n_source_lines = load.count_source_lines(spark, args.source)
    load.reconcile(spark, load.Outputs(args.target, args.name), n_source_lines).show()


def run_compact_files(spark: SparkSession, args: Args) -> None:
    """Replace the small and the oversized files of a Parquet folder, keeping the old ones aside."""
    compaction.compact_dataset(spark, args.target, args.file_mib << 20)
    log.info("Replaced files are kept in %s", compaction.get_backup_dir(args.target))


def run_create_archive(spark: SparkSession, args: Args) -> None:
    """Store the observations table as an archive that deliveries can be merged into."""
    archive.Archive(spark, args.target).create(
        read_table(spark, args.data_dir, "observations")
    )


def run_merge(spark: SparkSession, args: Args) -> None:
    """Merge the observation_lines table into the archive at the target."""
    lines = read_table(spark, args.data_dir, "observation_lines")
    archive.Archive(spark, args.target).merge_deliveries(lines, args.quarantine)


def run_compact_archive(spark: SparkSession, args: Args) -> None:
    """Rewrite the archive's months without the rows that merges have superseded."""
    archive.Archive(spark, args.target).compact()


def run_add_history(spark: SparkSession, args: Args) -> None:
    """Add the observation_lines table to the history of frames, starting it from observations."""
    history = FrameHistory(spark, args.target)
    history.start(read_table(spark, args.data_dir, "observations"))
    history.add_deliveries(read_table(spark, args.data_dir, "observation_lines"))


def run_archive_as_of(spark: SparkSession, args: Args) -> None:
    """Write the frames as they stood after a delivery, from their history."""
    frames = FrameHistory(spark, args.history).as_of(args.file_no)
    log.info("%d rows written to %s", parquet_sink(frames, args.target), args.target)


def run_publish_months(spark: SparkSession, args: Args) -> None:
    """Publish the observations table in one folder per month."""
    observations = read_table(spark, args.data_dir, "observations")
    archive.publish_by_month(observations, args.target, args.month)


def run_sum_of_squares(spark: SparkSession, args: Args) -> None:
    """Check the cluster with a map-reduce whose answer is known."""
    cluster_check.sum_of_squares(spark, args.stop, args.slices)


def run_usage_report(spark: SparkSession, args: Args) -> None:
    """Write the CPU and memory use of every listed host in every tick."""
    samples = read_table(spark, args.data_dir, "usage_samples")
    report = usage_report(samples, _load_roster(spark, args), args.interval)
    log.info("%d cells written", parquet_sink(report, f"{args.target}/usage_report"))


def run_status_lines(spark: SparkSession, args: Args) -> None:
    """Write the monitor's line for every cluster and tick, and show the latest ones."""
    samples = read_table(spark, args.data_dir, "usage_samples")
    monitoring.write_status_lines(
        samples, _load_roster(spark, args), args.target, args.interval
    )
    parquet_scan(spark, f"{args.target}/latest_lines").orderBy("cluster_id").show(
        truncate=False
    )


def run_query(spark: SparkSession, args: Args) -> None:
    """Run a named query, and show the start of its result or write all of it."""
    result = discover_queries()[args.query](spark, args.data_dir)
    if args.output:
        log.info(
            "%d rows written to %s", parquet_sink(result, args.output), args.output
        )
    else:
        result.show(truncate=False)


def run_stream(spark: SparkSession, args: Args) -> None:
    """Run a stream over the files that land in a folder, resuming where it last stopped."""
    job = _build_stream_job(spark, args)
    job.run(args.every)
    if args.compact:
        job.compact()
    if args.output:
        log.info(
            "%d rows written to %s", parquet_sink(job.read(), args.output), args.output
        )


def run_raise_alerts(spark: SparkSession, args: Args) -> None:
    """Raise the last alerts of a stopped silence-alerts stream, once polling itself has ended."""
    alerts.raise_pending_alerts(spark, args.target)


def _build_stream_job(spark: SparkSession, args: Args) -> StreamJob:
    target = args.target
    interval = args.interval
    period = args.period

    def read_stream(table: str = "usage_samples") -> DataFrame:
        return read_table_stream(spark, args.inbox, TABLE_SCHEMAS[table])

    def get_roster() -> DataFrame:
        if not args.data_dir:
            raise SystemExit(
                f"The {args.stream} stream needs --data-dir for its host lists"
            )
        return _load_roster(spark, args).persist()

    match args.stream:
        case "usage":
            return monitor.usage_stream(
                read_stream(), get_roster(), target, interval, period
            )
        case "status-lines":
            replies = read_stream("usage_replies")
            return monitor.status_line_stream(
                replies, get_roster(), target, interval, period
            )
        case "latest-status":
            return monitor.latest_status_stream(read_stream(), target, interval)
        case "sliding-load":
            return monitor.sliding_load_stream(read_stream(), target, interval, period)
        case "band-changes":
            return alerts.band_change_stream(read_stream(), target, interval, period)
        case "silence-alerts":
            return alerts.silence_alert_stream(read_stream(), target, interval, period)
        case "disk-pairs":
            return disks.disk_pairing_stream(
                read_stream("disk_reports"), target, period
            )
        case "running-squares":
            return integers.running_squares_stream(
                read_stream("integer_values"), target
            )
        case "ingest":
            files = deliveries.read_deliveries(spark, args.inbox)
            return deliveries.observations_ingest_stream(files, target)
        case _:
            files = deliveries.read_deliveries(spark, args.inbox)
            return deliveries.incremental_file_load(files, target)


def _load_roster(spark: SparkSession, args: Args) -> DataFrame:
    return monitoring.read_roster(spark, args.data_dir, report_to=args.target)


_ARGUMENTS = {
    "source": {"help": "URI of the headerless CSV: a file, a folder or a pattern"},
    "target": {"help": "URI of the folder to write to"},
    "name": {"help": "name of the dataset, from which its outputs are named"},
    "data_dir": {"help": "URI of the folder that holds the tables as NAME.parquet"},
    "quarantine": {"help": "URI for the lines that cannot be merged"},
    "history": {"help": "URI of the history of frames"},
    "file_no": {"type": int, "help": "number of the last delivery that counts"},
    "inbox": {"help": "URI of the folder in which new files land"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": list(discover_queries()),
        "metavar": "query",
        "help": "one of those below",
    },
    "--data-dir": {
        "help": "URI of the folder with the host lists, for usage and status-lines"
    },
    "--output": {"help": "URI to write the whole result to, as Parquet"},
    "--file-mib": {
        "type": int,
        "default": compaction.TARGET_BYTES >> 20,
        "help": "size of a file",
    },
    "--month": {"help": "replace only this month, given as YYYY-MM"},
    "--stop": {
        "type": int,
        "default": cluster_check.DEFAULT_STOP,
        "help": "end of the range",
    },
    "--slices": {
        "type": int,
        "default": cluster_check.DEFAULT_SLICES,
        "help": "number of tasks",
    },
    "--interval": {
        "type": int,
        "default": DEFAULT_INTERVAL_S,
        "help": "seconds between polls",
    },
    "--every": {
        "type": int,
        "help": "keep running, with a batch every so many seconds",
    },
    "--period": {"type": int, "default": PERIOD_S, "help": "seconds per result folder"},
    "--compact": {
        "action": "store_true",
        "help": "afterwards, leave one stored row per key",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="domewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, arguments: str, epilog: str | None = None
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    query_help = "\n".join(
        f"{name:28}{inspect.getdoc(query)}"
        for name, query in discover_queries().items()
    )
    add_command("load", run_load, "source target name")
    add_command("stage", run_stage, "source target name")
    add_command("publish", run_publish, "target name")
    add_command("reconcile", run_reconcile, "source target name")
    add_command("compact-files", run_compact_files, "target --file-mib")
    add_command("create-archive", run_create_archive, "data_dir target")
    add_command("merge", run_merge, "data_dir target quarantine")
    add_command("compact-archive", run_compact_archive, "target")
    add_command("add-history", run_add_history, "data_dir target")
    add_command("archive-as-of", run_archive_as_of, "history file_no target")
    add_command("publish-months", run_publish_months, "data_dir target --month")
    add_command("sum-of-squares", run_sum_of_squares, "--stop --slices")
    add_command("usage-report", run_usage_report, "data_dir target --interval")
    add_command("status-lines", run_status_lines, "data_dir target --interval")
    stream_options = "--data-dir --interval --every --period --compact --output"
    add_command("stream", run_stream, f"stream inbox target {stream_options}")
    add_command("raise-alerts", run_raise_alerts, "target")
    add_command("query", run_query, "query data_dir --output", epilog=query_help)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s", stream=sys.stdout)
    logging.getLogger("domewatch").setLevel(logging.INFO)
    spark = build_session()
    try:
        args.run(spark, args)
    finally:
        spark.stop()
