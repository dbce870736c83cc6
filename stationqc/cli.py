"""Command-line interface. Run ``python -m stationqc <command> --help`` for details on each job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stationqc import queries
from stationqc.channels import CHANNELS, LONGWAVE_CHANNELS, MissingColumnsError
from stationqc.jobs import extracts, ingest, product, quarantine, table_files
from stationqc.jobs.archive import CleanedFiles, LoggerArchive
from stationqc.jobs.growing import GrowingFiles
from stationqc.jobs.reading_store import ReadingStore
from stationqc.operators.dedup import CSV_ORDER, FILE_ORDER, RECORD_ORDER
from stationqc.operators.gaps import SHORT_GAP_SLOTS
from stationqc.operators.strays import StrayLimits
from stationqc.plans.hourly import ProductOptions
from stationqc.plans.longwave import LongwaveLimits
from stationqc.plans.releases import release_changes
from stationqc.session import session_builder
from stationqc.sources.deliveries import RepeatedNumberError, read_deliveries
from stationqc.sources.logger_files import PREAMBLE_LINES
from stationqc.sources.sinks import read_by_station, write_table
from stationqc.sources.tables import (
    LOGGER_FILES_SCHEMA,
    OBSERVATIONS_SCHEMA,
    PATCHES_SCHEMA,
    RECORDS_SCHEMA,
    read_folders,
    read_rules,
)
from stationqc.sources.versioned import ByTime, list_superseded_folders
from stationqc.streaming import activity, appending, revising
from stationqc.streaming.job import StreamJob, read_landing

Command = Callable[[SparkSession, argparse.Namespace], None]

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}

UPSERT_STREAMS = {
    "stream-readings": revising.LatestReadingsStream,
    "stream-hourly": revising.HourlyMeansStream,
    "stream-longwave": revising.LongwaveScreenStream,
}
ACTIVITY_STREAMS = {
    "stream-sessions": activity.ReportingSessionsStream,
    "stream-status": activity.StationStatusStream,
}


def _resolve_row_order(columns: Sequence[str]) -> Sequence[str]:
    return next(
        (order for order in (FILE_ORDER, CSV_ORDER) if set(order) <= set(columns)),
        RECORD_ORDER,
    )


def _build_outlier_limits(args: argparse.Namespace) -> StrayLimits:
    return StrayLimits(timedelta(days=args.max_pause_days), args.min_times)


def _build_product_options(
    args: argparse.Namespace, columns: Sequence[str] = ()
) -> ProductOptions:
    """Build product options from the CLI arguments, inferring the row order from the input ``columns``."""
    max_span = timedelta(days=args.max_days) if args.max_days else None
    cli_options = {
        name: getattr(args, name)
        for name in ("fill", "max_gap", "wrap", "keep", "origin")
    }
    longwave_limits = LongwaveLimits(min_periods=args.min_periods)
    outlier_limits = (
        _build_outlier_limits(args) if getattr(args, "quarantine", False) else None
    )
    return ProductOptions(
        **cli_options,
        order=_resolve_row_order(columns),
        max_span=max_span,
        strays=outlier_limits,
        longwave=longwave_limits,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a folder of raw logger files into the ten-minute table and quarantine malformed lines."""
    clean_df = ingest.ingest_folder(spark, args.input, args.output, args.skip_lines)
    ingest.quarantine_lines(
        read_deliveries(spark, args.input), args.output, args.skip_lines
    )
    if args.csv:
        ingest.export_clean_csv(clean_df, args.output)


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of cleaned station CSV files into one numeric table."""
    ingest.load_csv_folder(spark, args.input, args.output)


def _hourly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the hourly product and its quality report from a ten-minute Parquet table."""
    records = read_by_station(spark, args.input)
    rules = read_rules(spark, args.rules)
    hourly_df = product.build_hourly_product(
        records, rules, args.output, _build_product_options(args, records.columns)
    )
    if args.csv:
        product.publish_hourly_files(hourly_df, args.output).drop("header").show(
            truncate=False
        )


def _ten_minute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the flagged ten-minute product from a ten-minute Parquet table."""
    records = read_by_station(spark, args.input)
    rules = read_rules(spark, args.rules)
    patches = read_folders(
        spark, PATCHES_SCHEMA, [args.patches] if args.patches else []
    )
    product.write_ten_minute_table(
        records,
        rules,
        patches,
        args.output,
        _build_product_options(args, records.columns),
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the end-to-end pipeline from raw logger files to published hourly CSV files."""
    rules = read_rules(spark, args.rules)
    options = _build_product_options(args)
    product.run_product_pipeline(
        spark,
        args.input,
        rules,
        args.output,
        options,
        args.resume,
        args.skip_lines,
        args.tables,
    )


def _table_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert raw logger files to named CSV files, with one hourly product per station and logger table."""
    rules = read_rules(spark, args.rules)
    options = _build_product_options(args)
    table_files.publish_table_files(
        spark,
        args.input,
        rules,
        args.output,
        args.tables,
        options,
        skip_lines=args.skip_lines,
    ).show(truncate=False)


def _grid(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine records with a wrong year or an off-grid timestamp, and write the rest as a ten-minute grid."""
    records = read_by_station(spark, args.input)
    quarantine.write_grid_without_outliers(
        records,
        args.output,
        _build_outlier_limits(args),
        _resolve_row_order(records.columns),
    )


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report values that were revised, filled or withdrawn since an earlier release of the hourly table."""
    old_df = read_by_station(spark, args.earlier)
    new_df = read_by_station(spark, args.input)
    write_table(release_changes(old_df, new_df), f"{args.output}/changes")


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that a store no longer references; run only when the store has no active writers."""
    for folder in list_superseded_folders(spark, args.store):
        print(folder)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the hourly table, quality report and CSV files for stations with rows received since the given time."""
    records = read_by_station(spark, args.input)
    rules = read_rules(spark, args.rules)
    product.refresh_hourly_table(
        records,
        rules,
        args.output,
        args.since,
        _build_product_options(args, records.columns),
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export selected channels at full time resolution for a date range."""
    extracts.export_slice(
        read_by_station(spark, args.input),
        args.output,
        args.first_day,
        args.last_day,
        args.channels,
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new logger files into an archive; safe to interrupt and rerun."""
    run_id = datetime.now().isoformat(timespec="seconds")
    print(
        LoggerArchive(spark, args.output).load(
            read_deliveries(spark, args.input), run_id, args.batches
        ),
        "files loaded",
    )


def _tail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load data appended to logger files since the last run; safe to interrupt and rerun."""
    stats = GrowingFiles(spark, args.output).load(args.input, args.skip_lines)
    print(
        f"{stats.files} files with {stats.new_bytes} new bytes loaded, {stats.restarted} of them begun anew"
    )


def _redeliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain one cleaned output per logger file name, overwriting it when the file is redelivered."""
    print(
        CleanedFiles(spark, args.output).load(read_deliveries(spark, args.input)),
        "outputs written",
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a Parquet table of late or corrected records into the store of current readings."""
    store = ReadingStore(spark, args.output, layout=ByTime(args.partition_days))
    store.upsert(read_by_station(spark, args.input))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder of raw logger files into the store of current readings."""
    store = ReadingStore(spark, args.output, layout=ByTime(args.partition_days))
    store.merge_files(read_deliveries(spark, args.input))


def _run_stream(
    job: StreamJob, args: argparse.Namespace, schema: str, *extra_streams: DataFrame
) -> None:
    stream = read_landing(job.spark, args.input, schema, args.files_per_batch)
    job.start(stream, *extra_streams, every=args.every).awaitTermination()


def _stream_revising(spark: SparkSession, args: argparse.Namespace) -> None:
    job = UPSERT_STREAMS[args.command](
        spark, args.output, layout=ByTime(args.partition_days)
    )
    _run_stream(job, args, RECORDS_SCHEMA)


def _stream_activity(spark: SparkSession, args: argparse.Namespace) -> None:
    _run_stream(
        ACTIVITY_STREAMS[args.command](spark, args.output), args, RECORDS_SCHEMA
    )


def _stream_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continuously ingest logger file deliveries stored as Parquet."""
    _run_stream(appending.IngestStream(spark, args.output), args, LOGGER_FILES_SCHEMA)


def _stream_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Emit an alert for each incoming out-of-range value."""
    dictionary = spark.read.parquet(args.dictionary)
    rules = read_rules(spark, args.rules)
    _run_stream(
        appending.RangeAlertStream(spark, args.output, dictionary, rules),
        args,
        RECORDS_SCHEMA,
    )


def _stream_matches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join the stream of field observations to the stream of distance readings."""
    observations = read_landing(
        spark, args.observations, OBSERVATIONS_SCHEMA, args.files_per_batch
    )
    job = revising.ObservationMatchStream(
        spark, args.output, ByTime(args.partition_days)
    )
    _run_stream(job, args, RECORDS_SCHEMA, observations)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named product or report query on a folder of station network tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        write_table(result, f"{args.output}/{args.name}")
    else:
        result.show()


def _folder(path: str) -> str:
    return path.rstrip("/") or path


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _build_product_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--rules", required=True, help="site rules, as Parquet or CSV")
    parser.add_argument(
        "--fill", action="store_true", help="interpolate short gaps before averaging"
    )
    parser.add_argument(
        "--max-gap",
        type=int,
        default=SHORT_GAP_SLOTS,
        help="longest gap to fill, in slots",
    )
    parser.add_argument(
        "--wrap", action="store_true", help="give wind directions within [0, 360)"
    )
    parser.add_argument(
        "--keep",
        choices=["first", "last"],
        default="last",
        help="which repeated row counts",
    )
    parser.add_argument(
        "--origin",
        type=datetime.fromisoformat,
        help="any time on the marks that slots should follow",
    )
    parser.add_argument(
        "--min-periods",
        type=int,
        default=LongwaveLimits().min_periods,
        help="slots that the despike baseline needs",
    )
    parser.add_argument(
        "--max-days",
        type=int,
        help="stop if a station's record is longer, as after a wrong date",
    )
    return parser


def _build_outlier_parser(optional: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    limits = StrayLimits()
    if optional:
        parser.add_argument(
            "--quarantine",
            action="store_true",
            help="set aside wrong years and off-beat times",
        )
    parser.add_argument(
        "--max-pause-days",
        type=float,
        default=limits.max_pause.days,
        help="pause that ends a stretch",
    )
    parser.add_argument(
        "--min-times",
        type=int,
        default=limits.min_times,
        help="times that make a stretch real",
    )
    return parser


def _build_stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--every", help='keep running at this interval, such as "10 minutes"'
    )
    parser.add_argument("--files-per-batch", type=int, default=1000)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="stationqc", description="Quality control for weather-station data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    product_parser = _build_product_parser()
    outlier_parser = _build_outlier_parser(optional=True)
    stream_parser = _build_stream_parser()
    raw_file_parser = argparse.ArgumentParser(add_help=False)
    raw_file_parser.add_argument(
        "--skip-lines",
        type=int,
        default=PREAMBLE_LINES,
        help="lines before the first record",
    )
    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument(
        "--tables",
        nargs="+",
        metavar="TABLE",
        help="take only these logger tables, such as Table1",
    )
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--partition-days",
        type=int,
        default=ByTime().days,
        help="days that share a partition",
    )

    def add_job(
        name: str,
        handler: Command,
        *parents: argparse.ArgumentParser,
        doc_source: object = None,
    ) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(doc_source or handler)
        job_parser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        job_parser.add_argument("input", help="folder or table to read")
        job_parser.add_argument(
            "output", type=_folder, help="folder in which the job keeps its tables"
        )
        job_parser.set_defaults(run=handler)
        return job_parser

    add_job("ingest", _ingest, raw_file_parser).add_argument(
        "--csv", action="store_true", help="also write CSV files"
    )
    add_job("load-csv", _load_csv)
    add_job("grid", _grid, _build_outlier_parser(optional=False))
    add_job("hourly", _hourly, product_parser, outlier_parser).add_argument(
        "--csv", action="store_true", help="also publish CSV files"
    )
    add_job("ten-minute", _ten_minute, product_parser, outlier_parser).add_argument(
        "--patches", help="manual corrections, as Parquet"
    )
    pipeline_parser = add_job(
        "run", _run, product_parser, outlier_parser, raw_file_parser, table_parser
    )
    pipeline_parser.add_argument(
        "--resume", action="store_true", help="reuse the clean table"
    )
    add_job("table-files", _table_files, product_parser, raw_file_parser, table_parser)
    add_job("refresh", _refresh, product_parser, outlier_parser).add_argument(
        "--since", required=True, type=datetime.fromisoformat
    )
    add_job("changes", _changes).add_argument(
        "--earlier", required=True, help="the hourly table of the earlier release"
    )
    extract_parser = add_job("extract", _extract)
    extract_parser.add_argument("--first-day", required=True, type=date.fromisoformat)
    extract_parser.add_argument("--last-day", required=True, type=date.fromisoformat)
    extract_parser.add_argument(
        "--channels",
        nargs="+",
        choices=CHANNELS,
        default=LONGWAVE_CHANNELS,
        metavar="CHANNEL",
    )
    add_job("archive", _archive).add_argument(
        "--batches", type=int, default=1, help="steps in which to save progress"
    )
    add_job("tail", _tail, raw_file_parser)
    add_job("redeliver", _redeliver)
    add_job("upsert", _upsert, store_parser)
    add_job("merge", _merge, store_parser)
    add_job("stream-ingest", _stream_ingest, stream_parser)
    for name, stream_job in UPSERT_STREAMS.items():
        add_job(
            name, _stream_revising, stream_parser, store_parser, doc_source=stream_job
        )
    for name, stream_job in ACTIVITY_STREAMS.items():
        add_job(name, _stream_activity, stream_parser, doc_source=stream_job)
    alerts_parser = add_job("stream-alerts", _stream_alerts, stream_parser)
    alerts_parser.add_argument(
        "--dictionary", required=True, help="variable dictionary, as Parquet"
    )
    alerts_parser.add_argument(
        "--rules", required=True, help="site rules, as Parquet or CSV"
    )
    matches_parser = add_job(
        "stream-matches", _stream_matches, stream_parser, store_parser
    )
    matches_parser.add_argument(
        "--observations", required=True, help="folder in which the observations land"
    )

    superseded_parser = subparsers.add_parser(
        "superseded",
        help=_get_docstring_summary(_superseded),
        description=_get_docstring_summary(_superseded),
    )
    superseded_parser.add_argument(
        "store", type=_folder, help="output folder of redeliver, upsert or merge"
    )
    superseded_parser.set_defaults(run=_superseded)

    query_parser = subparsers.add_parser(
        "query",
        help=_get_docstring_summary(_query),
        epilog="\n".join(
            f"{name:30} {_get_docstring_summary(function)}"
            for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the names below"
    )
    query_parser.add_argument(
        "data_dir", help="folder that holds the tables as <name>.parquet"
    )
    query_parser.add_argument(
        "--output",
        type=_folder,
        help="store the result below this folder instead of showing it",
    )
    query_parser.set_defaults(run=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(session_builder(f"stationqc {args.command}").getOrCreate(), args)
    except (
        MissingColumnsError,
        FileExistsError,
        NotADirectoryError,
        RepeatedNumberError,
    ) as exc:
        raise SystemExit(f"stationqc: {exc}") from exc
