"""Command-line interface. Invalid arguments print the usage and exit before Spark starts."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from baudbook.catalog import discover_queries
from baudbook.plans.crawl.manifest import build_link_manifest, build_listing_manifest
from baudbook.plans.directory import observations
from baudbook.plans.directory.current import CurrentBoards, CurrentStarts
from baudbook.plans.directory.history import BoardHistory
from baudbook.plans.listings.batches import RecordStore
from baudbook.plans.listings.folders import OUTPUT_NAME, DownloadFolder
from baudbook.plans.listings.refresh import ListingRecordStore
from baudbook.plans.reports.analysis import analyse_files
from baudbook.plans.reports.exports import (
    CorruptReportError,
    export_report,
    export_runs,
)
from baudbook.plans.reports.stages import STAGES, ChartPipeline
from baudbook.session import build_session
from baudbook.sinks.reports import ReportRun
from baudbook.sinks.tables import write_table
from baudbook.sources.lookup import read_lookup
from baudbook.sources.tables import BATCH_BYTES, read_tables, stream_table
from baudbook.streaming import crawl, listings, records

_STREAM_JOBS = {
    "parse": listings.ListingParser,
    "enrich": records.RecordEnricher,
    "starts": records.StartsAggregator,
    "new-records": records.RecordDeduplicator,
    "directory": records.PhoneDirectoryUpdater,
    "intake": records.DailyDeliveryCounter,
    "matching": crawl.DownloadMatcher,
    "sessions": crawl.CrawlSessions,
}

_Command = Callable[[SparkSession, argparse.Namespace], str]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "resume", False) and options.run_id is None:
        parser.error("--resume needs --run-id")
    spark = SparkSession.getActiveSession() or build_session(dict(options.conf))
    try:
        print(options.run(spark, options))
    except (
        FileExistsError,
        FileNotFoundError,
        CorruptReportError,
        AnalysisException,
    ) as error:
        print(f"baudbook: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="baudbook", description="Analyse bulletin board lists."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: _Command) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("manifest", _run_manifest)
    command.add_argument("pages", help="Parquet table with page_id, url and html")
    command.add_argument("output", help="new folder for the manifest")
    mode = command.add_mutually_exclusive_group()
    mode.add_argument(
        "--links", metavar="REGEX", help="list what its first group finds instead"
    )
    mode.add_argument(
        "--base-url", help="take PAGES for a folder of .html files from this site"
    )

    command = add_command("parse", _parse)
    command.add_argument("folder", help="folder of downloaded listing files")
    command.add_argument(
        "--output-name", default=OUTPUT_NAME, help="default: %(default)s"
    )

    command = add_command("ingest", _run_ingest)
    command.add_argument("folder", help="folder of saved index pages and listing files")
    command.add_argument("base_url", help="what the urls of the listings start with")
    command.add_argument("manifest", help="new folder for the manifest")
    command.add_argument(
        "--output-name", default=OUTPUT_NAME, help="default: %(default)s"
    )

    command = add_command("refresh", _run_refresh)
    command.add_argument(
        "batch", help="name of the batch; one that was applied before is skipped"
    )
    command.add_argument(
        "tables", help="folder with the batch's downloads and listing_lines"
    )
    command.add_argument(
        "store", help="folder of the current records, new or from an earlier run"
    )

    command = add_command("store", _store)
    command.add_argument("lines", help="Parquet table with file_id, line_no and line")
    command.add_argument(
        "store", help="folder of the record store, new or from an earlier run"
    )
    command.add_argument("--batches", type=int, default=8, help="default: %(default)s")

    command = add_command("analyse", _run_analyse)
    command.add_argument(
        "records", help="JSON-lines file of records, or a folder of them"
    )
    command.add_argument(
        "lookup", help="CSV file of area code and state, without a header"
    )
    command.add_argument(
        "reports", help="folder in which each run gets a folder of its own"
    )
    command.add_argument(
        "--run-id", type=int, help="default: the time in epoch milliseconds"
    )
    command.add_argument(
        "--resume", action="store_true", help="finish the run given by --run-id"
    )

    command = add_command("export", _export)
    command.add_argument("reports", help="folder that holds the runs")
    command.add_argument("output", help="new folder for the chart files")
    command.add_argument("--run-id", type=int, help="default: all runs")

    command = add_command("export-report", _run_export_report)
    command.add_argument(
        "report", help="file of JSON lines, or a finished report folder"
    )
    command.add_argument("output", help="new folder for array.json")

    command = add_command("build", _run_build)
    command.add_argument("stage", choices=("all", *STAGES))
    command.add_argument(
        "tables", help="folder with downloads, listing_lines and area_codes"
    )
    command.add_argument("work", help="folder for records, reports and charts")
    command.add_argument(
        "--run-id", type=int, help="give each single stage of a run the same id"
    )

    command = add_command("merge", _run_merge)
    command.add_argument(
        "batch", help="name of the batch; one that was merged before is skipped"
    )
    command.add_argument(
        "records", help="Parquet table laid out like board_records or record_feed"
    )
    command.add_argument(
        "lookup", help="CSV file of area code and state, without a header"
    )
    command.add_argument(
        "directory", help="folder of the directory, new or from an earlier run"
    )

    command = add_command("stream", _run_stream)
    command.add_argument("job", choices=_STREAM_JOBS)
    command.add_argument(
        "tables", help="folder of tables; a streamed one is a folder of files"
    )
    command.add_argument("work", help="folder for the job's output and checkpoint")
    command.add_argument(
        "--interval", help="such as '1 minute'; default: stop when input runs out"
    )
    command.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="default: 8 GiB"
    )

    queries = dict(sorted(discover_queries().items()))
    command = add_command("query", _run_query)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    command.add_argument("tables", help="folder of Parquet tables")
    command.add_argument(
        "--output", help="folder for the result and the files the query writes"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _run_manifest(spark: SparkSession, options: argparse.Namespace) -> str:
    """Write a manifest of the listing files referenced by fetched index pages."""
    if options.base_url is not None:
        DownloadFolder(spark, options.pages).write_manifest(
            options.base_url, options.output
        )
    else:
        pages_df = spark.read.parquet(options.pages)
        manifest_df = (
            build_link_manifest(pages_df, options.links)
            if options.links
            else build_listing_manifest(pages_df)
        )
        write_table(manifest_df, options.output, "json")
    return f"Manifest: {options.output}"


def _parse(spark: SparkSession, options: argparse.Namespace) -> str:
    """Parse a folder of listing files and append the records to the output in that folder."""
    downloads = DownloadFolder(spark, options.folder, options.output_name)
    return f"{downloads.parse().count()} records appended to {downloads.output.path}"


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> str:
    """Write a saved crawl's manifest, append its records, and count its files by outcome."""
    downloads = DownloadFolder(spark, options.folder, options.output_name)
    files_df = downloads.account(
        downloads.write_manifest(options.base_url, options.manifest), downloads.parse()
    )
    outcome_counts = sorted(files_df.groupBy("outcome").count().collect())
    return "Files: " + ", ".join(
        f"{count} {outcome}" for outcome, count in outcome_counts
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> str:
    """Replace the stored records of listings that were re-fetched in a download batch."""
    tables = read_tables(spark, options.tables, "downloads", "listing_lines")
    ListingRecordStore(spark, options.store).refresh(options.batch, *tables)
    return f"Batch {options.batch}: {options.store}"


def _store(spark: SparkSession, options: argparse.Namespace) -> str:
    """Parse a large crawl in batches, skipping files already in the record store."""
    store = RecordStore(spark, options.store)
    store.add(spark.read.parquet(options.lines), options.batches)
    return f"{store.records().count()} records in {options.store}"


def _run_analyse(spark: SparkSession, options: argparse.Namespace) -> str:
    """Write the enriched report and both count reports."""
    run = ReportRun(spark, options.reports, options.run_id, options.resume)
    analyse_files(spark, options.records, options.lookup, run)
    return f"Reports: {run.folder.path}"


def _export(spark: SparkSession, options: argparse.Namespace) -> str:
    """Export the reports of stored runs as JSON arrays for charts."""
    failed_df = export_runs(
        spark, options.reports, options.output, options.run_id
    ).filter("failed")
    return f"Charts: {options.output} ({failed_df.count()} unfinished or damaged reports left out)"


def _run_export_report(spark: SparkSession, options: argparse.Namespace) -> str:
    """Export a single report of any name and size as a JSON array."""
    export_report(spark, options.report, options.output)
    return f"Array: {options.output}"


def _run_build(spark: SparkSession, options: argparse.Namespace) -> str:
    """Run one or all stages of the pipeline from downloaded listings to chart files."""
    pipeline = ChartPipeline(spark, options.tables, options.work, options.run_id)
    pipeline.run(options.stage)
    return f"Run {pipeline.reports.run_id}: {options.work}"


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> str:
    """Merge a batch of records into the current boards, their starts report and their history."""
    records_df = spark.read.parquet(options.records)
    is_feed = "delivery_id" in records_df.columns
    batch_df = (
        observations.from_feed(records_df)
        if is_feed
        else observations.from_records(records_df)
    )
    lookup = read_lookup(spark, options.lookup)
    CurrentBoards(spark, f"{options.directory}/boards").merge(options.batch, batch_df)
    CurrentStarts(spark, f"{options.directory}/starts", lookup).merge(
        options.batch, batch_df
    )
    BoardHistory(spark, f"{options.directory}/history").merge(options.batch, batch_df)
    return f"Batch {options.batch}: {options.directory}"


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> str:
    """Start or resume a streaming job on the files that arrive in a table's folder."""
    job = _STREAM_JOBS[options.job].on_collection(spark, options.tables, options.work)
    streams = [
        stream_table(spark, options.tables, name, options.batch_bytes)
        for name in job.streamed_tables
    ]
    job.start(*streams, interval=options.interval).awaitTermination()
    return f"{job.read().count()} rows in {options.work}"


def _run_query(spark: SparkSession, options: argparse.Namespace) -> str:
    """Run any query by name."""
    query = discover_queries()[options.name]
    writes_files = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark, options.tables, *([options.output] if writes_files else [])
    )
    if options.output is None:
        result_df.show()
        return "Use --output to save all rows."
    write_table(result_df, f"{options.output}/{options.name}.parquet")
    return f"Result: {options.output}/{options.name}.parquet"
