"""Command-line interface: ``python -m biblake {ingest,sync,sql,report,stream,list}``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from biblake import __version__
from biblake.estimates import queries as estimates
from biblake.models import queries as models
from biblake.plans import queries as plans
from biblake.plans.settings import Settings
from biblake.plans.summary import ALL_LIBRARIES
from biblake.plans.sync import OUTCOMES_TABLE
from biblake.plans.views import register_views
from biblake.reports import queries as reports
from biblake.schemas import LIBRARY
from biblake.session import get_session
from biblake.sources.json_files import ingest
from biblake.sources.store import Store, StoreError
from biblake.streaming import queries as streaming
from biblake.streaming.job import StreamJob

log = logging.getLogger("biblake")

MAX_DISPLAY_ROWS = 20


def get_batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all batch jobs by name. Each takes a Spark session and a data directory."""
    return {
        name: function
        for module in (plans, reports, streaming, estimates, models)
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Settings are validated before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(options.log_level.upper())
    if options.command is _sync:
        try:
            options.settings = _build_settings(options)
        except ValueError as error:
            parser.error(str(error))
    try:
        options.command(options)
    except (AnalysisException, StoreError) as error:
        log.error("%s", error)
        return 1
    return 0


def _ingest(options: argparse.Namespace) -> None:
    spark = get_session()
    statuses = ingest(spark, options.input, Store(spark, options.output))
    statuses.groupBy("source", "status").count().orderBy("source", "status").show()


def _sync(options: argparse.Namespace) -> None:
    spark = get_session()
    counts = plans.sync_and_publish(
        spark, options.input, options.output, options.settings
    )
    outcomes = Store(spark, options.output).snapshot().read(OUTCOMES_TABLE)
    outcomes.groupBy("outcome").count().orderBy("outcome").show()
    failures = outcomes.select(LIBRARY, "pull_id", inline("failures"))
    if not failures.isEmpty():
        log.warning(
            "some libraries were rolled back; the table %s lists them all",
            OUTCOMES_TABLE,
        )
        failures.show(MAX_DISPLAY_ROWS, truncate=False)
    counts.where(col(LIBRARY) == ALL_LIBRARIES).drop(LIBRARY).show()


def _sql(options: argparse.Namespace) -> None:
    spark = get_session()
    register_views(Store(spark, options.input).snapshot())
    _write_or_show(spark.sql(options.statement), options.output)


def _report(options: argparse.Namespace) -> None:
    _write_or_show(
        get_batch_jobs()[options.name](get_session(), options.input), options.output
    )


def _stream(options: argparse.Namespace) -> None:
    job_class = _get_stream_jobs()[options.table]
    job = job_class(
        get_session(), options.input, options.output, options.files_per_batch
    )
    job.start(options.interval).awaitTermination()


def _list(_: argparse.Namespace) -> None:
    for name, function in get_batch_jobs().items():
        print(f"{name}: {function.__doc__.splitlines()[0]}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _get_stream_jobs() -> dict[str, type[StreamJob]]:
    return {job_class.table: job_class for job_class in StreamJob.__subclasses__()}


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        reset=options.reset,
        limit=options.limit,
        catch_up=options.catch_up,
        widen=options.widen,
        delimiter=options.delimiter,
        lookup_columns=tuple(options.lookup_columns),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="biblake",
        epilog="Write @FILE to read further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--log-level", choices=["debug", "info", "warn", "error"], default="info"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, input_help: str, writes_store: bool
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument("--input", required=True, help=input_help)
        output_help = (
            "the store to write"
            if writes_store
            else "a new Parquet folder; omit to preview"
        )
        subparser.add_argument("--output", required=writes_store, help=output_help)
        return subparser

    add_command(
        "ingest",
        _ingest,
        "load landed JSON files",
        "a folder with one folder per table",
        True,
    )

    sync = add_command(
        "sync", _sync, "sync and publish the views", "the landed tables", True
    )
    sync.add_argument(
        "-r", "--reset", action="store_true", help="start again from version 0"
    )
    sync.add_argument(
        "--limit", type=int, default=0, help="most changed items taken per library"
    )
    sync.add_argument(
        "--catch-up", action="store_true", help="apply whole chains of pulls"
    )
    sync.add_argument(
        "--widen", action="store_true", help="add columns for new API fields"
    )
    sync.add_argument(
        "--delimiter", default="comma", help="comma, or a run of cr and lf"
    )
    sync.add_argument(
        "--lookup-columns", nargs="*", default=[], help="get Bloom filters too"
    )

    add_command("sql", _sql, "query a store", "the store", False).add_argument(
        "statement"
    )

    report = add_command(
        "report", _report, "run a job", "a data folder or a store", False
    )
    report.add_argument(
        "name", choices=get_batch_jobs(), metavar="name", help="see the list command"
    )

    stream = add_command(
        "stream", _stream, "keep a table current", "the folder where files land", True
    )
    stream.add_argument("table", choices=_get_stream_jobs())
    stream.add_argument(
        "--interval", help="such as '1 minute'; omit to stop once caught up"
    )
    stream.add_argument("--files-per-batch", type=int)

    subparsers.add_parser("list", help="name all jobs").set_defaults(command=_list)
    return parser
