"""Command-line interface with one subcommand per job, plus ``report`` for running reports."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlake import names, schemas
from fleetlake.errors import SetupError
from fleetlake.jobs import JOBS, Job
from fleetlake.reports import REPORTS
from fleetlake.session import build_session
from fleetlake.sinks.tables import Warehouse
from fleetlake.sources import Source, Topic
from fleetlake.sources.kafka import KafkaTopic
from fleetlake.sources.parquet import ParquetSource, TopicArchive
from fleetlake.sources.route_documents import read_station_file
from fleetlake.streaming.run import StreamRun, await_queries

KAFKA_SCHEME = "kafka://"


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    if options.command == "reports":
        for name, report in REPORTS.items():
            print(f"{name:30} {_get_help_summary(report)}")
        return
    spark = build_session(f"fleetlake {options.command}", dict(options.conf))
    try:
        if options.command == "report":
            _run_report(spark, options)
        else:
            _run_job(JOBS[options.command], _open_warehouse(spark, options), options)
    except SetupError as error:
        raise SystemExit(f"fleetlake {options.command}: error: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetlake", description="Bus fleet telemetry on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    common = argparse.ArgumentParser(add_help=False)
    _add_key_value_argument(common, "--conf", "a Spark setting")
    common.add_argument(
        "--catalog", help="catalog of the tables (default: the session's)"
    )
    common.add_argument(
        "--format", default="parquet", help="table format (default: parquet)"
    )
    _add_key_value_argument(
        common, "--table-property", "a property of the tables that are created"
    )

    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            parents=[common],
            help=_get_help_summary(job.function),
            description=_get_help_text(job.function),
        )
        _add_job_arguments(job_parser, job)

    subparsers.add_parser("reports", help="List the reports.")
    report_parser = subparsers.add_parser(
        "report", parents=[common], help="Run one report."
    )
    report_parser.add_argument("name", choices=REPORTS, metavar="NAME")
    location = report_parser.add_mutually_exclusive_group(required=True)
    location.add_argument(
        "--warehouse", help="root folder of the tables that the jobs keep"
    )
    location.add_argument("--data", help="folder of exported Parquet tables")
    report_parser.add_argument(
        "--output", help="new Parquet folder; without it, a preview is shown"
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    add = parser.add_argument
    add("--warehouse", required=True, help="root folder of the tables and checkpoints")
    for parameter, source in job.reads.items():
        help_text = "table or Parquet path to read (default: %(default)s)"
        add(
            _to_cli_flag(parameter),
            default=source.default,
            required=not source.default,
            help=help_text,
        )
    for parameter, default in job.writes.items():
        add(
            _to_cli_flag(parameter),
            default=default,
            help="table to write (default: %(default)s)",
        )
    if job.takes("topic"):
        help_text = (
            f"{KAFKA_SCHEME}SERVERS/NAME, or a Parquet archive or bronze table to read"
        )
        add("--topic", required=True, help=help_text)
        _add_key_value_argument(
            parser, "--kafka-option", "an option of the Kafka connector"
        )
    if job.takes("stations"):
        help_text = (
            "station list: a table, Parquet path or .json file (default: %(default)s)"
        )
        add("--stations", default=names.STATIONS, help=help_text)
    if job.takes("folder"):
        add("--folder", required=True, help="new folder to write")
    for parameter, settings in job.options.items():
        add(_to_cli_flag(parameter), **settings)
    if job.takes("run"):
        add(
            "--checkpoint",
            help="where progress is saved (default: under the warehouse)",
        )
        add(
            "--continuous",
            action="store_true",
            help="keep running instead of draining the topic",
        )


def _add_key_value_argument(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def setting(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _run_job(job: Job, warehouse: Warehouse, options: argparse.Namespace) -> None:
    cli_args = vars(options)
    kwargs = {
        parameter: warehouse.table(cli_args[parameter]) for parameter in job.writes
    }
    kwargs |= {parameter: cli_args[parameter] for parameter in job.options}
    for parameter, source in job.reads.items():
        kwargs[parameter] = _open_source(warehouse, cli_args[parameter], source.schema)
    if job.takes("warehouse"):
        kwargs["warehouse"] = warehouse
    if job.takes("topic"):
        kwargs["topic"] = _open_topic(
            warehouse, options.topic, dict(options.kafka_option)
        )
    if job.takes("stations"):
        kwargs["stations"] = _read_stations(warehouse, options.stations)
    if job.takes("folder"):
        kwargs["folder"] = options.folder
    if not job.takes("run"):
        job.function(**kwargs)
        return
    # A run that writes to non-default tables gets its own checkpoint.
    overrides = [
        cli_args[name]
        for name, default in job.writes.items()
        if cli_args[name] != default
    ]
    checkpoint = options.checkpoint or warehouse.checkpoint(
        "+".join([options.command, *overrides])
    )
    queries = job.function(**kwargs, run=StreamRun(checkpoint, options.continuous))
    await_queries(*(queries if isinstance(queries, list) else [queries]))


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    result = REPORTS[options.name](
        spark, options.data or _open_warehouse(spark, options)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    prefix = f"{options.catalog}." if options.catalog else ""
    return Warehouse(
        spark, options.warehouse, options.format, prefix, dict(options.table_property)
    )


def _open_source(warehouse: Warehouse, location: str, schema: str) -> Source:
    if _is_path(location):
        return ParquetSource(warehouse.spark, location, schema)
    return warehouse.table(location)


def _open_topic(
    warehouse: Warehouse, location: str, options: Mapping[str, str]
) -> Topic:
    if location.startswith(KAFKA_SCHEME):
        servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaTopic(warehouse.spark, servers, name or schemas.TOPIC_NAME, options)
    return (
        TopicArchive(warehouse.spark, location)
        if _is_path(location)
        else warehouse.table(location)
    )


def _read_stations(warehouse: Warehouse, location: str) -> DataFrame:
    if location.endswith(".json"):
        return read_station_file(warehouse.spark, location)
    return _open_source(warehouse, location, schemas.STATION_SCHEMA).read()


def _is_path(location: str) -> bool:
    return "/" in location or location.endswith(".parquet")


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _get_help_summary(function: Callable) -> str:
    return _get_help_text(function).splitlines()[0]
