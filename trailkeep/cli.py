"""Archive a data warehouse's audit logs, check the archive, and run reports on the logs.

The exit status is 1 if a model or a check failed, and 0 otherwise.
"""

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailkeep.functions.times import to_naive_utc, utc_now
from trailkeep.plans.archive import LAYERS, STAGING, Archive, Outcome
from trailkeep.plans.archived_logs import ArchivedLogs
from trailkeep.plans.models import MODELS, Model
from trailkeep.plans.operations import build_freshness_report, build_status_report
from trailkeep.plans.quality import compare_layers, record_checks
from trailkeep.plans.retention import purge
from trailkeep.plans.schedule import TimeRange, build_outcome_report
from trailkeep.reports.audit import build_user_audit
from trailkeep.session import build_session, run_in_parallel
from trailkeep.sources import Source, catalog_source
from trailkeep.sources.capture import Capture
from trailkeep.sources.deliveries import read_deliveries
from trailkeep.sources.logs import LOGS
from trailkeep.sources.unloaded import (
    TIME_FORMAT,
    stream_unloaded,
    open_unloaded_source,
)
from trailkeep.streaming import drain
from trailkeep.streaming.archiving import archive_deliveries
from trailkeep.tables import BatchTable, Period

logger = logging.getLogger(__name__)

# A subcommand handler. Returns True on success.
_Command = Callable[[SparkSession, Namespace], bool]


def main(argv: Sequence[str] | None = None) -> int:
    """Parse `argv`, run the selected subcommand, and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    runs_staging = options.command is _run and STAGING in options.layers
    if runs_staging and not (options.database or options.parquet or options.csv):
        parser.error("staging needs a source: --database, --parquet or --csv")
    if options.command is _job and (error := _validate_job_options(options)):
        parser.error(error)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    return 0 if options.command(build_session(), options) else 1


def _run(spark: SparkSession, options: Namespace) -> bool:
    """Stage new source rows and load them into the marts."""
    archive = _archive(spark, options)
    source = _build_source(spark, options)
    return _report_outcomes(
        spark, archive.run(source, options.at, options.layers, options.full_refresh)
    )


def _backfill(spark: SparkSession, options: Namespace) -> bool:
    """Backfill rows that earlier runs missed and that are still in the source."""
    return _report_outcomes(
        spark,
        _archive(spark, options).backfill(_build_source(spark, options), options.at),
    )


def _stream(spark: SparkSession, options: Namespace) -> bool:
    """Archive every file that has arrived in a landing directory since the last run."""
    archive = _archive(spark, options)

    def ingest_new_files(log: str) -> None:
        schema = _schema(options, log)
        if options.format == "csv":
            stream_df = stream_unloaded(
                spark, options.landing, log, schema, options.time_format
            )
        else:
            stream_df = read_deliveries(spark, options.landing, log, schema=schema)
        job = archive_deliveries(stream_df, archive.models[log], archive.root)
        drain(job, f"{archive.root}/streams/{log}")

    run_in_parallel(spark, ingest_new_files, archive.models, archive.threads)
    if archive.publish:
        archive.register()
    return True


def _check(spark: SparkSession, options: Namespace) -> bool:
    """Run the not-null checks on the built tables."""
    return _show_summary(
        record_checks(_archive(spark, options), options.layers), "passed"
    )


def _reconcile(spark: SparkSession, options: Namespace) -> bool:
    """Verify that each mart contains exactly the rows that were staged."""
    return _show_summary(compare_layers(_archive(spark, options)), "same_rows")


def _status(spark: SparkSession, options: Namespace) -> bool:
    """Show each log's latest run, high-water mark and row count."""
    return _show_summary(build_status_report(_archive(spark, options)))


def _freshness(spark: SparkSession, options: Namespace) -> bool:
    """Report how far each source lags behind."""
    now = options.at or utc_now()
    return _show_summary(
        build_freshness_report(spark, _build_source(spark, options), now, options.logs)
    )


def _register(spark: SparkSession, options: Namespace) -> bool:
    """Register or update the archive's tables in the catalog, for use from SQL."""
    _archive(spark, options).register()
    return True


def _compact(spark: SparkSession, options: Namespace) -> bool:
    """Compact the small batches produced by frequent runs."""
    archive = _archive(spark, options)
    for table in (
        archive.table(log, layer) for layer in options.layers for log in archive.models
    ):
        if isinstance(table, BatchTable):
            print(f"{table.path}: merged {table.compact()} batches")
    if archive.publish:
        archive.register()
    return True


def _purge(spark: SparkSession, options: Namespace) -> bool:
    """Purge old user activity from both layers, and list the directories left to delete."""
    summary, stale_dirs = purge(_archive(spark, options), options.before, options.hold)
    _show_summary(summary)
    print(
        "To finish the purge, delete these folders while no job runs:",
        *stale_dirs,
        sep="\n",
    )
    return True


def _audit(spark: SparkSession, options: Namespace) -> bool:
    """Write each user's monthly activity as Parquet, reading only the marts."""
    build_user_audit(
        _archive(spark, options), options.since, options.until
    ).write.parquet(options.output)
    return True


def _job(spark: SparkSession, options: Namespace) -> bool:
    """Run a built-in job on a log directory or an archive, and write its result."""
    job = pkgutil.resolve_name(f"trailkeep.{options.name}")
    data = options.data
    if options.archive:
        archive = Archive(spark, options.archive, _select_models(options))
        data = ArchivedLogs(archive, options.since, options.until)
    kwargs = {"target": options.target} if options.target else {}
    if options.since and "period" in inspect.signature(job).parameters:
        kwargs["period"] = TimeRange(options.since, options.until)
    job(spark, data, **kwargs).write.parquet(options.output)
    return True


def _validate_job_options(options: Namespace) -> str | None:
    """Return an error message for invalid options that the job would otherwise ignore, or None."""
    job_params = inspect.signature(
        pkgutil.resolve_name(f"trailkeep.{options.name}")
    ).parameters
    if bool(options.since) != bool(options.until):
        return "--since and --until go together"
    if options.archive and "data" not in job_params:
        return "this job needs the source's rows, which --data names"
    if options.archive and "period" in job_params and not options.since:
        return "on an archive, this job needs --since and --until"
    if options.since and not options.archive and "period" not in job_params:
        return "this job takes no period of a folder of logs"
    if options.target and "target" not in job_params:
        return "this job takes no --target"
    return None


def _select_models(options: Namespace) -> list[Model]:
    lookback = timedelta(hours=options.lookback_hours)
    models = [MODELS[log].with_lookback(lookback) for log in options.logs]
    if options.zoned:
        models = [replace(model, stamp_type="timestamp_ltz") for model in models]
    if options.deduplicate:
        models = [model.deduplicated(options.deduplicate) for model in models]
    return models


def _archive(spark: SparkSession, options: Namespace) -> Archive:
    if (
        options.publish
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        logger.warning(
            "this session's catalog is in-memory, so the published names end with this command; "
            "set spark.sql.catalogImplementation=hive to keep them in a metastore"
        )
    return Archive(
        spark, options.target, _select_models(options), options.threads, options.publish
    )


def _schema(options: Namespace, log: str) -> StructType:
    custom_ddl = dict(options.schema).get(log)
    return (
        StructType.fromDDL(custom_ddl)
        if custom_ddl
        else LOGS[log].schema(options.zoned)
    )


def _build_source(spark: SparkSession, options: Namespace) -> Source | None:
    if options.database:
        return catalog_source(spark, options.database)
    if options.csv:
        schemas = {log: _schema(options, log) for log in options.logs}
        return open_unloaded_source(spark, options.csv, schemas, options.time_format)
    if options.parquet:
        return Capture(spark, options.parquet).at(options.at or utc_now())
    return None


def _report_outcomes(spark: SparkSession, outcomes: list[Outcome]) -> bool:
    _show_summary(build_outcome_report(spark, outcomes))
    return all(outcome.status == "ok" for outcome in outcomes)


def _show_summary(summary: DataFrame, success_column: str | None = None) -> bool:
    """Print a small summary; return whether `success_column`, if given, is true in every row."""
    pandas_df = summary.toArrow().to_pandas(integer_object_nulls=True)
    print(pandas_df.sort_values(list(pandas_df.columns[:3])).to_string(index=False))
    return success_column is None or bool(pandas_df[success_column].all())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("trailkeep", description=__doc__)
    parser.set_defaults(lookback_hours=0, zoned=False, logs=list(MODELS))
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: _Command, *arg_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_group in arg_groups:
            add_group(subparser)
        return subparser

    run_parser = add_command("run", _run, _add_archive_args, _add_layer_args)
    _add_source_args(run_parser, required=False)
    run_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild the chosen layers"
    )
    run_parser.add_argument(
        "--lookback-hours",
        type=float,
        default=0,
        help="also stage rows this far below the mark",
    )
    add_command("backfill", _backfill, _add_archive_args, _add_source_args)
    stream_parser = add_command("stream", _stream, _add_archive_args, _add_schema_args)
    stream_parser.add_argument(
        "--landing", required=True, help="folder with files below <log>/"
    )
    stream_parser.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )
    add_command("check", _check, _add_archive_args, _add_layer_args)
    add_command("reconcile", _reconcile, _add_archive_args)
    add_command("status", _status, _add_archive_args)
    add_command("freshness", _freshness, _add_log_args, _add_source_args)
    add_command("register", _register, _add_archive_args).set_defaults(publish=True)
    add_command("compact", _compact, _add_archive_args, _add_layer_args)
    purge_parser = add_command("purge", _purge, _add_archive_args)
    purge_parser.add_argument(
        "--before", required=True, type=_parse_time, help="ISO time of the cutoff"
    )
    purge_parser.add_argument(
        "--hold", nargs="+", default=(), metavar="USER", help="users to spare"
    )
    add_command("audit", _audit, _add_archive_args, _add_report_args)
    job_parser = add_command("job", _job, _add_report_args, _add_deduplication_args)
    job_parser.add_argument(
        "name", help="for example reports.logins.login_failure_bursts"
    )
    input_group = job_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--data", help="folder that holds <log>.parquet")
    input_group.add_argument(
        "--archive", help="folder of an archive, whose marts are read"
    )
    job_parser.add_argument("--target", help="folder for the tables that the job keeps")
    return parser


def _add_report_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--since", type=_parse_time, help="ISO time at which the period starts"
    )
    parser.add_argument(
        "--until", type=_parse_time, help="ISO time just after the period"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result, which must be new"
    )


def _add_log_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--logs",
        nargs="+",
        choices=MODELS,
        default=list(MODELS),
        metavar="LOG",
        help="%(choices)s",
    )


def _add_layer_args(parser: ArgumentParser) -> None:
    parser.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)


def _add_archive_args(parser: ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="the archive's folder")
    _add_log_args(parser)
    parser.add_argument(
        "--threads", type=int, default=len(MODELS), help="logs to build at once"
    )
    parser.add_argument(
        "--publish", action="store_true", help="keep the catalog up to date"
    )
    _add_deduplication_args(parser)


def _add_deduplication_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--deduplicate",
        choices=get_args(Period),
        help="use marts with one row per key, partitioned by this period",
    )


def _add_source_args(parser: ArgumentParser, required: bool = True) -> None:
    source_group = parser.add_mutually_exclusive_group(required=required)
    source_group.add_argument(
        "--database", help="read each log from this catalog database"
    )
    source_group.add_argument(
        "--parquet", help="read each log from <log>.parquet in this folder"
    )
    source_group.add_argument(
        "--csv", help="read each log from CSV files below <log>/ in this folder"
    )
    parser.add_argument(
        "--at", type=_parse_time, help="ISO time of the run, by default now"
    )
    _add_schema_args(parser)


def _add_schema_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--zoned", action="store_true", help="times and stamps are instants"
    )
    parser.add_argument(
        "--time-format", default=TIME_FORMAT, help="pattern of times in CSV files"
    )
    parser.add_argument(
        "--schema",
        nargs=2,
        action="append",
        default=[],
        metavar=("LOG", "DDL"),
        help="columns of a log's CSV or streamed files, if not the declared ones",
    )


def _parse_time(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))
