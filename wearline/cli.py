"""Predictive maintenance jobs on Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.errors import WearlineError
from wearline.models.supervised import TreeSettings
from wearline.operators.suites import EXPECTED_TRAIN_ROWS
from wearline.plans import ingest
from wearline.plans.daily import TASKS, DailyRun, RunSettings
from wearline.plans.dashboard import refresh_dashboard
from wearline.plans.marts import build_marts
from wearline.plans.publishing import publish_tables
from wearline.plans.scoring import score_split
from wearline.plans.tables import create_tables
from wearline.plans.training import train_models
from wearline.plans.validation import validate_readings
from wearline.queries import get_query_catalogue
from wearline.schema import (
    ARCHIVE_FEED,
    TABLES_BY_NAME,
    LIMITS,
    OFFSETS,
    PREDICTIONS,
    RAW,
    RUN_LOG,
    STAGED_FEED,
    TEST,
    GBT_VERSION,
    to_struct_type,
)
from wearline.session import build_session
from wearline.sources.archives import read_archive_folder
from wearline.sources.database import Database
from wearline.sources.dataset import SCHEMAS
from wearline.sources.offsets import read_offset_folder
from wearline.sources.warehouse import Warehouse
from wearline.streaming.ingest import ingest_folder

log = logging.getLogger(__name__)

_FEEDS = {feed.name: feed for feed in (ARCHIVE_FEED, STAGED_FEED)}


def _get_or_create_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    """Return the warehouse for an ingestion command, creating its tables if needed."""
    warehouse = Warehouse(spark, options.warehouse)
    create_tables(warehouse)
    return warehouse


def _get_existing_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.exists(RAW.name):
        raise WearlineError(f"There is no warehouse at {warehouse.root.path}")
    return warehouse


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """append Parquet data to a table, unless a row breaks one of the table's constraints"""
    warehouse = _get_or_create_warehouse(spark, options)
    df = spark.read.parquet(options.path)
    if options.table in TABLES_BY_NAME:
        warehouse.append(options.table, df)
    else:
        warehouse.overwrite(
            options.table, df.to(to_struct_type(SCHEMAS[options.table]))
        )


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """run or resume the daily job"""
    settings = RunSettings(
        dataset=options.dataset,
        train_and_score=not options.load_only,
        stop_on_failed_checks=not options.report_only,
        retries=options.retries,
        retry_delay_s=options.retry_delay,
        train_rows=tuple(options.train_rows),
        trees=TreeSettings(trees=options.trees),
    )
    archives = read_archive_folder(spark, options.archives)
    DailyRun(
        _get_or_create_warehouse(spark, options), archives, options.name, settings
    ).run(options.tasks)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """parse a folder of zip files into a staging CSV, and print its path"""
    archives = read_archive_folder(spark, options.archives)
    warehouse = _get_or_create_warehouse(spark, options)
    staging_path = ingest.extract_archives(warehouse, archives, options.dataset)
    if options.dataset is None:
        ingest.warn_of_mixed_fleets(warehouse, staging_path)
    print(staging_path)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """upsert a staging CSV into the raw table"""
    row_count = ingest.load_staging(
        _get_or_create_warehouse(spark, options), options.path, _FEEDS[options.feed]
    )
    print(f"{row_count} rows ingested")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """load the telemetry text files that are new in a landing folder"""
    ingest_folder(_get_or_create_warehouse(spark, options), options.path)


def _offsets(spark: SparkSession, options: argparse.Namespace) -> None:
    """merge a folder's end-of-life files, zipped and then loose, into the offsets table"""
    warehouse = _get_or_create_warehouse(spark, options)
    archives = read_archive_folder(spark, options.path)
    archived_offsets_df = ingest.load_archived_offsets(
        warehouse, archives, options.dataset
    )
    offset_files = read_offset_folder(
        spark, options.path, options.dataset or "*", options.first_engine
    )
    file_offsets_df = ingest.load_offsets(warehouse, offset_files)
    print(
        f"{archived_offsets_df.count()} zipped and {file_offsets_df.count()} loose offsets loaded"
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """check the raw table"""
    warehouse = _get_existing_warehouse(spark, options)
    failed_checks = validate_readings(
        warehouse, not options.report_only, tuple(options.train_rows)
    )
    print(f"{len(failed_checks)} checks failed", *failed_checks, sep="\n")


def _transform(spark: SparkSession, options: argparse.Namespace) -> None:
    """rebuild and test the feature and label tables"""
    print(build_marts(_get_existing_warehouse(spark, options), not options.report_only))


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """fit, save and compare the baseline and the boosted trees"""
    print(
        train_models(
            _get_existing_warehouse(spark, options), TreeSettings(trees=options.trees)
        )
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """score one split with a saved model"""
    scored_df = score_split(
        _get_existing_warehouse(spark, options), options.version, options.split
    )
    print(f"{scored_df.count()} readings scored")


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """refresh the dashboard's tables"""
    refresh_dashboard(_get_existing_warehouse(spark, options)).show(truncate=False)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """copy the predictions and the run log to the database in spark.wearline.jdbcUrl"""
    warehouse = _get_existing_warehouse(spark, options)
    predictions_df = warehouse.read(PREDICTIONS.name)
    run_log_df = warehouse.read(RUN_LOG.name)
    publish_tables(predictions_df, run_log_df, Database.configured(spark))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """rewrite a table that many appends have left in small files"""
    warehouse = _get_existing_warehouse(spark, options)
    warehouse.overwrite(options.table, warehouse.read(options.table))


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """run Spark SQL over the warehouse's tables"""
    _get_existing_warehouse(spark, options).register_views()
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """run a ready-made query over a folder of Parquet tables"""
    _write_or_show(
        get_query_catalogue()[options.name](spark, options.data_dir), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wearline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(handler: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    daily = add_command(_daily, "warehouse", "archives", "name")
    daily.add_argument("--tasks", nargs="+", choices=TASKS)
    daily.add_argument(
        "--load-only", action="store_true", help="neither train nor score"
    )
    daily.add_argument("--retries", type=int, default=RunSettings.retries)
    daily.add_argument("--retry-delay", type=float, default=RunSettings.retry_delay_s)
    extract = add_command(_extract, "warehouse", "archives")
    load = add_command(_load, "warehouse", "path")
    load.add_argument("--feed", choices=_FEEDS, default=ARCHIVE_FEED.name)
    validate = add_command(_validate, "warehouse")
    transform = add_command(_transform, "warehouse")
    train = add_command(_train, "warehouse")
    score = add_command(_score, "warehouse")
    score.add_argument("--version", default=GBT_VERSION)
    score.add_argument("--split", default=TEST)
    offsets = add_command(_offsets, "warehouse", "path")
    offsets.add_argument("--first-engine", type=int, default=1)
    add_command(_ingest, "warehouse", "path")
    table_import = add_command(_import, "warehouse")
    table_import.add_argument(
        "table",
        choices=[*TABLES_BY_NAME, LIMITS, OFFSETS],
        help="the last two are replaced",
    )
    table_import.add_argument("path")
    add_command(_dashboard, "warehouse")
    add_command(_publish, "warehouse")
    add_command(_compact, "warehouse", "table")
    sql = add_command(_sql, "warehouse", "statement")
    query = add_command(_query)
    query.add_argument(
        "name",
        choices=sorted(get_query_catalogue()),
        metavar="name",
        help="%(choices)s",
    )
    query.add_argument("data_dir")

    for command in (daily, extract, offsets):
        command.add_argument(
            "--dataset", help="the D of train_D.txt and the like; by default all"
        )
    for command in (daily, validate, transform):
        command.add_argument(
            "--report-only", action="store_true", help="go on if checks fail"
        )
    for command in (daily, validate):
        command.add_argument(
            "--train-rows", nargs=2, type=int, default=EXPECTED_TRAIN_ROWS
        )
    for command in (daily, train):
        command.add_argument("--trees", type=int, default=TreeSettings.trees)
    for command in (sql, query):
        command.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on failure, including a failed data check."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wearline").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except WearlineError as exc:
        cause = exc.__cause__
        if isinstance(cause, WearlineError):
            log.error("%s: %s", exc, cause)
        else:
            log.error("%s", exc, exc_info=cause)
        return 1
    return 0
