"""The command line. Each command runs one job, shows the start of its result, and can save it."""

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart.analytics import (
    buyers,
    categories,
    delivery,
    payments,
    products,
    revenue,
    sellers,
)
from ordermart.catalog import accepts_parameter, discover_jobs, get_job_description
from ordermart.operators.frames import literal_frame
from ordermart.plans.loads import load_csv_folder, warehouse_incremental_load
from ordermart.plans.monitoring import (
    load_and_monitor_cycle,
    monitor_stored_load,
    quality_monitor_run,
)
from ordermart.quality import details, prices, reconciliation
from ordermart.quality.monitor import missed_targets
from ordermart.quality.reports import ARCHIVE_DIR
from ordermart.schemas.staging import STAGING_TABLES
from ordermart.schemas.types import BIGINT, TEXT, StagingTable, build_schema
from ordermart.session import build_session, tune_shuffle_partitions
from ordermart.sources.csv_files import DEFAULT_MANIFEST
from ordermart.sources.files import matches, get_size_bytes
from ordermart.staging.area import StagingArea
from ordermart.staging.load import MalformedFileError
from ordermart.streaming.orders import stream_overdue_orders
from ordermart.streaming.quality import (
    stream_payment_reconciliation,
    stream_validity_monitor,
)
from ordermart.streaming.revenue import stream_daily_revenue
from ordermart.streaming.runner import Pace
from ordermart.streaming.staging import stream_csv_staging
from ordermart.streaming.warehouse import stream_warehouse_upsert
from ordermart.warehouse.audit import ConstraintError, run_full_audit
from ordermart.warehouse.rejects import open_rejects
from ordermart.warehouse.replay import replay_quarantine
from ordermart.warehouse.store import Warehouse

REPORTS = {
    "average-ticket": revenue.average_ticket,
    "calendar-totals": revenue.calendar_totals,
    "weekly-trend": revenue.weekly_trend,
    "top-categories": categories.top_categories,
    "category-revenue": categories.category_revenue,
    "monthly-leaders": categories.monthly_leaders,
    "seller-revenue": sellers.revenue_ranking,
    "abc-curve": sellers.abc_curve,
    "delivery-days": delivery.mean_delivery_days,
    "payment-mix": payments.payment_mix,
    "buyer-values": buyers.buyer_values,
    "freight-by-weight": products.freight_by_weight,
    "bought-together": products.bought_together,
}

INSPECTIONS = {
    "profile": details.column_profile,
    "constraints": details.constraint_violations,
    "repeated-keys": details.repeated_keys,
    "rule-violations": details.rule_violations,
    "reconciliation": reconciliation.reconcile_orders,
    "price-ranges": prices.plausible_prices,
}

STREAMS = {
    "staging": stream_csv_staging,
    "warehouse": stream_warehouse_upsert,
    "daily-revenue": stream_daily_revenue,
    "validity": stream_validity_monitor,
    "reconciliation": stream_payment_reconciliation,
    "overdue-orders": stream_overdue_orders,
}

JOB_DIR_OPTIONS = {
    "output_dir": "where to keep the tables and reports that the job writes",
    "warehouse_dir": "a stored warehouse to answer from, in place of the first export",
}

# The arguments whose folders decide how large a command's shuffles are.
DIR_ARGUMENTS = ("csv_dir", "data_dir", "root", *JOB_DIR_OPTIONS)

Command = Callable[[SparkSession, Namespace], DataFrame]


def load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stage a folder of CSV files and merge it into the warehouse."""
    return load_csv_folder(
        spark,
        options.csv_dir,
        options.root,
        manifest={**DEFAULT_MANIFEST, **dict(options.files)},
        load_id=options.load_id,
        strict=options.strict,
    )


def update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge the exports of a data folder that are new or have changed."""
    return warehouse_incremental_load(
        spark, options.data_dir, options.root, strict=options.strict
    )


def cycle(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stage, merge and monitor each export of a data folder that is new or has changed."""
    return load_and_monitor_cycle(
        spark, options.data_dir, options.root, strict=options.strict
    )


def monitor(spark: SparkSession, options: Namespace) -> DataFrame:
    """Measure the five quality dimensions and write their CSV reports."""
    if options.data_dir:
        measured = quality_monitor_run(spark, options.data_dir, options.root)
    else:
        measured = monitor_stored_load(spark, options.root)
    # There is at most one finding per rule.
    if options.strict and (findings := missed_targets(measured).collect()):
        raise SystemExit(f"targets missed: {'; '.join(row.metric for row in findings)}")
    return measured


def inspect(spark: SparkSession, options: Namespace) -> DataFrame:
    """Look into the staged export for what lies behind a quality figure."""
    return INSPECTIONS[options.name](StagingArea.existing(spark, options.root).read())


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer a business question from the warehouse."""
    return REPORTS[options.name](Warehouse.existing(spark, options.root).star())


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL statement over the warehouse and staging tables."""
    Warehouse.existing(spark, options.root).create_views()
    StagingArea(spark, options.root).create_views()
    return spark.sql(options.statement)


def history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show what each load inserted, updated and rejected."""
    return Warehouse.existing(spark, options.root).load_history()


def rejects(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the rejected keys that no later load has repaired."""
    return open_rejects(Warehouse.existing(spark, options.root))


def replay(spark: SparkSession, options: Namespace) -> DataFrame:
    """Recover the quarantined items and payments whose parents are known by now."""
    return replay_quarantine(Warehouse.existing(spark, options.root))


def unused(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the old staging copies and reports that nothing reads, to delete while no job runs."""
    old_reports = matches(spark, f"{options.root}/{ARCHIVE_DIR}")
    folders = StagingArea(spark, options.root).unused_folders() + old_reports
    sizes = [(folder, get_size_bytes(spark, folder)) for folder in folders]
    return literal_frame(spark, sizes, build_schema(folder=TEXT, bytes=BIGINT))


def audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check every stored row against the warehouse's constraints."""
    return run_full_audit(Warehouse.existing(spark, options.root).tables())


def compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rewrite each warehouse table as one part, which is faster to read."""
    warehouse = Warehouse.existing(spark, options.root)
    warehouse.compact()
    return warehouse.summary()


def stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Follow the files of a data folder, from where the last run stopped."""
    return STREAMS[options.name](
        spark, options.data_dir, options.root, Pace(every=options.every)
    )


def job(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run any job on a data folder; `job --help` lists them."""
    chosen = discover_jobs()[options.name]
    folders = {
        name: getattr(options, name)
        for name in JOB_DIR_OPTIONS
        if getattr(options, name)
    }
    if unused := [name for name in folders if not accepts_parameter(chosen, name)]:
        raise SystemExit(f"{options.name} takes no {' or '.join(unused)}")
    return chosen(spark, options.data_dir, **folders)


def build_parser() -> ArgumentParser:
    """The commands and their arguments."""
    parser = ArgumentParser(
        prog="ordermart", description="Tables are stored under `root`."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positional: str) -> ArgumentParser:
        own = commands.add_parser(command.__name__, help=command.__doc__)
        own.set_defaults(command=command)
        for name in positional:
            own.add_argument(name)
        own.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to show"
        )
        own.add_argument(
            "--save", metavar="FOLDER", help="a new folder for the result, as Parquet"
        )
        return own

    loading = add(load, "csv_dir", "root")
    for merging in (
        loading,
        add(update, "data_dir", "root"),
        add(cycle, "data_dir", "root"),
    ):
        merging.add_argument(
            "--strict", action="store_true", help="stop instead of quarantining"
        )
    loading.add_argument(
        "--load-id", help="a name for the load; repeat it to finish a stopped one"
    )
    loading.add_argument(
        "--files", nargs="+", default=[], type=_file_pattern, metavar="TABLE=GLOB"
    )
    monitoring = add(monitor, "root")
    monitoring.add_argument(
        "--data-dir", help="merge and check this export, not the staged one"
    )
    monitoring.add_argument(
        "--strict", action="store_true", help="fail if a target is missed"
    )
    add(inspect, "root").add_argument("name", choices=INSPECTIONS)
    add(report, "root").add_argument("name", choices=REPORTS)
    add(sql, "root", "statement")
    for command in (history, rejects, replay, audit, compact, unused):
        add(command, "root")
    streaming = add(stream, "data_dir", "root")
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    _add_job_arguments(add(job, "data_dir"))
    return parser


def _add_job_arguments(parser: ArgumentParser) -> None:
    jobs = discover_jobs()
    parser.add_argument(
        "name", choices=jobs, metavar="name", help="one of the jobs below"
    )
    for name, meaning in JOB_DIR_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", metavar="ROOT", help=meaning)
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {get_job_description(each)}" for name, each in jobs.items()
    )


def _file_pattern(text: str) -> tuple[StagingTable, str]:
    name, _, pattern = text.partition("=")
    tables = {table.name: table for table in STAGING_TABLES}
    if name not in tables or not pattern:
        raise ArgumentTypeError(f"expected TABLE=GLOB with one of {', '.join(tables)}")
    return tables[name], pattern


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    tune_shuffle_partitions(
        spark,
        [
            path
            for name, path in vars(options).items()
            if name in DIR_ARGUMENTS and path
        ],
    )
    try:
        result = options.command(spark, options)
    except (ConstraintError, FileNotFoundError, MalformedFileError) as error:
        raise SystemExit(f"{type(error).__name__}: {error}") from error
    if options.save:
        result.write.parquet(options.save)
        result = spark.read.schema(result.schema).parquet(options.save)
    result.show(options.rows, truncate=False)
