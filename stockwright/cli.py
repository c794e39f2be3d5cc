"""The command line: ``python -m stockwright <command>``, or this package's ``__main__.py`` under spark-submit."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.jobs import analytics, daily_alerts, exchange, merges, report
from stockwright.jobs.daily_refresh import DailyRefresh
from stockwright.jobs.policy_trial import run_cover_trial, run_policy_trial
from stockwright.jobs.replenishment import STAGES, TABLES, ReplenishmentRun
from stockwright.jobs.saved_model import SavedModel
from stockwright.jobs.supply import run_supply_plan
from stockwright.models.selection import CANDIDATE_LEARNERS
from stockwright.operators.alerts import most_urgent_first
from stockwright.operators.classes import ABC_CLASSES
from stockwright.operators.policy import PolicySettings, due_first, policy_from_sales
from stockwright.outputs import read_output
from stockwright.plans.directory import discover_queries
from stockwright.session import build_session
from stockwright.sources.inputs import FORMATS, Inputs, Stored
from stockwright.sources.landing import read_landing, read_landing_stream
from stockwright.sources.results import Results
from stockwright.streaming.alerts import LiveReorderAlerts
from stockwright.streaming.demand import TrendMonitor, WeeklyDemandStream
from stockwright.streaming.intake import CsvIntake, SalesIngest
from stockwright.streaming.service import CorrectedFillRate, SiteFillRate

REPORT_STREAMS = {
    "sales-ingest": SalesIngest,
    "weekly-demand": WeeklyDemandStream,
    "site-fill-rate": SiteFillRate,
    "trend-monitor": TrendMonitor,
}
SIMULATIONS = {"actions": run_policy_trial, "quantities": run_cover_trial}
DISPLAY_ORDER = {
    "reorder_actions": due_first,
    "site_reorder_points": due_first,
    "reorder_alerts": most_urgent_first,
}


def _load_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    stored = {
        table: Stored(path, read_output(spark, path))
        for table, path in args.stored or ()
    }
    return Inputs(spark, args.input, args.format, stored).checked()


def _build_policy_settings(args: argparse.Namespace) -> PolicySettings:
    given = {name: getattr(args, name) for name in vars(PolicySettings())}
    return PolicySettings(
        **given
        | {"cuts": tuple(args.cuts), "z": dict(zip(ABC_CLASSES, args.z, strict=True))}
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run analytics, forecasting, automation and report, skipping stages that are already finished."""
    candidates = () if args.baseline or args.model else CANDIDATE_LEARNERS
    model = SavedModel(spark, args.model) if args.model else None
    planning = ReplenishmentRun(
        _load_inputs(spark, args),
        args.output,
        candidates,
        args.report_format,
        _build_policy_settings(args),
        model,
    )
    if args.stage:
        planning.run_stage(args.stage)
    else:
        planning.run()


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and compare the forecast models, and save the best in a new folder for later runs."""
    SavedModel(spark, args.output).train(_load_inputs(spark, args))


def policy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish analytics and alerts under your own settings, and show them next to those of the defaults."""
    SIMULATIONS[args.compare](
        _load_inputs(spark, args),
        Results(spark, args.output),
        _build_policy_settings(args),
    ).show()


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in new sales files, corrections and catalog changes, then rebuild stock, policy and reorder alerts."""
    feeds = _load_inputs(spark, args)
    lines = (
        read_landing(spark, args.landing, args.line_end)
        if args.landing
        else feeds.read("sales_csv_lines")
    )
    DailyRefresh(spark, args.output).run(
        feeds, lines, _build_policy_settings(args), args.since
    )


def supply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the open orders, the transfers between sites, and the purchases that are still needed."""
    run_supply_plan(
        _load_inputs(spark, args),
        Results(spark, args.output),
        _build_policy_settings(args),
    )


def alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily reorder check for a date or a range of dates, and keep the alert history."""
    inputs = _load_inputs(spark, args)
    daily_alerts.run_daily_alerts(
        inputs, args.output, args.date or inputs.as_of, args.until, redo=args.redo
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the sites' CSV files from a landing folder, setting bad lines aside."""
    exchange.load_sales_files(spark, args.input, args.output, args.line_end)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the four source tables as CSV and check that they read back the same."""
    exchange.export_source_tables(_load_inputs(spark, args), args.output)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the last day's book stock as an inventory snapshot."""
    exchange.publish_book_stock(_load_inputs(spark, args), args.output)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a stored table up to date with the corrections or catalog updates, creating it if need be."""
    inputs = _load_inputs(spark, args)
    if args.table == "catalog":
        catalog = merges.UpdatedCatalog(spark, args.output)
        catalog.start_from(inputs.catalog)
        catalog.merge(inputs.read("sku_updates"))
    elif args.table == "sales":
        sales = merges.CorrectedSales(spark, args.output)
        sales.start_from(inputs.sales)
        if args.since:
            sales.add_reports(inputs.sales.where(inputs.sales.date >= args.since))
        sales.merge(inputs.read("sales_corrections"))
    else:
        weekly = merges.WeeklyDemandTable(spark, args.output)
        weekly.start_from(inputs.sales)
        weekly.refresh(inputs.sales, inputs.read("sales_corrections"), args.since)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up, or keep it running at an interval."""
    inputs = Inputs(spark, args.input)
    if args.job == "csv-intake":
        job = CsvIntake(spark, args.output)
        source = read_landing_stream(spark, args.input, args.line_end)
    elif args.job == "corrected-fill-rate":
        job = CorrectedFillRate(spark, args.output, inputs.sales)
        source = inputs.stream("sales_corrections")
    elif args.job == "reorder-alerts":
        points = policy_from_sales(
            inputs.sales, inputs.catalog, settings=_build_policy_settings(args)
        )
        job = LiveReorderAlerts(spark, args.output, points, args.critical_fraction)
        source = inputs.report_stream()
    else:
        job = REPORT_STREAMS[args.job](spark, args.output)
        source = inputs.report_stream()
    job.start(source, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one ready-made query, and show its first rows or write them all as Parquet."""
    inputs = Inputs(spark, args.input).checked()
    result = discover_queries()[args.name](spark, inputs.folder)
    if args.name in DISPLAY_ORDER:
        result = DISPLAY_ORDER[args.name](result)
    _write_or_show(
        result.orderBy("position") if "position" in result.columns else result,
        args.output,
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement over sales, catalog and stock and the seven analytics views."""
    inputs = _load_inputs(spark, args)
    for table in TABLES:
        inputs.read(table).createOrReplaceTempView(table)
    analytics.register_views(analytics.analyze(inputs, _build_policy_settings(args)))
    _write_or_show(spark.sql(args.statement), args.output)


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of the result in a job's output folder, or write them all as one Parquet table."""
    _write_or_show(read_output(spark, args.input), args.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=80)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockwright", description="Retail replenishment planning on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *, any_format: bool = True) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        options.add_argument("--input", required=True, help="folder to read from")
        options.add_argument(
            "--output",
            required=action not in (query, sql, show),
            help="folder to write to",
        )
        options.add_argument(
            "--conf",
            type=_setting,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        if any_format:
            options.add_argument(
                "--format",
                choices=FORMATS,
                default="parquet",
                help="format of the input tables",
            )
            stored = {"type": _setting, "action": "append", "metavar": "TABLE=PATH"}
            options.add_argument(
                "--stored",
                **stored,
                help="take an input table from a merge's or a stream's output"
            )
        return options

    def allow_crlf(options: argparse.ArgumentParser) -> None:
        crlf = {
            "dest": "line_end",
            "action": "store_const",
            "const": "\r\n",
            "default": "\n",
        }
        options.add_argument(
            "--crlf", **crlf, help="landed files end their lines with CR LF"
        )

    def with_policy(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        usual = PolicySettings()
        options.set_defaults(**vars(usual) | {"z": list(usual.z.values())})
        options.add_argument("--stats-days", type=int, help="days of demand statistics")
        options.add_argument(
            "--revenue-days", type=int, help="days of revenue that decide the classes"
        )
        options.add_argument(
            "--cuts",
            type=int,
            nargs=2,
            metavar=("A", "B"),
            help="revenue percent that ends a class",
        )
        options.add_argument(
            "--z",
            type=float,
            nargs=3,
            metavar=ABC_CLASSES,
            help="safety factor of each class",
        )
        options.add_argument(
            "--cover-days",
            type=int,
            help="days of mean demand that an action's quantity covers",
        )
        options.add_argument(
            "--extra-days",
            type=int,
            help="days beyond the lead time that an alert's quantity covers",
        )
        options.add_argument(
            "--critical-fraction",
            type=float,
            help="cover under this share of the lead time alarms",
        )
        return options

    options = with_policy(command(run))
    options.add_argument(
        "--stage", choices=STAGES, help="run only this stage, even if it is finished"
    )
    forecast = options.add_mutually_exclusive_group()
    forecast.add_argument(
        "--baseline",
        action="store_true",
        help="forecast by moving average and train no model",
    )
    forecast.add_argument(
        "--model",
        metavar="FOLDER",
        help="forecast with the model that the train command saved",
    )
    options.add_argument("--report-format", choices=report.FORMATS, default="parquet")

    options = command(alerts)
    options.add_argument(
        "--date",
        type=date.fromisoformat,
        help="first run date; by default the latest sales date",
    )
    options.add_argument(
        "--until", type=date.fromisoformat, help="last run date of a backfill"
    )
    options.add_argument(
        "--redo", action="store_true", help="check finished dates again"
    )

    options = with_policy(command(refresh))
    options.add_argument(
        "--landing",
        help="folder of the sites' CSV files; by default the table sales_csv_lines",
    )
    options.add_argument(
        "--since",
        type=date.fromisoformat,
        help="look for newly reported sales from this date on",
    )
    allow_crlf(options)

    options = with_policy(command(policy))
    options.add_argument(
        "--compare",
        choices=SIMULATIONS,
        default="actions",
        help="what to show next to the defaults",
    )

    command(train)
    with_policy(command(supply))
    allow_crlf(command(load, any_format=False))
    command(export)
    command(snapshot)

    options = command(merge)
    options.add_argument("table", choices=("sales", "catalog", "weekly-demand"))
    options.add_argument(
        "--since",
        type=date.fromisoformat,
        help="also take in newly reported sales from this date on",
    )

    options = with_policy(command(stream, any_format=False))
    options.add_argument(
        "job",
        choices=(
            *REPORT_STREAMS,
            "reorder-alerts",
            "corrected-fill-rate",
            "csv-intake",
        ),
    )
    options.add_argument("--every", metavar="INTERVAL", help="such as '5 minutes'")
    allow_crlf(options)

    command(query, any_format=False).add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    with_policy(command(sql)).add_argument("statement")
    command(show, any_format=False)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stockwright").setLevel(logging.INFO)
    args.action(
        SparkSession.getActiveSession()
        or build_session(settings=dict(args.conf or ())),
        args,
    )
