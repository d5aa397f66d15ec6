"""Command-line interface. Commands that run checks exit with status 1 if any check fails."""

import logging
from argparse import (
    ArgumentError,
    ArgumentParser,
    ArgumentTypeError,
    BooleanOptionalAction,
    Namespace,
)
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from remitlake.functions.aging import AgingPolicy
from remitlake.jobs import JOBS
from remitlake.models.star import StarSchema
from remitlake.models.warehouse import Warehouse
from remitlake.outcome import CheckResult
from remitlake.plans.deliveries import backfill_delivery, restate_denial_codes
from remitlake.plans.gated import run_gated_build
from remitlake.plans.refresh import RefreshMode, refresh
from remitlake.quality.suite import check_warehouse
from remitlake.reports.dashboard import (
    ReportRequest,
    publish_filtered_reports,
    publish_dashboard,
    digest,
)
from remitlake.session import build_session
from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.sources import freshness, loads
from remitlake.sources.onboarding import onboard
from remitlake.sources.reader import Sources
from remitlake.sources.schemas import LOOKUP_SCHEMAS, SOURCE_SCHEMAS
from remitlake.storage.store import TableStore
from remitlake.streaming.ingest import RemittanceFileIngest, RemittanceIngest
from remitlake.streaming.keyed import ClaimPaymentMatch, CurrentClaimLines, DenialAlerts
from remitlake.streaming.monitor import LoadMonitor
from remitlake.streaming.totals import DailyCash, OpenReceivables

MAX_DISPLAY_ROWS = 100

_STREAMS = {
    "remittances": lambda store, args: RemittanceIngest(store),
    "remittance-files": lambda store, args: RemittanceFileIngest(store),
    "claim-lines": lambda store, args: CurrentClaimLines(store),
    "daily-cash": lambda store, args: DailyCash(store),
    "denial-alerts": lambda store, args: DenialAlerts(
        store, _denial_codes(store.spark, args)
    ),
    "claim-payment-match": lambda store, args: ClaimPaymentMatch(store),
    "open-receivables": lambda store, args: OpenReceivables(store, _settings(args)),
    "load-monitor": lambda store, args: LoadMonitor(store),
}

# Options of `run` that are forwarded to the job as keyword arguments of the same name.
_JOB_OPTIONS = {
    **dict.fromkeys(
        ("payer_categories", "specialty_categories"), {"nargs": "*", "metavar": "NAME"}
    ),
    **dict.fromkeys(
        ("split", "first_week", "past_day", "present_day"),
        {"type": date.fromisoformat, "metavar": "DAY"},
    ),
    **dict.fromkeys(
        ("weeks", "months", "closing_day", "rate_places"), {"type": int, "metavar": "N"}
    ),
    **dict.fromkeys(
        ("lines_per_payer", "min_lines", "min_patients"), {"type": int, "metavar": "N"}
    ),
    "cutoffs": {"type": date.fromisoformat, "nargs": "*", "metavar": "DAY"},
    "allowances_pct": {"type": Decimal, "nargs": "+", "metavar": "PERCENT"},
    "retrain": {"action": BooleanOptionalAction},
    "secret": {"type": lambda path: Path(path).read_text().strip(), "metavar": "FILE"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "aging", None):
        try:
            AgingPolicy.validate(args.aging)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("remitlake").setLevel(logging.INFO)
    try:
        result = args.command(spark or build_session(), args)
    except ArgumentError as error:
        parser.error(str(error))
    if isinstance(result, CheckResult):
        result.report.show(MAX_DISPLAY_ROWS, truncate=False)
        return 0 if result.ok else 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _load_sources(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the warehouse's raw tables with a delivery's CSV files, or append its new records."""
    store = TableStore(spark, args.warehouse)
    lines = loads.read_delivery(spark, args.delivery, SOURCE_SCHEMAS)
    if args.append:
        return loads.append_sources(
            loads.ValidatedLines(lines, loads.APPEND_LAYOUTS), store
        )
    loads.load_sources(lines, store)
    return loads.build_load_report(store)


def _load_lookups(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the warehouse's denial codes and payer contracts with a delivery's CSV files."""
    results = loads.load_lookups(
        loads.read_delivery(spark, args.delivery, LOOKUP_SCHEMAS),
        TableStore(spark, args.warehouse),
    )
    return results.groupBy("source_name", "accepted").count()


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append a delivery that may have past load timestamps, and propagate it to the marts."""
    lines = loads.read_delivery(spark, args.delivery, SOURCE_SCHEMAS)
    return backfill_delivery(
        Warehouse.at(spark, args.warehouse, args.database), lines, _settings(args)
    )


def _restate_codes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restate the denial fact table and mart using a new version of the denial codes."""
    lines = loads.read_delivery(spark, args.delivery, ["denial_codes"])
    return restate_denial_codes(
        Warehouse.at(spark, args.warehouse, args.database), lines, _settings(args)
    )


def _onboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Map a site's source tables to the warehouse's raw tables, and profile their columns."""
    if not (args.source_dir or args.source_database):
        raise ArgumentError(
            None, "give the site's tables with --source-dir or --source-database"
        )
    return onboard(
        _get_sources(spark, args),
        dict(args.source_column),
        TableStore(spark, args.warehouse),
    )


def _freshness(spark: SparkSession, args: Namespace) -> CheckResult:
    """Check how long ago each source was loaded."""
    return freshness.check_freshness(
        _get_sources(spark, args), args.now, args.warn_hours, args.error_hours
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh all models, or restart an interrupted run."""
    warehouse = Warehouse.at(spark, args.warehouse, args.database)
    refresh(warehouse, _get_sources(spark, args), _settings(args), args.mode)
    return warehouse.control_totals()


def _build(spark: SparkSession, args: Namespace) -> CheckResult:
    """Build and test each model in turn, skipping models downstream of a failure."""
    warehouse = Warehouse.at(spark, args.warehouse, args.database)
    return run_gated_build(
        warehouse,
        _get_sources(spark, args),
        _settings(args),
        args.mode,
        args.allowance_pct,
    )


def _test(spark: SparkSession, args: Namespace) -> CheckResult:
    """Run all data tests against the current warehouse tables."""
    return check_warehouse(
        Warehouse.at(spark, args.warehouse), _get_sources(spark, args)
    )


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the dashboard datasets and show the key metrics."""
    return publish_dashboard(TableStore(spark, args.warehouse))


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish reports filtered by payer and specialty category, reading only the marts."""
    request = ReportRequest(args.payer_categories, args.specialty_categories)
    return digest(publish_filtered_reports(TableStore(spark, args.warehouse), request))


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders and manifests that no current table references, for a retention job."""
    for path in Warehouse.at(spark, args.warehouse, args.database).unused_paths():
        print(path)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a live table from files arriving in <landing>/<feed>."""
    job = _STREAMS[args.name](TableStore(spark, args.store), args)
    job.start(
        {feed: f"{args.landing}/{feed}" for feed in job.feeds}, every=args.every
    ).awaitTermination()


def _run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run one job on raw tables or on a built warehouse, and show or save its result."""
    job = JOBS[args.job]
    parameters = signature(job).parameters
    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    overrides = [
        name for name in ("as_of", "aging", "denial_category") if getattr(args, name)
    ]
    unsupported = [name for name in options if name not in parameters] + (
        [] if "settings" in parameters else overrides
    )
    if args.store and "output_dir" not in parameters:
        unsupported.append("store")
    if unsupported:
        raise ArgumentError(
            None,
            f"{args.job} does not take {', '.join(map(_to_cli_flag, unsupported))}",
        )
    if args.warehouse and overrides:
        raise ArgumentError(
            None, "a built warehouse keeps the settings of its last refresh"
        )

    if "settings" in parameters:
        options["settings"] = _settings(args, parameters["settings"].default)
    if args.store:
        options["output_dir"] = args.store
    sources = _get_sources(spark, args)
    result = job(
        spark,
        (
            Warehouse.at(spark, args.warehouse).as_input(sources)
            if args.warehouse
            else sources
        ),
        **options,
    )
    if not args.save:
        return result
    result.write.parquet(args.save)
    return None


def _get_sources(spark: SparkSession, args: Namespace) -> Sources:
    if args.source_dir:
        return Sources.from_folder(
            spark, args.source_dir, args.source_prefix, dict(args.source_table)
        )
    if args.source_database:
        return Sources.from_database(
            spark, args.source_database, args.source_prefix, dict(args.source_table)
        )
    if not args.warehouse:
        raise ArgumentError(
            None,
            "give --source-dir, --source-database or a --warehouse with loaded sources",
        )
    if args.source_prefix or args.source_table:
        raise ArgumentError(
            None, "table names apply only to --source-dir and --source-database"
        )
    return Sources.from_store(TableStore(spark, args.warehouse))


def _denial_codes(spark: SparkSession, args: Namespace) -> DataFrame:
    return StarSchema(_get_sources(spark, args), _settings(args)).denial_codes


def _settings(args: Namespace, defaults: Settings = DEFAULT_SETTINGS) -> Settings:
    overrides = dict(args.denial_category) or defaults.denial_category_overrides
    thresholds = args.aging or defaults.aging_thresholds
    return Settings(args.as_of or datetime.now(UTC).date(), thresholds, overrides)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected two parts joined by '=', not {text!r}")
    return key, value


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> ArgumentParser:
    now = datetime.now(UTC).replace(tzinfo=None)
    warehouse, sources, settings, catalog = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    key_value_opts = {"type": _parse_key_value, "action": "append", "default": []}
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the published tables"
    )
    source_group = sources.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source-dir",
        help="folder of <table>.parquet; default: the warehouse's loaded sources",
    )
    source_group.add_argument(
        "--source-database", help="catalog database that holds the raw tables"
    )
    sources.add_argument(
        "--source-prefix", default="", help="text before each raw table's name"
    )
    sources.add_argument(
        "--source-table",
        metavar="TABLE=NAME",
        help="a raw table's name at this site",
        **key_value_opts,
    )
    settings.add_argument(
        "--as-of", type=date.fromisoformat, help="reporting day; default: today"
    )
    settings.add_argument(
        "--aging",
        type=int,
        nargs="+",
        metavar="DAYS",
        help="upper ends of the aging buckets",
    )
    settings.add_argument(
        "--denial-category", metavar="CODE=CATEGORY", **key_value_opts
    )
    catalog.add_argument(
        "--database",
        default="remitlake",
        help="models get names in the databases <this>_<layer>",
    )

    parser = ArgumentParser(
        prog="remitlake", description="Revenue-cycle analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    delivery = ArgumentParser(add_help=False)
    delivery.add_argument("delivery", help="folder of <table>[_<any>].csv files")
    load_cmd = add_command("load-sources", _load_sources, delivery, warehouse)
    load_cmd.add_argument(
        "--append",
        action="store_true",
        help="keep the stored records and add the new ones",
    )
    add_command("load-lookups", _load_lookups, delivery, warehouse)
    add_command("backfill", _backfill, delivery, warehouse, settings, catalog)
    add_command("restate-codes", _restate_codes, delivery, warehouse, settings, catalog)
    onboard_cmd = add_command("onboard", _onboard, warehouse, sources)
    onboard_cmd.add_argument(
        "--source-column",
        metavar="[TABLE.]COLUMN=NAME",
        help="a column's name at this site",
        **key_value_opts,
    )

    freshness_cmd = add_command("freshness", _freshness, sources)
    freshness_cmd.add_argument(
        "--warehouse", help="warehouse whose loaded sources to check"
    )
    freshness_cmd.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=now,
        help="time of the check, in UTC",
    )
    freshness_cmd.add_argument(
        "--warn-hours", type=_parse_hours, default=freshness.WARN_AFTER
    )
    freshness_cmd.add_argument(
        "--error-hours", type=_parse_hours, default=freshness.ERROR_AFTER
    )

    refresh_cmd = add_command(
        "refresh", _refresh, warehouse, sources, settings, catalog
    )
    refresh_cmd.add_argument(
        "--mode",
        type=RefreshMode,
        choices=list(RefreshMode),
        default=RefreshMode.INCREMENTAL,
    )
    build_cmd = add_command("build", _build, warehouse, sources, settings, catalog)
    build_cmd.add_argument(
        "--mode", type=RefreshMode, choices=list(RefreshMode), default=RefreshMode.FULL
    )
    build_cmd.add_argument(
        "--allowance-pct",
        type=Decimal,
        default=0,
        help="share of a table's rows that may fail a test",
    )
    add_command("test", _test, warehouse, sources)
    add_command("dashboard", _dashboard, warehouse)
    report_cmd = add_command("report", _report, warehouse)
    for flag in ("--payer-categories", "--specialty-categories"):
        report_cmd.add_argument(
            flag, nargs="*", default=[], metavar="NAME", help="default: all"
        )
    add_command("unused", _unused, warehouse, catalog)

    stream_cmd = add_command("stream", _stream, sources, settings)
    stream_cmd.add_argument("name", choices=_STREAMS)
    stream_cmd.add_argument("--landing", required=True)
    stream_cmd.add_argument(
        "--store",
        required=True,
        help="root folder for this stream's tables and checkpoint",
    )
    stream_cmd.add_argument(
        "--warehouse", help="warehouse whose loaded denial codes the alerts use"
    )
    stream_cmd.add_argument(
        "--every",
        help="polling interval such as '5 minutes'; default: stop once caught up",
    )

    run_cmd = add_command("run", _run, sources, settings)
    run_cmd.add_argument(
        "job", choices=sorted(JOBS), metavar="job", help=", ".join(sorted(JOBS))
    )
    run_cmd.add_argument(
        "--warehouse",
        help="built warehouse whose tables the job reads instead of computing them",
    )
    for name, arg_spec in _JOB_OPTIONS.items():
        run_cmd.add_argument(_to_cli_flag(name), **arg_spec)
    run_cmd.add_argument(
        "--store",
        help="root folder for the tables that the job publishes; default: scratch space",
    )
    run_cmd.add_argument("--save", help="new folder to write the result to as Parquet")
    return parser
