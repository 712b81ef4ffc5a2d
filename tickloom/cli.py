"""Command-line interface with one subcommand per job."""

import logging
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickloom import config
from tickloom.config import Period
from tickloom.filesystem import Folder
from tickloom.functions.market_time import timestamp_literal
from tickloom.jobs import (
    backtests,
    bar_append,
    bar_dataset,
    daily_dataset,
    daily_upsert,
    dataset_checks,
    ensembles,
    experiments,
    minute_ingest,
    observations,
)
from tickloom.jobs.reports import show_reports
from tickloom.operators import smoothing, training_logs
from tickloom.operators.candidates import DEFAULT_RULE, SwitchRule
from tickloom.plans.catalog import discover_queries
from tickloom.session import build_session
from tickloom.sources.experiments import scan_experiment_folders, filter_by_roots
from tickloom.sources.store import Store
from tickloom.sources.tables import AdHocLandingZone, LandingZone, DatasetRequest
from tickloom.streaming.catalog import STREAMS
from tickloom.streaming.strategies import SwitchDecisionStream
from tickloom.workspace import save

Job = Callable[[SparkSession, Namespace], object]

_PERIOD_OPTION = {"nargs": 2, "metavar": ("START", "END")}
OPTIONS = {
    "query": {
        "choices": discover_queries(),
        "metavar": "QUERY",
        "help": "see the command `list`",
    },
    "table": {"choices": STREAMS, "help": "the table to keep current"},
    "--data": {"required": True, "help": "folder of landed tables"},
    "--output": {"required": True, "help": "new folder for the results"},
    "--store": {"required": True, "help": "folder that is kept from run to run"},
    "--panel": {"required": True, "help": "CSV file or folder of a written dataset"},
    "--bars": {"required": True, "help": "CSV file or folder of a written bar dataset"},
    "--into": {
        "help": "folder whose result files are added or replaced; by default --output"
    },
    "--variants": {"required": True, "help": "folder of written price variants"},
    "--no-cache": {"action": "store_true", "help": "write every chunk anew"},
    "--gzip": {"action": "store_true", "help": "compress the dataset's CSV files"},
    "--since": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "UTC time of last run",
    },
    "--request": {
        **_PERIOD_OPTION,
        "type": date.fromisoformat,
        "help": "work on one basket over these dates instead of on the landed requests",
    },
    "--tickers": {
        "nargs": "+",
        "default": config.DOW_30,
        "help": "with --request: its tickers",
    },
    "--bars-per-day": {"type": int, "help": "with --request: its number of bars a day"},
    "--chunk-months": {
        "type": int,
        "help": "with --request: its months per cached chunk",
    },
    "--indicators": {
        "nargs": "+",
        "default": config.INDICATORS,
        "help": "such as macd or rsi_14",
    },
    "--features": {
        "nargs": "+",
        "help": "the columns to observe; by default all features",
    },
    "--period": {**_PERIOD_OPTION, "help": "dates to keep, the end excluded"},
    "--train": {
        **_PERIOD_OPTION,
        "default": config.TRAIN_PERIOD,
        "help": "the training period",
    },
    "--trade": {
        **_PERIOD_OPTION,
        "default": config.TRADE_PERIOD,
        "help": "the trading period",
    },
    "--window": {
        "type": int,
        "default": smoothing.WINDOW,
        "help": "rows in a rolling window",
    },
    "--beta": {
        "type": float,
        "default": smoothing.BETA,
        "help": "weight of a new close",
    },
    "--no-lag": {"action": "store_true", "help": "let a row see its own close"},
    "--periods-per-year": {
        "type": float,
        "default": config.TRADING_DAYS_PER_YEAR,
        "help": "steps in a year",
    },
    "--risk-free": {
        "type": float,
        "default": 0.0,
        "help": "yearly rate, as a fraction",
    },
    "--alpha": {
        "type": float,
        "default": DEFAULT_RULE.alpha,
        "help": "weight of recent gains",
    },
    "--windows": {
        "nargs": "+",
        "type": int,
        "default": DEFAULT_RULE.windows,
        "help": "possible numbers of steps between rebalances",
    },
    "--share-limit": {
        "type": int,
        "default": config.SHARE_LIMIT,
        "help": "shares per action of 1",
    },
    "--roots": {"nargs": "+", "help": "experiment folders or CSV files to search"},
    "--landed": {
        "metavar": "DATA",
        "help": "search the table run_files in this folder instead",
    },
    "--labels": {"nargs": "+", "help": "one label per file, in path order"},
    "--metrics": {
        "nargs": "+",
        "default": training_logs.DEFAULT_METRICS,
        "help": "log columns",
    },
    "--smooth": {
        "type": int,
        "default": training_logs.SMOOTHING_WINDOW,
        "help": "points in the mean",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in one batch"},
    "--roster": {
        "help": "for decisions: Parquet table of each ensemble_id and strategy to await"
    },
}
_REQUEST_OPTIONS = "--data --request --tickers --bars-per-day --chunk-months"
_COMMANDS: dict[str, tuple[Job, list[str]]] = {}


def command(name: str, options: str) -> Callable[[Job], Job]:
    """Register a subcommand with the given `OPTIONS`, using the job's docstring as help text."""

    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, options.split())
        return job

    return register


@command("query", "query --data --output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write the result as Parquet."""
    save(
        discover_queries()[args.query](spark, args.data), f"{args.output}/{args.query}"
    ).show()


@command("ingest", f"{_REQUEST_OPTIONS} --store --output --no-cache")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Align and ingest the minute bar chunks that are missing from the store."""
    minute_ingest.ingest_minutes(
        _get_landing(spark, args), args.store, args.output, not args.no_cache
    )


@command("refresh", f"{_REQUEST_OPTIONS} --store --output --since")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the stored chunks affected by late-arriving minute bars."""
    minute_ingest.refresh_minutes(
        _get_landing(spark, args), args.store, args.output, str(args.since)
    )


@command(
    "bar-dataset", f"{_REQUEST_OPTIONS} --store --output --no-cache --indicators --gzip"
)
def _bar_dataset(spark: SparkSession, args: Namespace) -> None:
    """Build the dollar bar dataset from raw minute bars."""
    landing = _get_landing(spark, args)
    bar_dataset.build_bar_dataset(
        landing, args.store, args.output, not args.no_cache, args.indicators, args.gzip
    )


@command("append-bars", f"{_REQUEST_OPTIONS} --store --output")
def _append_bars(spark: SparkSession, args: Namespace) -> None:
    """Append new minutes to a bar table and report late data. The first run fixes the threshold."""
    bar_append.append_sessions(
        _get_landing(spark, args), Store(spark, args.store), args.output
    )


@command("bar-observations", "--panel --output --train --trade --features")
def _bar_observations(spark: SparkSession, args: Namespace) -> None:
    """Build observation vectors from a saved bar dataset."""
    features = args.features or (*config.INDICATORS, *config.BAR_FEATURES)
    observations.prepare_bar_observations(
        spark,
        args.panel,
        args.output,
        Period(*args.train),
        Period(*args.trade),
        features,
    )


@command("upsert-daily", "--data --store --since")
def _upsert_daily(spark: SparkSession, args: Namespace) -> None:
    """Upsert newly landed daily bars into the stored table."""
    raw_df = LandingZone(spark, args.data).table("daily_bars")
    batch_df = raw_df.filter(raw_df.fetched_at >= timestamp_literal(str(args.since)))
    daily_upsert.upsert_daily_bars(Store(spark, args.store), batch_df)


@command("daily-dataset", "--data --request --tickers --output --period --gzip")
def _daily_dataset(spark: SparkSession, args: Namespace) -> None:
    """Build the daily panel with indicators, the volatility index and turbulence."""
    daily_dataset.build_daily_dataset(
        _get_landing(spark, args), args.output, _parse_period(args), args.gzip
    )


@command("price-variants", "--panel --output --window --beta --no-lag --period --gzip")
def _price_variants(spark: SparkSession, args: Namespace) -> None:
    """Write the four smoothed price variants of a daily panel."""
    smoothing_params = args.window, args.beta, not args.no_lag
    daily_dataset.build_price_variants(
        spark,
        args.panel,
        args.output,
        *smoothing_params,
        _parse_period(args),
        args.gzip,
    )


@command("daily-observations", "--panel --variants --output --train --trade --features")
def _daily_observations(spark: SparkSession, args: Namespace) -> None:
    """Build observation vectors from a daily panel and its price variants."""
    periods = Period(*args.train), Period(*args.trade)
    observations.prepare_daily_observations(
        spark,
        args.panel,
        args.variants,
        args.output,
        *periods,
        args.features or config.INDICATORS,
    )


@command("check-datasets", "--data --bars --panel --variants --output --train --trade")
def _check_datasets(spark: SparkSession, args: Namespace) -> None:
    """Report which saved datasets are valid for training and trading."""
    periods = Period(*args.train), Period(*args.trade)
    dataset_checks.check_training_datasets(
        LandingZone(spark, args.data),
        args.bars,
        args.panel,
        args.variants,
        args.output,
        *periods,
    )


@command("backtest-report", "--data --output --periods-per-year --risk-free")
def _backtest_report(spark: SparkSession, args: Namespace) -> None:
    """Write the equity curve and performance metrics for each backtest."""
    landing = LandingZone(spark, args.data)
    backtests.report_backtests(
        landing, args.output, args.periods_per_year, args.risk_free
    )


@command("publish-backtests", "--data --output --into")
def _publish_backtests(spark: SparkSession, args: Namespace) -> None:
    """Write a result file for each backtest and compare the published results."""
    backtests.publish_backtests(
        LandingZone(spark, args.data), args.into or args.output, args.output
    )


@command("switching-orders", "--data --output --alpha --windows --share-limit")
def _switching_orders(spark: SparkSession, args: Namespace) -> None:
    """Write the orders generated by the switching rule for each ensemble."""
    rule = SwitchRule(args.alpha, tuple(args.windows))
    ensembles.write_switching_orders(
        LandingZone(spark, args.data), args.output, rule, args.share_limit
    )


@command("switched-accounts", "--data --output --alpha --windows")
def _switched_accounts(spark: SparkSession, args: Namespace) -> None:
    """Compute each ensemble's account value and performance metrics from its fills."""
    rule = SwitchRule(args.alpha, tuple(args.windows))
    ensembles.value_switched_accounts(LandingZone(spark, args.data), args.output, rule)


@command("reconcile-positions", "--data --output")
def _reconcile_positions(spark: SparkSession, args: Namespace) -> None:
    """Reconcile each ensemble's holdings against its fills and report mismatched steps."""
    ensembles.reconcile_positions(LandingZone(spark, args.data), args.output)


@command("compare-runs", "--roots --landed --output --labels")
def _compare_runs(spark: SparkSession, args: Namespace) -> None:
    """Write return and drawdown curves for all result files."""
    experiments.compare_runs(
        _scan_experiment_files(spark, args), args.output, args.labels, args.roots or ()
    )


@command("training-curves", "--roots --landed --output --metrics --smooth --labels")
def _training_curves(spark: SparkSession, args: Namespace) -> None:
    """Write smoothed metric series for all training logs."""
    experiments.compare_training(
        _scan_experiment_files(spark, args),
        args.output,
        args.metrics,
        args.smooth,
        args.labels,
        args.roots or (),
    )


@command("stream", "table --data --store --every --files-per-batch --roster")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming table from newly landed files."""
    stream_cls = STREAMS[args.table]
    if args.roster and stream_cls is not SwitchDecisionStream:
        raise ValueError("only the stream of decisions takes a roster")
    options = {"roster": spark.read.parquet(args.roster)} if args.roster else {}
    job = stream_cls(
        LandingZone(spark, args.data), args.store, args.files_per_batch, **options
    )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up().show()


@command("compact", "--store")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a store's tables. The store must have no concurrent writers."""
    store = _open_existing_store(spark, args)
    store.compact()
    store.commit()


@command("unused-parts", "--store")
def _unused_parts(spark: SparkSession, args: Namespace) -> None:
    """List directories unreferenced by recent commits. The store must have no concurrent writers."""
    for path in _open_existing_store(spark, args).unused_parts():
        print(path)


def _open_existing_store(spark: SparkSession, args: Namespace) -> Store:
    store = Store(spark, args.store)
    if not store.version:
        raise ValueError(f"there is no store in {args.store}")
    return store


def _get_landing(spark: SparkSession, args: Namespace) -> LandingZone:
    if args.request:
        request = DatasetRequest(
            *args.request, args.tickers, args.bars_per_day, args.chunk_months
        )
        return AdHocLandingZone(spark, args.data, request)
    if args.tickers is not config.DOW_30 or args.bars_per_day or args.chunk_months:
        raise ValueError("--tickers, --bars-per-day and --chunk-months need --request")
    return LandingZone(spark, args.data)


def _parse_period(args: Namespace) -> Period | None:
    return Period(*args.period) if args.period else None


def _scan_experiment_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.landed:
        return filter_by_roots(
            LandingZone(spark, args.landed).table("run_files"), args.roots
        )
    if not args.roots:
        raise ValueError("give --roots, --landed or both")
    return scan_experiment_folders(spark, args.roots)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(prog="tickloom", description="Market data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the ready-made queries.")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job, bars_per_day=None, chunk_months=None)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(levelname)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    output_dir = getattr(args, "output", None)
    try:
        if output_dir and Folder(spark, output_dir).names():
            raise ValueError(
                f"{output_dir} is not empty; results are never overwritten"
            )
        args.job(spark, args)
    except (ValueError, AnalysisException) as error:
        print(f"tickloom: {error}", file=sys.stderr)
        return 1
    if output_dir:
        show_reports(spark, output_dir)
    return 0
