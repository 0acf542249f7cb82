"""Run one job from the command line and show the first rows of its result."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wickmill.jobs import (
    backtest,
    bar_sync,
    feature_store,
    file_history,
    forests,
    importance,
    imports,
    log_export,
    option_history,
    pooled_training,
    prices,
    reporting,
    trading,
    training,
    validation,
)
from wickmill.jobs.daily_cycle import CYCLE_TABLES, run_daily_cycle
from wickmill.learning.boosting import Candidate
from wickmill.operators import signals
from wickmill.operators.arrivals import WatermarkPolicy
from wickmill.operators.broker_pages import FILL_PAGES, OPTION_PAGES
from wickmill.operators.features import (
    SERVING_FORMULAS,
    TRAINING_FORMULAS,
    FeatureFormulas,
)
from wickmill.operators.splits import FOLDS
from wickmill.operators.trades import reconcile
from wickmill.operators.universe import HISTORY_DAYS, filter_by_symbols
from wickmill.plans.catalog import get_all_queries
from wickmill.schemas import TABLE_SCHEMAS
from wickmill.session import build_session, run_concurrently
from wickmill.sources import logs
from wickmill.sources.landing import restore_files
from wickmill.sources.layouts import BAR_FILES, CSV_SOURCE_SPECS
from wickmill.sources.replay import read_parquet_stream
from wickmill.sources.retention import (
    DEFAULT_RETENTION,
    RETENTION_SETTING,
    find_expired_folders,
)
from wickmill.sources.stores import SnapshotTable
from wickmill.sources.tables import read_table
from wickmill.sources.tailing import TailConfig
from wickmill.streaming import (
    growing_logs,
    indicators,
    intake,
    options,
    order_book,
    reordering,
    trades,
)

# Outputs of earlier jobs that --stored can select: name -> (input table it provides, reader).
_STORED_TABLE_READERS = {
    "history": ("bars", prices.stored_history),
    "imported_bars": (
        "bars",
        lambda *args: imports.get_import_archive(*args, BAR_FILES).read(),
    ),
    "synced_bars": ("bars", lambda *args: bar_sync.synced_bars(*args).read()),
    "bars": ("bars", lambda *args: prices.bar_table(*args).read()),
    "models": ("models", lambda *args: training.model_table(*args).read()),
    "prediction_log": (
        "prediction_log",
        lambda *args: logs.prediction_log(*args).read(),
    ),
    "trade_log": ("trade_log", lambda *args: logs.trade_log(*args).read()),
}
_PER_SYMBOL_TRAINERS = {
    "linear": training.train_linear,
    "forest": training.train_forests,
}
_POOLED_TRAINERS = {
    "pooled_direction": pooled_training.train_pooled_direction,
    "pooled_return": pooled_training.train_pooled_returns,
}
# Stream name -> (jobs, input tables, subset of the inputs that is read as streams).
_STREAMING_JOBS = {
    "intake": ([intake.take_in_bars], ["vendor_history"], {"vendor_history"}),
    "features": ([indicators.extend_features], ["bars"], {"bars"}),
    "signals": ([indicators.raise_model_signals], ["bars", "models"], {"bars"}),
    "late_bars": (
        [reordering.follow_unordered_feed],
        ["vendor_history", "models"],
        {"vendor_history"},
    ),
    "rsi": ([indicators.raise_rsi_signals], ["bars", "positions"], {"bars"}),
    "results": (
        [trades.follow_orders],
        ["trade_log", "broker_orders"],
        {"trade_log", "broker_orders"},
    ),
    "open_orders": (
        [order_book.follow_open_orders],
        ["trade_log", "broker_orders"],
        {"trade_log", "broker_orders"},
    ),
    "daily_pnl": (
        [trades.follow_daily_pnl],
        ["trade_log", "broker_orders"],
        {"broker_orders"},
    ),
    "fills": ([trades.archive_fills, trades.follow_fill_totals], ["fills"], {"fills"}),
    "options": (
        [options.follow_option_chains],
        ["option_contracts"],
        {"option_contracts"},
    ),
}


@dataclass(frozen=True)
class _CommandContext:
    """The Spark session and parsed arguments for one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    def table(self, name: str) -> DataFrame:
        paths = dict(self.args.table)
        if name in paths:
            return (
                self.spark.read.schema(TABLE_SCHEMAS[name])
                .parquet(paths[name])
                .drop("batch")
            )
        readers = dict(_STORED_TABLE_READERS[store] for store in self.args.stored)
        if name in readers:
            return readers[name](self.spark, self.args.output)
        if not self.args.data:
            raise SystemExit(f"this job reads {name}: give --data, --table or --stored")
        return read_table(self.spark, self.args.data, name)

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def rules(self, defaults: signals.OrderRules) -> signals.OrderRules:
        names = ("buy_at", "short_at", "quantity", "entry_mode")
        overrides = {name: getattr(self.args, name) for name in names}
        return replace(
            defaults, **{k: v for k, v in overrides.items() if v is not None}
        )

    def formulas(self) -> FeatureFormulas:
        """Return the feature formulas to use for scoring.

        Models trained by this package use the training formulas to avoid train/serve skew.
        """
        return TRAINING_FORMULAS if "models" in self.args.stored else SERVING_FORMULAS


def _run_query(call: _CommandContext) -> DataFrame:
    """Run a catalog query on a folder of tables and save the result under the query name."""
    spark, args = call.spark, call.args
    if not args.data or args.table or args.stored:
        raise SystemExit("a query reads all its tables from --data")
    result_df = get_all_queries()[args.name](spark, args.data)
    return SnapshotTable(spark, f"{args.output}/queries/{args.name}").replace(result_df)


def _restore_files(call: _CommandContext) -> None:
    """Restore one subfolder of the file archive to a landing folder."""
    restore_files(call.table("landed_files"), call.args.output, call.args.subfolder)


def _import_files(call: _CommandContext) -> DataFrame:
    """Ingest one subfolder of a landing folder."""
    spark, args = call.spark, call.args
    if args.kind == OPTION_PAGES:
        return imports.ingest_option_pages(spark, args.landing, args.output)
    if args.kind == FILL_PAGES:
        return imports.export_daily_fills(spark, args.landing, args.output, args.day)
    return imports.import_csv_files(
        spark, args.landing, args.output, CSV_SOURCE_SPECS[args.kind]
    )


def _sync_bars(call: _CommandContext) -> DataFrame:
    """Sync the stored bars with price files that are overwritten in place."""
    return bar_sync.sync_bar_folder(call.spark, call.args.landing, call.args.output)


def _tail_logs(call: _CommandContext) -> DataFrame:
    """Ingest lines newly appended to the order and prediction logs."""
    args = call.args
    config = TailConfig(thorough=not call.args.ends_only)
    return growing_logs.tail_log_folder(call.spark, args.landing, args.output, config)


def _store_file_versions(call: _CommandContext) -> DataFrame:
    """Store new versions of price and result files, and expire superseded versions."""
    output = call.args.output
    hours = call.args.retention_hours
    retention = DEFAULT_RETENTION if hours is None else timedelta(hours=hours)
    file_history.store_versions(call.table("file_versions"), output, retention)
    return file_history.read_retained_versions(call.spark, output)


def _list_expired(call: _CommandContext) -> None:
    """Print expired folders from earlier runs, one per line. They are safe to delete."""
    for folder in find_expired_folders(call.spark, call.args.output):
        print(folder)


def _archive_options(call: _CommandContext) -> None:
    """Add option snapshots to the archive."""
    option_history.archive_snapshots(call.table("option_contracts"), call.args.output)


def _match_order_chains(call: _CommandContext) -> DataFrame:
    """Look up the archived option chain as of each logged order, with its nearest call and put."""
    chains_df = option_history.get_chains_as_of_orders(
        call.table("trade_log"), call.args.output
    )
    return SnapshotTable(call.spark, f"{call.args.output}/order_chains").replace(
        chains_df
    )


def _export_logs(call: _CommandContext) -> DataFrame:
    """Append a named batch of predictions and orders to their CSV logs."""
    args = call.args
    log_export.export_predictions(call.table("prediction_log"), args.output, args.batch)
    log_export.export_trades(call.table("trade_log"), args.output, args.batch)
    return log_export.read_exported_lines(call.spark, args.output)


def _refresh_history(call: _CommandContext) -> DataFrame:
    """Overwrite each symbol's history with its latest valid download."""
    args = call.args
    vendor_df = call.table("vendor_history")
    return prices.refresh_history(vendor_df, args.output, args.symbols, args.days)


def _validate_bars(call: _CommandContext) -> DataFrame:
    """Validate bars and quarantine the invalid rows."""
    return prices.validate_bars(call.table("bars"), call.args.output)


def _merge_bars(call: _CommandContext) -> DataFrame:
    """Merge the vendor's rows into the stored bars."""
    prices.store_bars(call.table("bars"), call.args.output)
    return prices.merge_vendor_bars(call.table("vendor_history"), call.args.output)


def _update_features(call: _CommandContext) -> DataFrame:
    """Update the feature store from the stored bars."""
    return feature_store.update_features(call.spark, call.args.output)


def _train(call: _CommandContext) -> DataFrame:
    """Train, evaluate and save the selected model type."""
    args, bars_df = call.args, call.table("bars")
    if args.model in training.RECIPES:
        recipe = training.RECIPES[args.model]
        return training.train_boosted(
            bars_df, args.output, recipe, args.run_time, args.symbols, args.candidate
        )
    if args.candidate:
        raise SystemExit(f"{args.model} is not tuned, so it takes no candidates")
    if args.model in _POOLED_TRAINERS:
        return _POOLED_TRAINERS[args.model](
            filter_by_symbols(bars_df, args.symbols), args.output
        )
    return _PER_SYMBOL_TRAINERS[args.model](bars_df, args.output, args.symbols)


def _walk_forward(call: _CommandContext) -> DataFrame:
    """Train any missing yearly models and score each bar with the model in effect on its date."""
    return validation.walk_forward(
        call.table("bars"), call.args.output, call.args.symbols
    )


def _cross_validate(call: _CommandContext) -> DataFrame:
    """Cross-validate the trading model on purged folds."""
    args = call.args
    return validation.cross_validate_purged(
        call.table("bars"),
        args.output,
        args.symbols,
        folds=args.folds,
        embargo_bars=args.embargo,
    )


def _train_forests(call: _CommandContext) -> DataFrame:
    """Train and save a random forest per symbol."""
    return forests.save_forests(call.table("bars"), call.args.output, call.args.symbols)


def _score_forests(call: _CommandContext) -> DataFrame:
    """Score bars with the saved random forests."""
    args = call.args
    bars_df = filter_by_symbols(call.table("bars"), call.args.symbols)
    scored_df = forests.score_with_forests(
        bars_df, args.model_folder or args.output, args.output
    )
    return SnapshotTable(call.spark, f"{args.output}/forest/scores").replace(scored_df)


def _compute_feature_importance(call: _CommandContext) -> DataFrame:
    """Rank the features of saved models by permutation importance."""
    return importance.report_importance(
        call.table("bars"), call.args.output, call.args.model
    )


def _run_backtest(call: _CommandContext) -> DataFrame:
    """Backtest the bracket and RSI strategies over the full price history."""
    inputs = call.tables("bars", "models")
    rules = call.rules(signals.BUFFERED)
    return backtest.run_backtest(*inputs, call.args.output, rules, call.formulas())


def _create_bracket_orders(call: _CommandContext) -> DataFrame:
    """Score the watchlist symbols and price bracket orders."""
    args = call.args
    inputs = call.tables("watchlist", "bars", "models")
    run_job = trading.run_strict_orders if args.strict else trading.run_buffered_orders
    rules = call.rules(signals.STRICT if args.strict else signals.BUFFERED)
    return run_job(*inputs, args.output, args.run_time, rules, call.formulas())


def _create_rsi_orders(call: _CommandContext) -> DataFrame:
    """Create buy and sell orders from the RSI of the last 30 days of bars."""
    args = call.args
    inputs = call.tables("bars", "positions")
    return trading.run_rsi_orders(*inputs, args.output, args.symbols, args.as_of)


def _forecast(call: _CommandContext) -> DataFrame:
    """Forecast seven-bar returns for the watchlist symbols."""
    inputs = call.tables("watchlist", "bars", "models")
    return trading.forecast_returns(*inputs, call.args.output, call.formulas())


def _evaluate_predictions(call: _CommandContext) -> DataFrame:
    """Evaluate logged predictions against actual outcomes."""
    return reporting.evaluate_predictions(
        *call.tables("prediction_log", "bars"), call.args.output
    )


def _reconcile(call: _CommandContext) -> DataFrame:
    """Reconcile the trade log with the broker's order statuses."""
    return reporting.reconcile_trades(
        *call.tables("trade_log", "broker_orders"), call.args.output
    )


def _build_dashboard(call: _CommandContext) -> DataFrame:
    """Build all trading dashboard tables."""
    reconciled_df = reconcile(*call.tables("trade_log", "broker_orders"))
    return reporting.build_dashboard(
        reconciled_df, call.table("fills"), call.args.output
    )


def _run_daily_cycle(call: _CommandContext) -> DataFrame:
    """Run the full daily pipeline. Rerun with the same run time to resume."""
    args = call.args
    tables = {name: call.table(name) for name in CYCLE_TABLES}
    return run_daily_cycle(
        tables, args.output, args.run_time, rules=call.rules(signals.BUFFERED)
    )


def _run_stream(call: _CommandContext) -> None:
    """Run a streaming job on the Parquet files that arrive in INBOX/<table>."""
    spark, args = call.spark, call.args
    jobs, input_tables, streaming_tables = _STREAMING_JOBS[args.name]
    inputs = [
        (
            read_parquet_stream(spark, f"{args.inbox}/{name}", TABLE_SCHEMAS[name])
            if name in streaming_tables
            else call.table(name)
        )
        for name in input_tables
    ]
    job_kwargs = {"every": args.every}
    if args.name == "late_bars":
        job_kwargs["patience"] = WatermarkPolicy(args.delay_days, args.idle_days)
    elif args.name == "open_orders":
        job_kwargs["idle_days"] = args.idle_days
    queries = [job(*inputs, args.output, **job_kwargs) for job in jobs]
    run_concurrently(spark, *(query.awaitTermination for query in queries))


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLE_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a name of {', '.join(TABLE_SCHEMAS)}"
        )
    return name, path


def _parse_candidate(text: str) -> Candidate:
    max_depth, learning_rate, subsample, colsample, num_trees = text.split(",")
    return Candidate(
        int(max_depth),
        float(learning_rate),
        float(subsample),
        float(colsample),
        int(num_trees),
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    common_opts, time_opts, symbol_opts, order_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common_opts.add_argument(
        "--output", required=True, help="folder that the job writes to"
    )
    common_opts.add_argument("--data", help="folder that holds <table>.parquet")
    common_opts.add_argument(
        "--table",
        type=_parse_named_path,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="read one table from another Parquet path",
    )
    common_opts.add_argument(
        "--stored",
        choices=_STORED_TABLE_READERS,
        action="append",
        default=[],
        help="read one table as earlier jobs left it in the output folder",
    )
    common_opts.add_argument(
        "--retention-hours",
        type=float,
        help="how long a replaced version lasts; default: a week",
    )
    time_opts.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now()
    )
    symbol_opts.add_argument("--symbols", nargs="+", help="default: all")
    order_opts.add_argument("--buy-at", type=float)
    order_opts.add_argument("--short-at", type=float)
    order_opts.add_argument("--quantity", type=int)
    order_opts.add_argument(
        "--entry-mode", choices=(signals.LIMIT_BUFFER, signals.LIMIT_STRICT)
    )

    parser = argparse.ArgumentParser(prog="wickmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[common_opts, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("query", _run_query).add_argument(
        "name", choices=get_all_queries(), metavar="NAME"
    )
    add_command("restore", _restore_files).add_argument("subfolder")
    import_parser = add_command("import", _import_files)
    import_parser.add_argument(
        "kind", choices=[*CSV_SOURCE_SPECS, OPTION_PAGES, FILL_PAGES]
    )
    import_parser.add_argument("--landing", required=True)
    import_parser.add_argument(
        "--day", type=date.fromisoformat, help=f"only this day of {FILL_PAGES}"
    )
    add_command("sync-bars", _sync_bars).add_argument("--landing", required=True)
    tail_parser = add_command("follow-logs", _tail_logs)
    tail_parser.add_argument("--landing", required=True)
    tail_parser.add_argument(
        "--ends-only", action="store_true", help="trust a log's middle blocks"
    )
    add_command("keep-versions", _store_file_versions)
    add_command("expired", _list_expired)
    add_command("archive-options", _archive_options)
    add_command("order-chains", _match_order_chains)
    add_command("export-logs", _export_logs).add_argument("--batch", required=True)
    refresh_parser = add_command("refresh-history", _refresh_history, symbol_opts)
    refresh_parser.add_argument(
        "--days", type=int, default=HISTORY_DAYS, help="the downloads' look-back"
    )
    add_command("validate-bars", _validate_bars)
    add_command("merge-bars", _merge_bars)
    add_command("update-features", _update_features)
    train_parser = add_command("train", _train, time_opts, symbol_opts)
    model_types = [*training.RECIPES, *_PER_SYMBOL_TRAINERS, *_POOLED_TRAINERS]
    train_parser.add_argument("model", choices=model_types)
    train_parser.add_argument(
        "--candidate",
        type=_parse_candidate,
        action="append",
        metavar="DEPTH,RATE,ROWS,COLUMNS,TREES",
        help="settings to try for a per-symbol boosted model",
    )
    add_command("walk-forward", _walk_forward, symbol_opts)
    cv_parser = add_command("cross-validate", _cross_validate, symbol_opts)
    cv_parser.add_argument("--folds", type=int, default=FOLDS)
    cv_parser.add_argument(
        "--embargo", type=int, default=validation.EMBARGO_BARS, metavar="BARS"
    )
    add_command("save-forests", _train_forests, symbol_opts)
    add_command("score-forests", _score_forests, symbol_opts).add_argument(
        "--model-folder"
    )
    add_command("importance", _compute_feature_importance).add_argument(
        "model", choices=importance.MODEL_KINDS
    )
    add_command("backtest", _run_backtest, order_opts)
    orders_parser = add_command("orders", _create_bracket_orders, time_opts, order_opts)
    orders_parser.add_argument(
        "--strict", action="store_true", help="three-bar models, no entry buffer"
    )
    add_command("rsi-orders", _create_rsi_orders, symbol_opts).add_argument(
        "--as-of", type=date.fromisoformat
    )
    add_command("forecast", _forecast)
    add_command("evaluate-predictions", _evaluate_predictions)
    add_command("reconcile", _reconcile)
    add_command("dashboard", _build_dashboard)
    add_command("cycle", _run_daily_cycle, time_opts, order_opts)
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=_STREAMING_JOBS)
    stream_parser.add_argument("--inbox", required=True)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--delay-days",
        type=int,
        default=WatermarkPolicy.delay_days,
        help="for late_bars",
    )
    stream_parser.add_argument(
        "--idle-days", type=int, help="time out silent symbols or open orders"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    if args.retention_hours is not None:
        spark.conf.set(RETENTION_SETTING, str(args.retention_hours))
    result_df = args.run(_CommandContext(spark, args))
    if result_df is not None:
        result_df.show(truncate=40)
