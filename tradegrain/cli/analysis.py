"""CLI commands for trade quality scoring, analysis and model training."""

from argparse import ArgumentParser, Namespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tradegrain.cli import options
from tradegrain.cli.options import add_command, dust_limits, print_dataframe, print_rows
from tradegrain.ml import augment, training
from tradegrain.ml.features import build_export_features
from tradegrain.ml.logistic import LogisticModel
from tradegrain.ml.splitting import TEST_SHARE
from tradegrain.plans.trades import build_flagged_trades
from tradegrain.quality import scorecard
from tradegrain.research.orderflow import report_orderflow
from tradegrain.settings import DEFAULT_SEED
from tradegrain.sources.json_files import read_trade_arrays
from tradegrain.sources.tables import collect_summary
from tradegrain.warehouse.layout import Warehouse, read_trade_table


def add_commands(subparsers: Any) -> None:
    out_option = options.out_option
    dust_options = options.dust_options
    scorecard_parser = add_command(
        subparsers, "scorecard", _write_scorecard, out_option, dust_options
    )
    scorecard_parser.add_argument(
        "source",
        help="the marts or the snapshot of a warehouse, or a Parquet table of trades",
    )
    files_parser = add_command(
        subparsers,
        "scorecard-from-files",
        _write_scorecard_from_files,
        out_option,
        dust_options,
    )
    files_parser.add_argument(
        "files", nargs="+", help="JSON files, each holding one array of trades"
    )

    add_command(
        subparsers,
        "orderflow-report",
        _report_orderflow,
        _add_export_options,
        out_option,
    )
    train_parser = add_command(
        subparsers, "train", _train, _add_export_options, out_option, dust_options
    )
    train_parser.add_argument(
        "--target",
        choices=training.TARGETS,
        default="noise",
        help="label to learn (%(default)s)",
    )
    train_parser.add_argument(
        "--test-share",
        type=float,
        default=TEST_SHARE,
        help="share of rows held out (%(default)s)",
    )
    score_parser = add_command(
        subparsers, "score", _score, options.warehouse_option, out_option, dust_options
    )
    score_parser.add_argument(
        "--model", metavar="FILE", required=True, help="a model that `train` has saved"
    )


def _add_export_options(parser: ArgumentParser) -> None:
    options.table_options("trade_rows")(parser)
    parser.add_argument(
        "--files", nargs="+", help="JSON arrays of trades to read instead of trade_rows"
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="seed of all random choices (%(default)s)",
    )
    parser.add_argument(
        "--augment",
        nargs="?",
        type=int,
        const=augment.DEFAULT_DRAWS,
        default=0,
        metavar="DRAWS",
        help="add seeded examples of five kinds of trade (%(const)s draws)",
    )


def _load_exported_trades(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, str]:
    """Return the trades specified by the CLI options and a description of their source."""
    if args.files:
        trades = read_trade_arrays(spark, *args.files)
        source = ", ".join(args.files)
    else:
        trades = options.read_input_table(spark, args, "trade_rows")
        source = options.input_location(args, "trade_rows")
    if args.augment:
        return (
            augment.build_augmented_export(trades, args.augment, args.seed),
            f"{source} and {args.augment} draws",
        )
    return trades, source


def _write_scorecard(spark: SparkSession, args: Namespace) -> None:
    """Write the quality scorecard for a labelled trade table."""
    metrics = scorecard.score_trades(
        read_trade_table(spark, args.source), args.source, args.out, dust_limits(args)
    )
    print_dataframe(scorecard.headline_scorecard(metrics))


def _write_scorecard_from_files(spark: SparkSession, args: Namespace) -> None:
    """Label trades from JSON files and write their scorecard at five dust thresholds."""
    trades = read_trade_arrays(spark, *args.files)
    metrics = scorecard.score_export(
        trades, ", ".join(args.files), args.out, dust_limits(args)
    )
    print_dataframe(scorecard.threshold_scorecard(metrics))


def _report_orderflow(spark: SparkSession, args: Namespace) -> None:
    """Report how much exported volume shows orderflow patterns and how much is noise."""
    print_dataframe(
        report_orderflow(
            *_load_exported_trades(spark, args), args.out, augmented=bool(args.augment)
        )
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on exported trades to predict a rule-based label, and save it with its holdout report."""
    trades, source = _load_exported_trades(spark, args)
    features = build_export_features(trades, dust_limits(args))
    result = training.train(
        features, args.target, source, args.out, args.seed, args.test_share
    )
    print_rows(
        metrics | {"model_file": result.model_file}
        for metrics in collect_summary(result.holdout)
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score all stored trades with a saved model and flag predictions that differ from the rule-based labels."""
    trades = build_flagged_trades(
        Warehouse(spark, args.warehouse).swaps.read(), dust_limits(args)
    )
    training.score_trades(LogisticModel.load(spark, args.model), trades).write.parquet(
        args.out
    )
