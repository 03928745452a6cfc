"""CLI commands for streaming jobs that update tables as files arrive."""

from argparse import ArgumentParser, Namespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tradegrain.cli import options
from tradegrain.cli.options import (
    OptionAdder,
    add_command,
    dust_limits,
    read_input_table,
    load_pool_config,
)
from tradegrain.schemas import TABLE_SCHEMAS
from tradegrain.streaming.finality import FinalizedBlockFlagsJob
from tradegrain.streaming.headers import SwapHeaderJoinJob
from tradegrain.streaming.ingest import SwapIngestJob, IngestProgressJob
from tradegrain.streaming.runner import await_all, read_parquet_stream
from tradegrain.streaming.volume import HourlyVolumeJob, VolumeMartJob
from tradegrain.streaming.winners import CurrentSwapsJob


def add_commands(subparsers: Any) -> None:
    stream_parser = subparsers.add_parser(
        "stream", help="Keep a table current as Parquet files arrive."
    )
    job_subparsers = stream_parser.add_subparsers(
        title="jobs", metavar="JOB", required=True
    )
    segment_option = options.segment_option
    dust_options = options.dust_options
    add_command(job_subparsers, "decode", _decode, *_log_options())
    add_command(
        job_subparsers, "progress", _track_progress, *_log_options("chain_tips")
    )
    add_command(job_subparsers, "dedup", _dedup, *_log_options(), segment_option)
    add_command(
        job_subparsers,
        "final-flags",
        _publish_final_flags,
        *_log_options(),
        segment_option
    )
    add_command(
        job_subparsers,
        "hourly-volume",
        _update_hourly_volume,
        *_log_options("block_headers"),
        segment_option,
        dust_options
    )
    add_command(
        job_subparsers,
        "volume-mart",
        _update_volume_mart,
        _add_stream_options,
        segment_option,
        dust_options,
    )
    join_parser = add_command(
        job_subparsers, "join-headers", _join_headers, *_log_options(), segment_option
    )
    join_parser.add_argument(
        "--header-inbox",
        metavar="FOLDER",
        required=True,
        help="folder in which headers arrive",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbox",
        metavar="FOLDER",
        required=True,
        help="folder in which the files arrive",
    )
    options.out_option(parser)
    parser.add_argument(
        "--interval",
        help="keep running, a batch every '1 minute' or so; otherwise catch up and end",
    )
    parser.add_argument("--files-per-batch", type=int, help="most files in one batch")


def _log_options(*static_tables: str) -> tuple[OptionAdder, ...]:
    return (
        _add_stream_options,
        options.table_options("pools", "chains", *static_tables),
        options.ingest_options,
    )


def _read_input_stream(
    spark: SparkSession, args: Namespace, table: str = "raw_logs"
) -> DataFrame:
    return read_parquet_stream(
        spark, args.inbox, TABLE_SCHEMAS[table], args.files_per_batch
    )


def _decode(spark: SparkSession, args: Namespace) -> None:
    """Decode incoming logs into swaps, processing each input record exactly once."""
    await_all(
        SwapIngestJob(spark, args.out, args.interval).start(
            _read_input_stream(spark, args), load_pool_config(spark, args)
        )
    )


def _dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate to one current row per swap, handling replayed, late-arriving and re-mined logs."""
    job = CurrentSwapsJob(spark, args.out, args.interval, args.segment_rows)
    await_all(job.start(_read_input_stream(spark, args), load_pool_config(spark, args)))


def _publish_final_flags(spark: SparkSession, args: Namespace) -> None:
    """Publish burst and sandwich flags once blocks are finalized."""
    job = FinalizedBlockFlagsJob(spark, args.out, args.interval, args.segment_rows)
    await_all(job.start(_read_input_stream(spark, args), load_pool_config(spark, args)))


def _track_progress(spark: SparkSession, args: Namespace) -> None:
    """Track ingestion progress and malformed log counts per pool."""
    job = IngestProgressJob(spark, args.out, args.interval)
    chain_tips = read_input_table(spark, args, "chain_tips")
    await_all(
        job.start(
            _read_input_stream(spark, args), load_pool_config(spark, args), chain_tips
        )
    )


def _update_hourly_volume(spark: SparkSession, args: Namespace) -> None:
    """Update hourly trade counts and dollar volume, aggregated by block time."""
    job = HourlyVolumeJob(spark, args.out, args.interval, args.segment_rows)
    headers = read_input_table(spark, args, "block_headers")
    await_all(
        job.start(
            _read_input_stream(spark, args),
            load_pool_config(spark, args),
            headers,
            dust_limits(args),
        )
    )


def _update_volume_mart(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the volume mart from a stream of raw swaps."""
    job = VolumeMartJob(spark, args.out, args.interval, args.segment_rows)
    await_all(
        job.start(_read_input_stream(spark, args, "raw_swaps"), dust_limits(args))
    )


def _join_headers(spark: SparkSession, args: Namespace) -> None:
    """Join swaps to block headers to add fee recipient and block time, regardless of arrival order."""
    job = SwapHeaderJoinJob(spark, args.out, args.interval, args.segment_rows)
    headers = read_parquet_stream(
        spark, args.header_inbox, TABLE_SCHEMAS["block_headers"], args.files_per_batch
    )
    await_all(
        job.start(
            _read_input_stream(spark, args), load_pool_config(spark, args), headers
        )
    )
