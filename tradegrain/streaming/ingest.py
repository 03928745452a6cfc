"""Decode raw logs as they arrive and track ingestion progress per pool."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradegrain.functions.sql import named
from tradegrain.functions.times import utc_date
from tradegrain.functions.words import parse_hex_quantity
from tradegrain.ingest.config import PoolConfig
from tradegrain.ingest.decode import decode_logs
from tradegrain.ingest.triage import malformed_logs, triage_logs
from tradegrain.operators.joins import broadcast_or_materialize
from tradegrain.schemas import RAW_LOGS_SCHEMA, SWAP_FACTS_SCHEMA
from tradegrain.sources.published import PublishedTable
from tradegrain.sources.tables import read_parquet
from tradegrain.streaming.runner import StreamJob


class SwapIngestJob(StreamJob):
    """Write each swap delivery exactly once, partitioned by landing date, and quarantine malformed logs.

    Both tables are Spark file sinks, whose metadata logs hide the files of uncommitted batches.
    """

    def start(self, logs: DataFrame, config: PoolConfig) -> list[StreamingQuery]:
        pools = config.frozen_pools()
        swaps = decode_logs(logs, pools, f"{utc_date('fetched_at')} AS landed_date")
        writers = {
            "swaps": swaps.writeStream.partitionBy("landed_date"),
            "quarantine": malformed_logs(logs, pools).writeStream,
        }
        return [
            self._start(
                writer.format("parquet").option("path", f"{self.folder}/{name}"), name
            )
            for name, writer in writers.items()
        ]

    def read(self) -> DataFrame:
        return read_parquet(
            self.spark,
            f"{self.folder}/swaps",
            f"log_id bigint, {SWAP_FACTS_SCHEMA}, landed_date date",
        )

    def quarantined(self) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.folder}/quarantine", f"{RAW_LOGS_SCHEMA}, reason string"
        )


class IngestProgressJob(StreamJob):
    """Track each pool's running counts of swap and malformed logs, and its lag behind the chain tip."""

    def start(
        self, logs: DataFrame, config: PoolConfig, chain_tips: DataFrame
    ) -> list[StreamingQuery]:
        swap_block_expr = f"CASE WHEN verdict = 'swap' THEN {parse_hex_quantity('block_number_hex')} END"
        swap_events = triage_logs(logs, config.frozen_pools()).filter(
            "verdict NOT IN ('unknown_pool', 'other_event')"
        )
        pool_stats = swap_events.groupBy("chain", "pool_address").agg(
            *named(
                events="count_if(verdict = 'swap')",
                malformed_logs="count_if(verdict <> 'swap')",
                min_block=f"min({swap_block_expr})",
                max_block=f"max({swap_block_expr})",
                last_fetched_at="max(fetched_at)",
            )
        )
        progress = pool_stats.join(
            broadcast_or_materialize(chain_tips), "chain", "left"
        ).selectExpr(
            "chain",
            "pool_address",
            "events",
            "malformed_logs",
            "min_block",
            "max_block",
            "tip_block - max_block AS blocks_behind_tip",
            "last_fetched_at",
        )
        table = self._table()
        table.ensure(progress.schema)
        # The state and the table have only one row per configured pool, so each micro-batch rewrites them in full.
        writer = progress.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _batch_id: table.replace(batch_df)
        )
        return [self._start(writer, "batches")]

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.folder}/pools")
