"""Validation of pool and chain configuration to determine which pools to ingest."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradegrain.errors import ConfigError
from tradegrain.functions.sql import named, is_in, with_columns
from tradegrain.operators.joins import broadcast_or_materialize, coalesce_if_small
from tradegrain.schemas import PROTOCOLS
from tradegrain.settings import DEFAULT_CONFIRMATIONS, IngestSettings
from tradegrain.sources.scratch import materialize
from tradegrain.sources.tables import read_table, collect_summary

log = logging.getLogger(__name__)

_REQUIRED_COLUMNS = (
    "pool_name",
    "chain",
    "protocol",
    "address",
    "token0_symbol",
    "token1_symbol",
    "token0_decimals",
    "token1_decimals",
    "token0_address",
    "token1_address",
)

_STATUS = f"""CASE
    WHEN {" OR ".join(f"{column} IS NULL" for column in _REQUIRED_COLUMNS)} THEN 'missing_field'
    WHEN chain_id IS NULL THEN 'unknown_chain'
    WHEN NOT {is_in("protocol", PROTOCOLS)} THEN 'unsupported_protocol'
    WHEN token0_decimals NOT BETWEEN 0 AND 18 OR token1_decimals NOT BETWEEN 0 AND 18 THEN 'bad_decimals'
    WHEN count(*) OVER (PARTITION BY pool_address) > 1 THEN 'duplicate_address'
    WHEN NOT enabled THEN 'disabled'
    ELSE 'active' END"""


def valid_chains(
    chains: DataFrame, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Build a lookup table of chains and their effective confirmations, excluding chains with conflicting rows."""
    attributes = "struct(chain_id, confirmations)"
    bounds = (
        coalesce_if_small(chains)
        .groupBy("chain")
        .agg(*named(lowest=f"min({attributes})", highest=f"max({attributes})"))
    )
    confirmations = f"coalesce(lowest.confirmations, {DEFAULT_CONFIRMATIONS})"
    consistent_chains = bounds.filter("lowest = highest").selectExpr(
        "chain",
        "lowest.chain_id",
        f"coalesce(nullif({confirmations}, 0), {settings.confirmations}) AS confirmations",
    )
    return broadcast_or_materialize(consistent_chains, chains)


@dataclass(frozen=True)
class PoolConfig:
    """Raw pool and chain configuration tables, together with the ingest settings."""

    pools: DataFrame
    chains: DataFrame
    settings: IngestSettings = IngestSettings()

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "PoolConfig":
        return cls(
            read_table(spark, data_dir, "pools"), read_table(spark, data_dir, "chains")
        )

    def statuses(self) -> DataFrame:
        """Join distinct pool rows to their chain and add a `status`: 'active', 'disabled' or the first failed check."""
        pools = with_columns(
            coalesce_if_small(self.pools).distinct(), pool_address="lower(address)"
        )
        return with_columns(
            pools.join(valid_chains(self.chains, self.settings), "chain", "left"),
            status=_STATUS,
        )

    def report(self) -> DataFrame:
        """Return each configured pool with its validation status."""
        return self.statuses().selectExpr(
            "pool_name", "chain", "protocol", "pool_address", "status"
        )

    def active_pools(self) -> DataFrame:
        """Return one row per active pool address, with defaults applied."""
        return (
            self.statuses()
            .filter("status = 'active'")
            .selectExpr(
                "chain",
                "chain_id",
                "confirmations",
                "protocol",
                "pool_address",
                "token0_symbol",
                "token1_symbol",
                "token0_decimals",
                "token1_decimals",
                "coalesce(quote_token, 'token0') AS quote_token",
                "coalesce(quote_is_stable, true) AS quote_is_stable",
                "fee_tier",
            )
        )

    def pool_lookup(self, pool_df: DataFrame | None = None) -> DataFrame:
        """Build a lookup table for joining to logs from the active pools, or `pool_df` (at most one row per pool)."""
        return broadcast_or_materialize(
            self.active_pools() if pool_df is None else pool_df, self.pools
        )

    def frozen_pools(self) -> DataFrame:
        """Return a snapshot of `pool_lookup` so a stream does not revalidate the configuration in every micro-batch."""
        self.validate()
        return broadcast_or_materialize(materialize(self.active_pools()))

    def validate(self, strict: bool = False) -> None:
        """Log excluded pools. Raise `ConfigError` if no pool is active or, in `strict` mode, if any is invalid.

        Negative confirmations always raise: they would move checkpoints past the chain tip and permanently skip blocks.
        """
        if invalid_row := self.chains.filter("confirmations < 0").first():
            raise ConfigError(
                f"confirmations must not be negative, got {invalid_row.confirmations} for {invalid_row.chain}"
            )
        status_counts = (
            self.statuses()
            .groupBy("status")
            .agg(*named(pools="count(*)", example="min(pool_name)"))
        )
        summary_by_status = {
            row["status"]: row for row in collect_summary(status_counts)
        }
        if not summary_by_status:
            raise ConfigError("the pool table is empty")
        if "active" not in summary_by_status and self.chains.isEmpty():
            raise ConfigError("the chain table is empty")
        excluded = {
            status: f"{row['pools']} {status} (such as {row['example']})"
            for status, row in sorted(summary_by_status.items())
            if status != "active"
        }
        description = ", ".join(excluded.values())
        if "active" not in summary_by_status:
            raise ConfigError(f"no pool is active: {description}")
        if strict and excluded.keys() - {"disabled"}:
            raise ConfigError(f"faulty pools: {description}")
        if excluded:
            log.warning("pools left out: %s", description)
