"""Validated job parameters."""

from dataclasses import asdict, dataclass
from math import isfinite
from typing import Any

from tradegrain.errors import ConfigError

DEFAULT_SEED = 42

# Confirmation depth for chains whose config entry does not specify one.
DEFAULT_CONFIRMATIONS = 12


@dataclass(frozen=True)
class IngestSettings:
    """Settings for planning the block ranges to ingest.

    `lookback` is the number of blocks ingested for a pool without a checkpoint. `confirmations` is the
    finality depth used for chains whose own value is 0. A backfill checkpoints its progress
    after every `window_blocks` blocks.
    """

    chunk_size: int = 10
    lookback: int = 1000
    confirmations: int = DEFAULT_CONFIRMATIONS
    window_blocks: int = 10_000_000

    def __post_init__(self) -> None:
        if not 1 <= self.chunk_size <= 10_000:
            raise ConfigError(f"chunk size must lie in 1..10000, got {self.chunk_size}")
        if self.lookback < 1:
            raise ConfigError(
                f"look-back must be at least 1 block, got {self.lookback}"
            )
        if self.confirmations < 0:
            raise ConfigError(
                f"confirmations must not be negative, got {self.confirmations}"
            )
        if self.window_blocks < 1:
            raise ConfigError(
                f"a window must span at least 1 block, got {self.window_blocks}"
            )


@dataclass(frozen=True)
class DustLimits:
    """Dust thresholds: a trade is dust if it is below `stable` USD or both amounts are below `token` whole tokens."""

    stable: float = 1.0
    token: float = 1e-6

    def __post_init__(self) -> None:
        if not all(
            isfinite(limit) and limit >= 0 for limit in (self.stable, self.token)
        ):
            raise ConfigError(
                f"dust limits must be finite and not negative, got {self}"
            )

    def as_notes(self) -> dict[str, Any]:
        """Return the metadata to publish with a table flagged using these thresholds."""
        return {"dust_limits": asdict(self)}

    def require_same(self, metadata: dict[str, Any]) -> None:
        """Raise `ConfigError` if the table was flagged using different thresholds, to avoid mixing dust rules."""
        if (
            stored_limits := DustLimits(**metadata.get("dust_limits", asdict(self)))
        ) != self:
            raise ConfigError(
                f"the table was built with {stored_limits}, not {self}; keep those limits or build it anew"
            )
