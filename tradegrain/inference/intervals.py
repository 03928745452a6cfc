"""95% confidence intervals: Wilson score intervals for rates and bootstrap intervals for volume statistics."""

from itertools import accumulate, count
from math import exp, factorial, isqrt

from pyspark.sql import DataFrame

from tradegrain.errors import ConfigError
from tradegrain.functions.measures import finite_or_null, wilson_interval
from tradegrain.functions.seeded import seeded_hash, uniform
from tradegrain.functions.sql import (
    double,
    named,
    named_struct,
    inline_structs,
    text,
    with_columns,
)
from tradegrain.schemas import SWAP_KEY
from tradegrain.settings import DEFAULT_SEED

NUM_REPLICATES = 800

# Resampling this many hash buckets instead of individual trades adds about 1% error to the interval width.
NUM_BUCKETS = 4096

WILSON_FLAGS = {
    "wilson_clean_rate": "is_clean",
    "wilson_interesting_rate": "is_orderflow_interesting",
    "wilson_dust_rate": "is_dust",
}

# A bucket's resampling weight: the inverse CDF of Poisson(1) evaluated at `chance`.
_POISSON_CDF = accumulate(exp(-1) / factorial(k) for k in range(12))
_POISSON_DRAWS = f"CASE {' '.join(f'WHEN chance < {double(p)} THEN {n}' for n, p in enumerate(_POISSON_CDF))} ELSE 12 END"


def wilson_rates(trades: DataFrame) -> DataFrame:
    """Compute the clean, interesting and dust rates with Wilson intervals. Empty input yields no rows."""
    counts = trades.agg(
        *named(
            n="count(*)",
            **{name: f"count_if({flag})" for name, flag in WILSON_FLAGS.items()},
        )
    )
    rates = counts.filter("n > 0").selectExpr(
        inline_structs(
            named_struct(test_name=text(name), successes=name, n="n")
            for name in WILSON_FLAGS
        )
    )
    ci_low, ci_high = wilson_interval("successes", "n")
    return with_columns(
        rates, estimate="round(successes / n, 6)", ci_low=ci_low, ci_high=ci_high
    )


def noise_share_interval(
    trades: DataFrame, seed: int = DEFAULT_SEED, replicates: int = NUM_REPLICATES
) -> DataFrame:
    """Bootstrap the non-clean share of dollar volume, rounded to six decimal places. Empty input yields no rows."""
    volume = "coalesce(volume_quote_stable, 0D)"
    sums = {"total": volume, "clean": f"IF(is_clean, {volume}, 0D)"}
    interval = _bootstrap(
        trades, sums, "IF(total > 0, 1 - clean / total, 0D)", seed, replicates
    ).filter("n > 0")
    return with_columns(
        interval,
        **{name: f"round({name}, 6)" for name in ("estimate", "ci_low", "ci_high")},
    )


def mean_volume_interval(
    trades: DataFrame, seed: int = DEFAULT_SEED, replicates: int = NUM_REPLICATES
) -> DataFrame:
    """Bootstrap the mean dollar volume of trades with a finite volume, or return zeros if there are none."""
    priced_trades = trades.filter(
        f"{finite_or_null('volume_quote_stable')} IS NOT NULL"
    )
    return _bootstrap(
        priced_trades,
        {"total": "volume_quote_stable"},
        "total / size",
        seed,
        replicates,
    )


def _bootstrap(
    trades: DataFrame, sums: dict[str, str], statistic: str, seed: int, replicates: int
) -> DataFrame:
    """Compute the point estimate and percentile interval of `statistic`, an expression over `sums` and sample `size`.

    Trades are hashed into buckets and aggregated once, then the buckets are resampled with Poisson weights
    (Chamandy et al., "Estimating uncertainty for massive data streams", 2012). Resampling therefore has a
    fixed cost regardless of trade count and does not depend on row order.
    """
    if replicates < 1:
        raise ConfigError(f"the bootstrap needs at least 1 replicate, got {replicates}")
    bucketed = with_columns(
        trades, bucket=f"pmod({seeded_hash(seed, *SWAP_KEY)}, {NUM_BUCKETS})"
    )
    bucket_totals = bucketed.groupBy("bucket").agg(
        *named(
            size="count(*)",
            **{name: f"sum({expression})" for name, expression in sums.items()},
        )
    )
    replicate_totals = (
        _resample_buckets(bucket_totals, seed, replicates)
        .groupBy("replicate")
        .agg(*named(**{name: f"sum(draws * {name})" for name in ("size", *sums)}))
        .filter("size > 0")
    )
    ci_bounds = (
        f"percentile({statistic}, array(0.025, 0.975)) FILTER (WHERE replicate > 0)"
    )
    return replicate_totals.agg(
        *named(
            n="coalesce(max(size) FILTER (WHERE replicate = 0), 0)",
            replicates=str(replicates),
            estimate=f"coalesce(max({statistic}) FILTER (WHERE replicate = 0), 0D)",
            ci_low=f"coalesce(get({ci_bounds}, 0), 0D)",
            ci_high=f"coalesce(get({ci_bounds}, 1), 0D)",
        )
    )


def _resample_buckets(buckets: DataFrame, seed: int, replicates: int) -> DataFrame:
    """Assign each bucket a Poisson weight (`draws`) per `replicate`. Replicate 0 is the original sample.

    Sampling is stratified: each bucket uses its own permutation of equal-probability Poisson strata, so even
    a bucket containing a dominant trade gets weights 0, 1, 2, ... in the correct proportions.
    """
    # A prime number of strata guarantees that any stride visits each stratum once per cycle.
    num_strata = next(
        n for n in count(replicates + 1) if all(n % d for d in range(2, isqrt(n) + 1))
    )
    replicated = with_columns(
        buckets,
        start=f"pmod({seeded_hash(seed, 'bucket', '0')}, {num_strata})",
        stride=f"pmod({seeded_hash(seed, 'bucket', '1')}, {num_strata - 1}) + 1",
        jitter=uniform(seed, "bucket", "2"),
    ).selectExpr("*", f"explode(sequence(0, {replicates})) AS replicate")
    samples = with_columns(
        replicated,
        chance=f"((start + stride * replicate) % {num_strata} + jitter) / {num_strata}",
    )
    return with_columns(samples, draws=f"IF(replicate = 0, 1, {_POISSON_DRAWS})")
