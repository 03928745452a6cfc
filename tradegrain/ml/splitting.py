"""Reproducible stratified train/test splitting."""

from random import Random

from pyspark.sql import DataFrame

from tradegrain.errors import ConfigError, InputError
from tradegrain.functions.seeded import seeded_hash
from tradegrain.functions.sql import double, named, with_columns
from tradegrain.operators.ordering import add_row_numbers
from tradegrain.settings import DEFAULT_SEED

TEST_SHARE = 0.25


def stratified_split(
    df: DataFrame, label: str, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `split` column ('train' or 'test') to a DataFrame with a `row_id` and a 0/1 label.

    Each class is ordered by a seeded hash, and test rows are sampled at regular intervals (systematic sampling).
    The test row count for each class therefore differs from its exact share by less than one.
    """
    if not 0 < test_share < 1:
        raise ConfigError(f"the test share must lie between 0 and 1, got {test_share}")
    shuffled = add_row_numbers(
        with_columns(df, _lot=seeded_hash(seed, "row_id")),
        [label, "_lot", "row_id"],
        "_turn",
    )
    require_both_classes(
        label,
        *shuffled.agg(
            *named(rows="count(*)", positives=f"count_if({label} = 1)")
        ).first(),
    )
    fraction = double(test_share)
    offset = double(Random(seed).random())
    is_test = f"floor(_turn * {fraction} + {offset}) > floor((_turn - 1) * {fraction} + {offset})"
    return with_columns(shuffled, split=f"IF({is_test}, 'test', 'train')").drop(
        "_lot", "_turn"
    )


def require_both_classes(label: str, n_rows: int, n_positive: int) -> None:
    if not 0 < n_positive < n_rows:
        raise InputError(
            f"both classes of {label} must occur, but {n_positive} of {n_rows} rows have it"
        )
