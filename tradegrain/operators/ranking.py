"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank: str
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in the column named by `rank`.

    Spark applies a small rank limit both before and after the shuffle, so each task shuffles at most
    `n` rows per group, regardless of group size.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank}").filter(
        f"{rank} <= {n}"
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given sort order."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")
