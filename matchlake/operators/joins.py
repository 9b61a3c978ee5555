"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hint_no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that scales with game count, so no side is broadcast.

    Spark estimates table size from the size on disk, and these repetitive tables compress about
    30x, so millions of player-game rows can look like a small lookup table. A sort-merge join
    spills to disk instead of running out of memory.
    """
    return df.hint("merge")


def join_skewed(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames where the left side may be heavily skewed on the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for the
    join itself and no downstream operator relies on that partitioning. A right side that was just
    aggregated by the key prevents this. Adding a hash of the key to the join forces a dedicated
    shuffle, and also saves the sort from comparing URLs, which share a common prefix.
    """
    key_hash = F.xxhash64(*key)
    left = left.withColumn("key_hash", key_hash)
    right = right.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *key], how).drop("key_hash")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe key equality. Supports inner, left, semi and anti joins."""
    key_aliases = {name: f"other_{name}" for name in key}
    right = right.withColumnsRenamed(key_aliases)
    conditions = [
        left[name].eqNullSafe(right[alias]) for name, alias in key_aliases.items()
    ]
    return left.join(right, conditions, how).drop(*key_aliases.values())
