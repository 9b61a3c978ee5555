"""Keep one row, or the first few rows, of every key.

All three reduce each input partition before the shuffle, so a key with very many rows sends only a
few of them per task. Only ``smallest_per_key`` can be told to shuffle first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.shuffles import by_key, estimate_shuffle_partitions


def nulls_last(*names: str) -> list[Column]:
    """Ordering terms for ``smallest_per_key`` that rank each column ascending, nulls last."""
    return [term for name in names for term in (F.col(name).isNull(), F.col(name))]


def min_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column] = (),
    head: int = 0,
    together: Sequence[str] = (),
) -> DataFrame:
    """The smallest whole row of each key, by ``order`` and then by the remaining columns.

    Nulls are equal in the key and sort first elsewhere. The outcome does not depend on row order.

    Later columns cannot change which values the earlier ones get. So the first ``head`` remaining
    columns are chosen by an aggregate of their own, and a query that uses only those scans no more.

    Reducing an input partition means sorting all of it, which gains nothing where keys seldom
    repeat. For such rows, ``together`` names a part of the key that only a few rows share. They are
    shuffled by it unsorted and then sorted once, in partitions whose number grows with the input.
    They also stay side by side, and a join on that part can follow.
    """
    others = [name for name in rows.columns if name not in key]
    terms = [term.alias(f"order_{index}") for index, term in enumerate(order)]
    parts = {"whole": others, "head": others[:head]} if head else {"whole": others}
    if together:
        shuffled = by_key(rows, together, estimate_shuffle_partitions(rows))
        # The hash comes first and the start of the key last, so the sort seldom compares URLs.
        groups = shuffled.groupBy(F.xxhash64(*together), *reversed(key))
    else:
        groups = rows.groupBy(*key)
    chosen = groups.agg(
        *(F.min(F.struct(*terms, *names)).alias(part) for part, names in parts.items())
    )
    source = {name: f"{part}.{name}" for part, names in parts.items() for name in names}
    return chosen.select(*(source.get(name, name) for name in rows.columns))


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    sticky: Sequence[str] = (),
) -> DataFrame:
    """The whole row of each key with the greatest version. A null version is the oldest.

    ``sticky`` names flags that are true in the result if they are in any version.
    """
    others = [name for name in rows.columns if name not in (*key, *sticky)]
    latest = F.max_by(F.struct(*others), F.struct(*version)).alias("chosen")
    chosen = rows.groupBy(*key).agg(
        latest, *(F.bool_or(name).alias(name) for name in sticky)
    )
    return chosen.select(
        *(f"chosen.{name}" if name in others else name for name in rows.columns)
    )


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """The first ``count`` rows of each key, numbered from 1 in a new column ``place``."""
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= count)
