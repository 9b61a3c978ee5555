"""Helpers for scaling the shuffle partition count with input size.

Adaptive query execution coalesces small partitions, but never exceeds the session's configured
count. With that alone, the data each task sorts or aggregates grows with the input until it spills.
"""

import math
from collections.abc import Sequence
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame

from matchlake.sources.files import Location

# These rows are about 30x larger in memory than on disk.
_FILE_BYTES_PER_PARTITION = 4 * 2**20
# Above this partition count, Spark buffers and sorts shuffle output before writing it. To delay
# that, partitions may first grow to _MAX_GROWTH_FACTOR times their target size.
_BYPASS_MERGE_THRESHOLD = 200
_MAX_GROWTH_FACTOR = 4
# Total input size is estimated from a sample of at most this many files.
_MAX_SAMPLED_FILES = 64


def estimate_shuffle_partitions(*dfs: DataFrame) -> int | None:
    """Estimate a partition count from input file sizes, or return None if the default suffices."""
    spark = dfs[0].sparkSession
    files = sorted({file for df in dfs for file in df.inputFiles()})
    if not files:
        return None
    sample = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    total_bytes = len(files) * fmean(
        Location(spark, unquote(file)).size() for file in sample
    )
    baseline = total_bytes / _FILE_BYTES_PER_PARTITION
    required = math.ceil(
        max(min(baseline, _BYPASS_MERGE_THRESHOLD), baseline / _MAX_GROWTH_FACTOR)
    )
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        required
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def by_key(rows: DataFrame, key: Sequence[str], partitions: int | None) -> DataFrame:
    """Repartition by key, letting Spark choose the partition count if none is given."""
    return rows.repartition(partitions, *key) if partitions else rows.repartition(*key)
