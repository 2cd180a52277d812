"""Broadcast and salting helpers for lookup joins and skewed self-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark estimates table size from compressed files, so the in-memory size can be many times larger.
BROADCAST_THRESHOLD_BYTES = 8 * 2**20


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if its estimated size is at most ``max_bytes``.

    Shuffling on season or chart would cause heavy data skew, so these joins must not depend on
    automatic broadcasts being enabled in the session. Larger tables, or those of unknown size,
    fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    estimated_bytes = int(
        str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return F.broadcast(lookup) if estimated_bytes <= max_bytes else lookup


def salt_column(*columns: str, num_buckets: int = 64) -> Column:
    """Return a ``_salt`` column that spreads a skewed key over ``num_buckets`` buckets by hashing ``columns``.

    ``columns`` should vary within the key. Including the salt in the grouping key gives the
    aggregated side of the join exactly the salt values that occur.
    """
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).alias("_salt")
