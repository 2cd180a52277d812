"""Salted joins for skewed keys.

Keys are counted first, which benefits from map-side aggregation. The rows of each *hot key* are then distributed
over as many salt buckets as needed, and only hot-key rows are replicated on the other side of the join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.functions.names import temp_column_name
from stepledger.operators.joins import broadcast_if_small

# Keys with at most this many rows are not worth salting.
MIN_CROWD_ROWS = 2_048
# A hot key must also hold more than 1 / MAX_CROWDS of all rows, which bounds the number of hot keys at any scale.
MAX_CROWDS = 2**15
# Row limit for broadcasting. Tables of ids compress so well that file size is a poor estimate of in-memory size.
BROADCAST_ROWS = 1_000_000


class Crowds:
    """Detect hot keys and salt joins on them. ``counts`` has one row per key, with its row count in the last column.

    The counts only affect how rows are partitioned, never the result of a join.
    """

    def __init__(self, counts: DataFrame):
        *self._keys, count_col = counts.columns
        total_rows, max_key_rows = counts.agg(
            F.sum(count_col), F.max(count_col)
        ).first()
        rows_per_salt = max(MIN_CROWD_ROWS, math.ceil((total_rows or 0) / MAX_CROWDS))
        self._found = (max_key_rows or 0) > rows_per_salt
        self._ways = temp_column_name("ways")
        num_salts = F.ceil(F.col(count_col) / rows_per_salt).alias(self._ways)
        self._crowds = F.broadcast(
            counts.filter(F.col(count_col) > rows_per_salt).select(
                *self._keys, num_salts
            )
        )

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "Crowds":
        """Detect hot keys by counting ``df`` by ``keys``. ``df`` should be materialized, since it is scanned again."""
        return cls(df.groupBy(*keys).agg(F.count("*").alias(temp_column_name("rows"))))

    def join(
        self,
        df: DataFrame,
        table: DataFrame,
        salt_by: str,
        how: str = "inner",
        on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Inner or left join ``df`` to ``table``, salting hot keys by a hash of the ``salt_by`` column.

        ``on`` gives the join keys when their names differ from those in the counts. The salt is deterministic,
        so a retried task sends every row to the same partition.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"a salted join is inner or left, not {how!r}")
        join_keys = list(on or self._keys)
        if not self._found:
            return df.join(table, join_keys, how)
        hot_keys = self._crowds.toDF(*join_keys, self._ways)
        salt_col = temp_column_name("salt")
        num_salts = F.coalesce(self._ways, F.lit(1))
        salted_df = df.join(hot_keys, join_keys, "left").withColumn(
            salt_col, F.pmod(F.xxhash64(salt_by), num_salts)
        )
        replicated_df = table.join(hot_keys, join_keys, "left").withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return (
            salted_df.drop(self._ways)
            .join(replicated_df.drop(self._ways), [*join_keys, salt_col], how)
            .drop(salt_col)
        )


def broadcast_or_salted_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join ``df`` to ``table``, broadcasting ``table`` if it is small and salting hot keys otherwise.

    Both byte size and row count are checked, so ``table`` should be materialized to make counting cheap. Pass
    precomputed hot-key ``counts`` to avoid an extra scan of ``df``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hinted_table = broadcast_if_small(table)
    if hinted_table is not table and table.count() <= BROADCAST_ROWS:
        return df.join(hinted_table, join_keys, how)
    return (Crowds.of(df, *join_keys) if counts is None else Crowds(counts)).join(
        df, table, salt_by, how
    )
