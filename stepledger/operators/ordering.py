"""Skew-resistant top-N, rank and lag within groups, plus sort order for display."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepledger.operators.joins import salt_column

# Sort keys in order of precedence, for per-player results and for leaderboards.
_DEFAULT_SORT_COLUMNS = [
    "player_id",
    "first_season",
    "tournament_year",
    "export_id",
    "section",
    "place",
    "metric",
]
_LEADERBOARD_SORT_COLUMNS = [
    "tournament_year",
    "chart_id",
    "board_date",
    "place",
    "rank",
]


def get_display_order(df: DataFrame) -> list[Column]:
    """Return sort expressions for display: grouping columns, then place, points descending, date or level.

    Use only for display and reports. Operators leave their output unsorted to avoid a shuffle.
    """
    columns = set(df.columns)
    is_leaderboard = columns & {"place", "rank"} and "level" not in columns
    sort_cols = [
        F.col(name)
        for name in (
            _LEADERBOARD_SORT_COLUMNS if is_leaderboard else _DEFAULT_SORT_COLUMNS
        )
        if name in columns
    ]
    if "level" in columns and (rank_cols := columns & {"rank", "list_order"}):
        sort_cols += [F.col("level"), F.col(rank_cols.pop())]
    elif {"max_points", "points"} <= columns:
        sort_cols.append(F.desc("points"))
    return [*sort_cols, *map(F.col, df.columns)]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    *,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a ``rank`` column.

    Because the rank is compared with a constant, Spark applies the limit both before and after the
    shuffle. Each task therefore shuffles only ``limit`` rows, plus ties, even for a skewed group.
    For a limit above 1,000, raise ``spark.sql.optimizer.windowGroupLimitThreshold`` to keep this optimisation.
    """
    rank = F.rank() if keep_ties else F.row_number()
    ranked_df = df.withColumn(
        "rank", rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank") <= limit)


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_bits: int = 10
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a higher integer ``value_col``.

    Avoids sorting a whole group in one task. Rows are counted per value, values are ranked within narrow
    range buckets, and each bucket is offset by the row count of higher buckets. Ties are salted to avoid skew.
    """
    df = df.select("*", salt_column(*df.columns))
    value_counts = (
        df.groupBy(*keys, value_col, "_salt")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", F.shiftright(value_col, bucket_bits))
    )
    group_window = Window.partitionBy(*keys).orderBy(F.desc("_band"))
    bucket_offsets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *keys,
            "_band",
            (F.sum("_rows").over(group_window) - F.col("_rows")).alias("_offset"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(F.desc(value_col))
    higher_count = (
        F.col("_offset")
        + F.sum("_rows").over(bucket_window)
        - F.sum("_rows").over(bucket_window.rangeBetween(0, 0))
    )
    ranks = value_counts.join(bucket_offsets, [*keys, "_band"]).select(
        *keys, value_col, "_salt", (higher_count + 1).alias("rank")
    )
    return df.join(ranks, [*keys, value_col, "_salt"], "left").drop("_salt")


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    bucket_bits: int = 10,
) -> DataFrame:
    """Add the group's next lower ``value_col`` as ``output_col``. Values must be distinct integers.

    Computes ``lag`` in two stages: within each range bucket, then across bucket boundaries.
    """
    bucketed_df = df.withColumn("_band", F.shiftright(value_col, bucket_bits))
    previous_bucket_max = F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_band")
    )
    boundaries = (
        bucketed_df.groupBy(*keys, "_band")
        .agg(F.max(value_col).alias("_last"))
        .select(*keys, "_band", previous_bucket_max.alias("_below"))
    )
    previous_in_bucket = F.lag(value_col).over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return bucketed_df.join(boundaries, [*keys, "_band"]).select(
        *df.columns, F.coalesce(previous_in_bucket, "_below").alias(output_col)
    )
