"""Chart attribute lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.operators.joins import broadcast_if_small
from stepledger.rules import PLAYER_CHART_KEY


def select_chart_attributes(
    charts: DataFrame, *columns: str, **aliases: str
) -> DataFrame:
    """Select the join key and given attributes, deduplicated. Keywords alias columns as ``new="old"``."""
    aliased_columns = [F.col(source).alias(alias) for alias, source in aliases.items()]
    return charts.select(
        *_get_chart_join_key(charts), *columns, *aliased_columns
    ).distinct()


def with_chart_attributes(
    df: DataFrame, charts: DataFrame, *columns: str, **aliases: str
) -> DataFrame:
    """Left join chart attributes onto ``df``; unmatched charts get nulls.

    Chart ids are reused across seasons, so the join key includes the season, and also the player if
    the charts come from per-player exports. Per-player charts are never broadcast: they grow with the
    player count, and Spark's size estimate ignores that each export explodes into many rows.
    """
    attributes = select_chart_attributes(charts, *columns, **aliases)
    lookup = (
        attributes.hint("merge")
        if "player_id" in charts.columns
        else broadcast_if_small(attributes)
    )
    return df.join(lookup, _get_chart_join_key(charts), "left")


def _get_chart_join_key(charts: DataFrame) -> list[str]:
    return [name for name in PLAYER_CHART_KEY if name in charts.columns]
