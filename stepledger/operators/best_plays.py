"""Each player's best plays in a season, enriched with chart details.

Details are joined from ``charts``. If it is omitted, the input must already contain ``CHART_DETAIL_COLUMNS``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.operators.catalog import with_chart_attributes
from stepledger.operators.ordering import top_n_per_group
from stepledger.rules import (
    PLAYER_CHART_KEY,
    PLAYER_SEASON_KEY,
    TOP_PER_LEVEL,
    TOP_PLAYS,
)

# Maps each output column to its source chart attribute.
CHART_DETAIL_COLUMNS = {
    "level": "level",
    "difficulty": "difficulty",
    "title": "title",
    "max_points": "points",
}


def highest_ex_plays(scores: DataFrame, charts: DataFrame | None = None) -> DataFrame:
    """Return all attempts tied for each player's highest accuracy of the season.

    Each task emits only the attempts tied for its local maximum, so the input is scanned once without a full shuffle.
    """
    top_plays = top_n_per_group(
        scores.filter("ex IS NOT NULL"),
        PLAYER_SEASON_KEY,
        [F.desc("ex")],
        1,
        keep_ties=True,
    )
    return _with_chart_details(top_plays, charts)


def top_ex_per_level(
    best_scores: DataFrame, charts: DataFrame | None = None, limit: int = TOP_PER_LEVEL
) -> DataFrame:
    """Return each player's most accurate best scores per level. Ties share a rank and are all kept."""
    scores_with_level = (
        best_scores
        if charts is None
        else with_chart_attributes(best_scores, charts, "level")
    )
    top_plays = top_n_per_group(
        scores_with_level,
        [*PLAYER_SEASON_KEY, "level"],
        [F.desc("ex")],
        limit,
        keep_ties=True,
    )
    return _with_chart_details(top_plays, charts, "rank")


def top_plays(
    best_scores: DataFrame, charts: DataFrame | None = None, limit: int = TOP_PLAYS
) -> DataFrame:
    """Return each player's top best scores by points, breaking ties by lowest chart id."""
    order_by = [
        F.desc("points"),
        "chart_id",
        F.desc("ex"),
        "date_added",
        *(CHART_DETAIL_COLUMNS if charts is None else ()),
    ]
    return _with_chart_details(
        top_n_per_group(best_scores, PLAYER_SEASON_KEY, order_by, limit), charts
    )


def _with_chart_details(
    plays: DataFrame, charts: DataFrame | None, *extra_columns: str
) -> DataFrame:
    """Add chart details. Called last to keep the wide text columns out of the shuffle."""
    if charts is not None:
        plays = with_chart_attributes(
            plays.drop(*CHART_DETAIL_COLUMNS), charts, **CHART_DETAIL_COLUMNS
        )
    return plays.select(
        *PLAYER_CHART_KEY,
        *CHART_DETAIL_COLUMNS,
        "points",
        "ex",
        "date_added",
        *extra_columns
    )
