"""Segment players by average level, average accuracy and number of charts played in a season."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepledger.functions.numbers import mean_ex
from stepledger.operators.catalog import with_chart_attributes
from stepledger.rules import PLAYER_SEASON_KEY
from stepledger.sources.workspace import materialize

_FEATURES = {"level": "avg_level", "accuracy": "avg_ex", "breadth": "ln(charts_played)"}


def cluster_players(
    best_scores: DataFrame, charts: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return a profile per player and season, with a ``segment`` assigned by k-means on standardised features."""
    profiles = materialize(
        with_chart_attributes(best_scores, charts, "level")
        .filter("level IS NOT NULL")
        .groupBy(PLAYER_SEASON_KEY)
        .agg(
            F.count("*").alias("charts_played"),
            F.avg("level").alias("avg_level"),
            mean_ex(F.col("ex")).alias("avg_ex"),
        )
        .sortWithinPartitions(*PLAYER_SEASON_KEY),
        "player-profiles",
    )
    standardised = _standardise_features(profiles)
    if not standardised:
        return profiles.withColumn("segment", F.lit(0))
    assembler = VectorAssembler(inputCols=list(standardised), outputCol="features")
    features_df = assembler.transform(profiles.withColumns(standardised))
    model = KMeans(
        k=n_segments, seed=seed, maxIter=100, tol=0.02, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).select(*profiles.columns, "segment")


def _standardise_features(profiles: DataFrame) -> dict[str, Column]:
    """Return a z-score expression for each feature, omitting uninformative zero-variance features."""
    moments = profiles.selectExpr(
        *[
            f"struct(avg({formula}), stddev_pop({formula})) AS {name}"
            for name, formula in _FEATURES.items()
        ]
    )
    return {
        name: (F.expr(_FEATURES[name]) - mean) / stddev
        for name, (mean, stddev) in moments.first().asDict().items()
        if stddev
    }
