"""Tables that are maintained incrementally by upserting new batches.

A merge looks up only the keys in the incoming batch and writes only the rows that change. It
commits atomically, so an interrupted merge is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepledger.operators import exports as flatten
from stepledger.operators import summary
from stepledger.operators.cleaning import SCORE_COLUMNS
from stepledger.operators.ordering import top_n_per_group
from stepledger.rules import EXPORT_ID_COLUMNS, PLAYER_CHART_KEY, PLAYER_SEASON_KEY
from stepledger.sources.store import KeyedTable, LoadId
from stepledger.sources.workspace import materialize


class ExportScores:
    """Attempts from the latest valid export for each player and season.

    Attempts are nested in one row per export. An export with no attempts therefore still has a row,
    which prevents a late-arriving older export from being inserted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, PLAYER_SEASON_KEY)

    def merge(self, exports: DataFrame, seasons: DataFrame) -> None:
        """Upsert parsed exports, ignoring corrupt, stale and duplicate ones."""
        updates = flatten.get_latest_records(
            flatten.extract_nested_scores(exports, seasons)
        )
        if self.table.exists():
            updates = materialize(updates, "arrivals")
            updates = flatten.filter_newer_records(
                updates, self.table.lookup(updates.select(PLAYER_SEASON_KEY))
            )
        self.table.upsert(updates)

    def read(self) -> DataFrame:
        """Return one row per stored attempt."""
        attempts = self.table.read().select(*EXPORT_ID_COLUMNS, F.inline("scores"))
        return attempts.select("export_id", *SCORE_COLUMNS)


class BestScores:
    """Each player's best score per chart, seeded from the site's records and updated from the feed.

    ``outcome`` records the last change to a row: ``kept`` (unchanged since seeding), ``inserted`` or ``updated``.
    """

    _COLUMNS = (*PLAYER_CHART_KEY, "points", "ex", "date_added")

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, PLAYER_CHART_KEY)

    def start_from(self, best_scores: DataFrame) -> None:
        """Seed the table with ``best_scores`` unless it already exists."""
        if not self.table.exists():
            self.table.replace(
                best_scores.select(*self._COLUMNS, F.lit("kept").alias("outcome"))
            )

    def merge(self, scores: DataFrame) -> None:
        """Upsert the best attempt per key, updating an existing row only if the attempt has more points."""
        valid_scores = scores.dropna(subset=["chart_id", "ex", "points"])
        sort_order = [F.desc("points"), F.desc("ex"), F.asc_nulls_last("date_added")]
        candidates = materialize(
            top_n_per_group(valid_scores, PLAYER_CHART_KEY, sort_order, 1).select(
                *self._COLUMNS
            ),
            "candidates",
        )
        existing = self.table.lookup(candidates.select(PLAYER_CHART_KEY)).selectExpr(
            *PLAYER_CHART_KEY, "points AS stored_points", "outcome"
        )
        self.table.upsert(
            candidates.join(existing, PLAYER_CHART_KEY, "left")
            .filter("stored_points IS NULL OR points > stored_points")
            .selectExpr(
                *self._COLUMNS, "IF(outcome IS NULL, 'inserted', 'updated') AS outcome"
            )
        )

    def read(self) -> DataFrame:
        """Return one row per player, season and chart."""
        return self.table.read()


class RunningSummary:
    """Statistics per player and chart, stored as partial aggregates to avoid rescanning historical attempts.

    ``outcome`` records the effect of the latest load on a row: ``inserted``, ``updated`` or ``kept``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, PLAYER_CHART_KEY)

    def merge(self, scores: DataFrame, load_id: LoadId) -> None:
        """Merge a load's attempts into the aggregates, regardless of play date. Idempotent per ``load_id``."""
        if self.table.has(load_id):
            return
        aggregates = summary.compute_partial_aggregates(scores).withColumn(
            "is_new", F.lit(True)
        )
        if self.table.exists():
            incoming = materialize(aggregates, "fresh-tallies")
            existing = self.table.lookup(incoming.select(PLAYER_CHART_KEY)).withColumn(
                "is_new", F.lit(False)
            )
            merge_exprs = [
                merge_func(name).alias(name)
                for name, merge_func in summary.PARTIAL_AGG_MERGE_FUNCS.items()
            ]
            aggregates = (
                incoming.unionByName(existing.drop("load"))
                .groupBy(PLAYER_CHART_KEY)
                .agg(*merge_exprs, F.bool_and("is_new").alias("is_new"))
            )
        self.table.upsert(aggregates.withColumn("load", F.lit(str(load_id))), load_id)

    def read(self) -> DataFrame:
        """Return the summary metrics, one row per player, season and chart."""
        outcome = (
            F.when(F.col("load") != str(self.table.last_load()), "kept")
            .when(F.col("is_new"), "inserted")
            .otherwise("updated")
        )
        metrics = summary.with_means(self.table.read())
        return metrics.select(
            *PLAYER_CHART_KEY, *summary.SUMMARY_METRICS, outcome.alias("outcome")
        )
