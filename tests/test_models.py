"""Tests that check models against brute-force solutions or by their accuracy on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepledger.models import accounts, forecasts, form, ratings, rivals, segments
from stepledger.models.points_curve import fit_points_curve
from stepledger.models.recommendations import ChartRecommender
from stepledger.operators import salting
from stepledger.plans import backtests
from stepledger.queries import models
from stepledger.queries.inputs import FEED_INPUTS_SQL, CompetitionData
from stepledger.rules import AS_OF_DATE
from stepledger.sources.store import open_table
from tests.support import (
    assert_same_rows,
    iso_timestamp,
    make_attempt,
    make_chart,
    sorted_rows,
    run_sql,
    make_scores_df,
    table,
)


def sql(folder, statement):
    return sorted_rows(run_sql(folder, f"{FEED_INPUTS_SQL} {statement}"))


def ridge_ratings(best_scores):
    """Compute reference player and chart ratings by solving one dense ridge system per season."""
    expected = []
    for season in sorted({row[0] for row in best_scores}):
        scores = [
            (("player", p), ("chart", c), ex)
            for year, p, c, ex in best_scores
            if year == season
        ]
        counts = Counter(entity for score in scores for entity in score[:2])
        entity_index = {entity: n for n, entity in enumerate(sorted(counts))}
        mean = np.mean([ex for _, _, ex in scores])
        normal_matrix = 5 * np.eye(len(entity_index))
        rhs = np.zeros(len(entity_index))
        for player, chart, ex in scores:
            indices = [entity_index[player], entity_index[chart]]
            normal_matrix[np.ix_(indices, indices)] += 1
            rhs[indices] += ex - mean
        effects = np.linalg.solve(normal_matrix, rhs)
        expected += [
            (season, *entity, counts[entity], mean + effects[n])
            for entity, n in entity_index.items()
        ]
    return expected


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_ratings_match_exact_ridge_solution(spark, folders, tables):
    best_scores = sql(
        folders[tables],
        "SELECT tournament_year, player_id, chart_id, ex / 100 FROM best",
    )
    assert_same_rows(
        sorted_rows(models.skill_and_difficulty(spark, folders[tables])),
        ridge_ratings(best_scores),
    )


def test_ratings_converge_in_every_season_or_raise(spark):
    rng = random.Random(1)
    best_scores = [
        (season, player, chart, rng.randint(60, 100))
        for season in ("2023", "2024")
        for player in range(12)
        for chart in rng.sample(range(9), 5)
    ]
    scores = make_scores_df(
        spark,
        [
            make_attempt(p, c, ex=100 * ex, season=season)
            for season, p, c, ex in best_scores
        ],
    )

    assert_same_rows(
        sorted_rows(ratings.fit_skill_and_difficulty(scores)),
        ridge_ratings(best_scores),
    )
    with pytest.raises(RuntimeError, match="not settled"):
        ratings.fit_skill_and_difficulty(scores, max_steps=2)


@pytest.mark.parametrize(
    ("tables", "block_players", "share"),
    [
        ("awkward", 512, 1),
        ("small", 512, 1),
        ("medium", 512, 0.95),
        ("medium", 24, 0.8),
    ],
)
def test_rivals_have_exact_jaccard_similarity_and_are_near_optimal(
    spark, folders, tables, block_players, share
):
    chart_sets = defaultdict(dict)
    statement = "SELECT tournament_year, player_id, list(chart_id) FROM best GROUP BY ALL HAVING count(*) >= 10"
    for season, player, charts in sql(folders[tables], statement):
        chart_sets[season][player] = set(charts)

    best_scores = CompetitionData(spark, folders[tables]).best_scores
    rival_rows = sorted_rows(
        rivals.similar_players(best_scores, block_players=block_players)
    )

    def jaccard(left, right):
        overlap = len(left & right)
        return overlap / (len(left) + len(right) - overlap)

    assert len({row[:3] for row in rival_rows}) == len(rival_rows)
    assert max(Counter(row[:2] for row in rival_rows).values()) <= 5
    for player, season, rival, overlap, similarity in rival_rows:
        player_charts, rival_charts = (
            chart_sets[season][player],
            chart_sets[season][rival],
        )
        assert (
            player != rival
            and 0 < overlap == len(player_charts & rival_charts)
            and similarity == jaccard(player_charts, rival_charts)
        )
    for season, charts_by_player in chart_sets.items():
        optimal_total = sum(
            sum(
                sorted(
                    jaccard(player_charts, rival_charts)
                    for rival_charts in charts_by_player.values()
                    if rival_charts is not player_charts
                )[-5:]
            )
            for player_charts in charts_by_player.values()
        )
        assert (
            sum(row[4] for row in rival_rows if row[1] == season)
            >= share * optimal_total - 1e-9
        )


def test_large_group_of_identical_chart_sets_is_split_into_blocks(spark):
    best_scores = spark.range(6000).selectExpr(
        "id div 10 AS player_id", "'2024' AS tournament_year", "id % 10 AS chart_id"
    )
    assert (
        sorted_rows(rivals.similar_players(best_scores, block_players=50), "similarity")
        == [(1.0,)] * 3000
    )


def test_rival_search_raises_when_not_converged(spark, folders):
    with pytest.raises(RuntimeError, match="still improving"):
        rivals.similar_players(
            CompetitionData(spark, folders["small"]).best_scores,
            block_players=2,
            max_passes=6,
        )


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(salting, "MIN_CROWD_ROWS", 1)
        monkeypatch.setattr(accounts, "MIN_CROWD_ROWS", 1)
        monkeypatch.setattr(salting, "broadcast_if_small", lambda lookup: lookup)


@pytest.mark.usefixtures("either_join")
def test_connected_components_handle_chains_and_hubs_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    ids = random.Random(1).sample(range(-500, 500), 262)
    chain = ids[:200]
    hub = ids[200:260]
    pair = ids[260:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(hub), spoke) for spoke in hub if spoke != max(hub)),
        pair,
    ]
    edges_df = session.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high LONG, low LONG"
    )

    components = sorted_rows(accounts.connected_groups(edges_df))

    assert components == sorted(
        (node, min(component)) for component in (chain, hub, pair) for node in component
    )


@pytest.mark.usefixtures("either_join")
def test_account_linking_ignores_same_player_duplicates_and_undated_or_incomplete_attempts(
    spark,
):
    attempts = [
        make_attempt(1),
        make_attempt(1),
        make_attempt(2, ex=None),
        make_attempt(3, ex=None),
    ]
    attempts += [make_attempt(player, date_added="") for player in (4, 5)]
    attempts += [
        make_attempt(7, chart=2),
        make_attempt(8, chart=2),
        make_attempt(8, season="2023"),
        make_attempt(6, season="2023"),
    ]

    assert sorted_rows(
        accounts.find_linked_accounts(table(spark, "submissions", attempts))
    ) == [(6, 6, 3), (7, 6, 3), (8, 6, 3)]


def test_points_curve_matches_isotonic_max_min_formula(spark):
    rng = random.Random(1)
    plays = [
        (ex, ex // 20 + rng.randint(-300, 700))
        for ex in rng.choices(range(0, 10_001, 400), k=120)
    ]
    invalid_attempts = [
        make_attempt(ex=-1),
        make_attempt(ex=10_001),
        make_attempt(points=None),
        make_attempt(chart=2),
        make_attempt(chart=3),
    ]
    submissions = table(
        spark,
        "submissions",
        [
            *(make_attempt(ex=ex, points=points) for ex, points in plays),
            *invalid_attempts,
        ],
    )
    charts = table(
        spark, "chart_catalog", [make_chart(1), make_chart(1), make_chart(2, points=0)]
    )
    counts = Counter(ex for ex, _ in plays)

    def mean_share(low, high):
        return np.mean([points / 1000 for ex, points in plays if low <= ex <= high])

    def isotonic_fit(ex):
        return max(
            min(mean_share(low, high) for high in counts if high >= ex)
            for low in counts
            if low <= ex
        )

    assert_same_rows(
        sorted_rows(fit_points_curve(submissions, charts)),
        [("2024", ex, counts[ex], isotonic_fit(ex)) for ex in sorted(counts)],
    )


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_ex_predictions_beat_season_mean_baseline(spark, folders, tables):
    holdout_rows = sql(
        folders[tables],
        """SELECT player_id, tournament_year, chart_id, ex / 100,
            avg(ex / 100) FILTER ((player_id + chart_id) % 5 <> 0) OVER (PARTITION BY tournament_year)
        FROM best QUALIFY (player_id + chart_id) % 5 = 0""",
    )

    predictions = sorted_rows(models.ex_prediction(spark, folders[tables]))

    assert [row[:4] for row in predictions] == [row[:4] for row in holdout_rows]
    assert all(0 <= row[4] <= 100 for row in predictions)
    assert sum(abs(row[4] - row[3]) for row in predictions) <= 0.8 * sum(
        abs(row[4] - row[3]) for row in holdout_rows
    )


def test_ex_backtest_has_no_holdout_leakage_and_reports_errors(spark, folders, output):
    data = CompetitionData(spark, folders["awkward"])
    is_holdout = F.expr("chart_id < 20 OR player_id = 1 OR tournament_year = '2022'")
    masked_scores = data.best_scores.withColumn(
        "ex", F.when(is_holdout, 1.0).otherwise(F.col("ex"))
    )

    masked_predictions = backtests.backtest_ex(
        masked_scores, data.charts, is_holdout, output
    ).drop("actual_ex")
    predictions = backtests.backtest_ex(
        data.best_scores, data.charts, is_holdout, output
    )

    assert_same_rows(
        sorted_rows(predictions.drop("actual_ex")), sorted_rows(masked_predictions)
    )
    mae = np.mean(
        [abs(a - p) for a, p in sorted_rows(predictions, "actual_ex", "predicted_ex")]
    )
    report = open_table(spark, f"{output}/errors").read().first()
    assert report.model_error == pytest.approx(mae) and report.baseline_error > 0


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_forecast_beats_no_change_baseline(spark, folders, tables):
    standings = sql(
        folders[tables],
        f"""SELECT player_id, list_sum(max(early, 75)) AS early_sp, list_sum(max(final, 75))
        FROM (
            SELECT player_id, max(points) FILTER (score_date <= '{AS_OF_DATE}') AS early, max(points) AS final
            FROM scores WHERE tournament_year = '2024' AND score_date IS NOT NULL GROUP BY player_id, chart_id
        ) GROUP BY ALL HAVING early_sp IS NOT NULL""",
    )

    forecast = sorted_rows(models.song_points_forecast(spark, folders[tables]))

    assert [row[:3] for row in forecast] == standings
    _, early_sp, final_sp, predicted_sp = np.array(forecast).T
    assert (predicted_sp >= early_sp).all()
    assert abs(predicted_sp - final_sp).mean() <= 0.75 * abs(early_sp - final_sp).mean()


def test_forecast_does_not_leak_future_scores(spark, folders):
    scores = CompetitionData(spark, folders["small"]).scores

    def run_forecast(input_df):
        return sorted_rows(
            forecasts.forecast_song_points(input_df, "2024", AS_OF_DATE).drop(
                "final_sp"
            )
        )

    assert_same_rows(
        run_forecast(scores),
        run_forecast(scores.filter(F.col("score_date") <= AS_OF_DATE)),
    )
    assert all(
        early_sp == predicted_sp
        for _, early_sp, predicted_sp in run_forecast(
            scores.filter("tournament_year = '2024'")
        )
    )


def test_forecast_works_with_single_training_player(spark):
    training_attempts = [
        make_attempt(1, 1, "2023-04-01", season="2023"),
        make_attempt(1, 2, "2023-05-01", 50, season="2023"),
    ]

    forecast = forecasts.forecast_song_points(
        make_scores_df(spark, [*training_attempts, make_attempt(2)]), "2024", AS_OF_DATE
    )

    assert sorted_rows(forecast) == [(2, 100, 100, 150.0)]


def test_return_prediction_meets_auc_threshold(spark, folders):
    outcomes = sql(
        folders["medium"],
        """SELECT player_id, bool_or(tournament_year = '2024') FROM scores WHERE player_id % 5 = 0
        GROUP BY ALL HAVING bool_or(tournament_year = '2023')""",
    )

    predictions = sorted_rows(models.return_prediction(spark, folders["medium"]))

    assert [row[:2] for row in predictions] == outcomes
    _, returned, probability = np.array(predictions).T
    assert ((0 <= probability) & (probability <= 1)).all()
    assert (
        np.sign(probability[returned == 1, None] - probability[returned == 0]).mean()
        + 1
    ) / 2 >= 0.7


def test_return_backtest_has_no_holdout_leakage(spark, folders):
    scores = CompetitionData(spark, folders["small"]).scores
    is_holdout = F.expr("player_id % 5 = 0")

    def predict_probabilities(input_df):
        return sorted_rows(
            backtests.backtest_returns(input_df, "2023", "2024", is_holdout).drop(
                "returned"
            )
        )

    assert_same_rows(
        predict_probabilities(scores),
        predict_probabilities(
            scores.filter(~is_holdout | F.expr("tournament_year < '2024'"))
        ),
    )


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_recommendations_beat_popularity_baseline(spark, folders, tables):
    history, future_plays = defaultdict(set), set()
    statement = """SELECT player_id, chart_id, score_date FROM dated_submissions JOIN charts
        USING (tournament_year, chart_id) WHERE tournament_year = '2024' AND score_date IS NOT NULL"""
    for player, chart, score_date in sql(folders[tables], statement):
        if score_date <= AS_OF_DATE:
            history[player].add(chart)
        else:
            future_plays.add((player, chart))
    player_counts = Counter(chart for charts in history.values() for chart in charts)
    popular_charts = sorted(
        player_counts, key=lambda chart: (-player_counts[chart], chart)
    )
    baseline = {
        (player, c)
        for player, played_charts in history.items()
        for c in [c for c in popular_charts if c not in played_charts][:10]
    }

    recommendations = sorted_rows(models.chart_recommendations(spark, folders[tables]))

    pairs = {(player, chart) for player, _, chart in recommendations}
    assert [row[:2] for row in recommendations] == [
        (player, n) for player in sorted(history) for n in range(1, 11)
    ]
    assert len(pairs) == len(recommendations) and not any(
        chart in history[player] for player, chart in pairs
    )
    assert len(pairs & future_plays) >= 1.3 * len(baseline & future_plays)


def test_recommendations_ignore_future_plays_and_row_order(spark, folders, output):
    data = CompetitionData(spark, folders["small"])
    season_scores = data.scores.filter("tournament_year = '2024'")
    reordered_history = season_scores.filter(
        F.col("score_date") <= AS_OF_DATE
    ).repartition(7)

    def recommend(input_df):
        return sorted_rows(
            backtests.backtest_recommendations(
                input_df, data.charts, AS_OF_DATE, output
            )
        )

    assert recommend(season_scores) == recommend(reordered_history)


def test_small_catalog_recommends_all_unplayed_charts_by_level_distance(spark):
    charts = table(
        spark,
        "chart_catalog",
        [make_chart(1, 7), make_chart(2, 15), make_chart(3, None), make_chart(4, 8)],
    )
    history = make_scores_df(
        spark,
        [
            make_attempt(1, 1),
            make_attempt(2, 99),
            *(make_attempt(3, n) for n in range(1, 5)),
        ],
    )

    recommendations = ChartRecommender(history, charts).recommend()

    assert sorted_rows(recommendations, "player_id", "place", "chart_id") == [
        (1, 1, 4),
        (1, 2, 2),
        (1, 3, 3),
    ]


def test_recommendation_backtest_reports_model_and_baseline_hits(spark, output):
    charts = table(
        spark,
        "chart_catalog",
        [make_chart(n, 15) for n in range(1, 12)]
        + [make_chart(20, 7), make_chart(21, 7)],
    )
    attempts = [
        make_attempt(chart=20),
        make_attempt(chart=21, day="2024-05-01"),
        make_attempt(chart=21, day="2024-05-02"),
    ]

    backtests.backtest_recommendations(
        make_scores_df(spark, attempts), charts, AS_OF_DATE, output
    )

    assert sorted_rows(open_table(spark, f"{output}/hits").read()) == [
        ("most_popular", 10, 0),
        ("recommended", 10, 1),
    ]


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_player_clusters_are_compact_and_converged(spark, folders, tables):
    profiles = sql(
        folders[tables],
        """SELECT player_id, tournament_year, count(*), avg(level), avg(ex) / 100
        FROM best JOIN charts USING (tournament_year, chart_id) WHERE level IS NOT NULL GROUP BY ALL""",
    )

    segment_rows = sorted_rows(models.player_segments(spark, folders[tables]))

    assert_same_rows([row[:5] for row in segment_rows], profiles)
    features = np.array(
        [
            (np.log(chart_count), level, ex)
            for _, _, chart_count, level, ex, _ in segment_rows
        ]
    )
    features = (features - features.mean(0)) / features.std(0)
    labels = np.array([row[5] for row in segment_rows])
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95


def test_identical_players_share_one_segment(spark):
    best_scores = make_scores_df(spark, [make_attempt(player) for player in range(3)])
    segments_df = segments.cluster_players(
        best_scores, table(spark, "chart_catalog", [make_chart(1)])
    )
    assert sorted_rows(segments_df, "segment") == [(0,)] * 3


def test_only_plays_far_above_player_baseline_are_outliers(spark):
    def make_session(player, base_ex):
        return [
            make_attempt(
                player,
                ex=base_ex + 10 * n,
                date_added=iso_timestamp("2024-04-01", f"10:{n:02}:00.000"),
            )
            for n in range(20)
        ]

    # Simulated cheating: near-perfect plays by a weak player, one resubmitted many times, one on a harder level.
    cheated_plays = [make_attempt(1, ex=9990, day="2024-04-02")] * 30 + [
        make_attempt(1, chart=2, ex=9900)
    ]
    normal_plays = [
        make_attempt(1, ex=8500),
        make_attempt(1, ex=1000),
        make_attempt(1, chart=3, ex=9990),
    ]
    normal_plays += [make_attempt(2, ex=9950), make_attempt(3, ex=10_000)]
    scores = make_scores_df(
        spark,
        make_session(1, 8000) + make_session(2, 9700) + cheated_plays + normal_plays,
    )
    charts = table(
        spark, "chart_catalog", [make_chart(1, 10), make_chart(2, 14), make_chart(3, 7)]
    )

    outliers = sorted_rows(
        form.find_outlier_plays(scores, charts),
        "player_id",
        "level",
        "form_level",
        "ex",
        "copies",
    )

    assert outliers == [(1, 10, 10, 99.9, 30), (1, 14, 10, 99.0, 1)]


def test_outlier_detection_scores_every_valid_play_with_sparse_history(spark):
    normal_plays = [
        make_attempt(chart=level, ex=4900 + 40 * n)
        for level in range(7, 16)
        for n in range(6)
    ]
    normal_plays += [
        make_attempt(player, 15, ex=5000 + 100 * player) for player in range(10, 20)
    ]
    # Simulated cheating: perfect plays at the top level, on charts of unknown level, and as an account's first play.
    cheated_plays = [
        make_attempt(1, 15, ex=10_000),
        make_attempt(1, 99, ex=10_000),
        make_attempt(2, 15, ex=10_000),
    ]
    isolated_plays = [make_attempt(3, None, ex=10_000, season="2023")]
    scores = make_scores_df(
        spark,
        normal_plays
        + cheated_plays
        + isolated_plays
        + [make_attempt(ex=None), make_attempt(ex=-1)],
    )
    charts = table(
        spark, "chart_catalog", [make_chart(level, level) for level in range(7, 16)]
    )

    assert form.compute_play_deviations(scores, charts).dropna(
        subset="deviations"
    ).count() == len(normal_plays + cheated_plays + isolated_plays)
    assert sorted_rows(
        form.find_outlier_plays(scores, charts), "player_id", "chart_id"
    ) == [(1, 15), (1, 99), (2, 15)]
    assert sorted_rows(
        form.find_outlier_plays(
            scores.filter("player_id = 1 AND chart_id < 99"), charts
        ),
        "ex",
    ) == [(100,)]


def test_early_progress_counts_every_play_day_in_long_season(spark):
    days = [date(2024, 3, 1) + timedelta(days=n) for n in range(100)]
    scores = make_scores_df(
        spark, [make_attempt(chart=chart, day=day) for day in days for chart in (1, 2)]
    )

    assert sorted_rows(
        forecasts._compute_early_progress(scores, "2024", date(2024, 6, 30), 75),
        "early_days",
    ) == [(100,)]


def test_outlier_rate_is_low_on_normal_plays(spark, folders):
    outlier_count = models.unusual_plays(spark, folders["small"]).count()
    assert (
        0
        < outlier_count
        < 0.002 * CompetitionData(spark, folders["small"]).scores.count()
    )
