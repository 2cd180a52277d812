"""Property-based tests comparing pruned and two-stage operators with plain Python references."""

from collections import defaultdict
from datetime import date

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from stepledger.operators import goals, leaderboards, progression
from stepledger.operators.ordering import with_previous_value, with_rank
from tests.support import make_attempt, make_chart, sorted_rows, make_scores_df, table

# Each example runs a Spark job, so use only a few, each with many players and many ties.
few_examples = settings(
    max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate]
)
limits = st.integers(1, 4)
feeds = st.lists(
    st.tuples(
        st.integers(1, 8),
        st.sampled_from([None, 1, 2, 3, 4, 5, 6]),
        st.dates(date(2024, 4, 1), date(2024, 4, 9)),
        st.sampled_from([None, -20, -1, 0, 1, 2, 3, 3, 5, 8]),
    ),
    min_size=120,
    max_size=200,
)


def feed_to_scores(spark, feed):
    return make_scores_df(spark, [make_attempt(*row) for row in feed])


def best_points_by_chart(feed, player, day):
    points_by_chart = defaultdict(list)
    for player_id, chart_id, date_played, points in feed:
        if player_id == player and date_played <= day and points is not None:
            points_by_chart[chart_id].append(points)
    return {chart_id: max(points) for chart_id, points in points_by_chart.items()}


def sum_top_n(best_points, limit):
    return (
        sum(sorted(best_points.values(), reverse=True)[:limit]) if best_points else None
    )


def play_days(feed):
    return sorted({(player, day) for player, _, day, _ in feed})


@few_examples
@given(feeds, limits)
def test_progression_matches_daily_snapshots(spark, feed, limit):
    expected = [
        (player, day, sum_top_n(best_points_by_chart(feed, player, day), limit))
        for player, day in play_days(feed)
    ]

    progression_df = progression.compute_song_points_progression(
        feed_to_scores(spark, feed), limit
    )

    assert (
        sorted_rows(progression_df, "player_id", "date_played", "running_sp")
        == expected
    )


@few_examples
@given(feeds, limits)
def test_active_intervals_match_daily_top_charts(spark, feed, limit):
    intervals_df = progression.compute_top_chart_intervals(
        feed_to_scores(spark, feed), limit
    )
    intervals = sorted_rows(
        intervals_df, "player_id", "chart_id", "entered_on", "left_on"
    )

    for player, day in play_days(feed):
        best_points = best_points_by_chart([row for row in feed if row[1]], player, day)
        top_charts = sorted(
            best_points, key=lambda chart_id: (-best_points[chart_id], chart_id)
        )[:limit]
        active_charts = [
            c
            for player_id, c, start, end in intervals
            if player_id == player and start <= day < (end or date.max)
        ]
        assert active_charts == sorted(top_charts)
    assert not {interval[:3] for interval in intervals} & {
        (player_id, c, end) for player_id, c, _, end in intervals
    }


@few_examples
@given(feeds, limits, limits)
def test_pruned_leaderboard_history_matches_full_ranking(spark, feed, max_rank, limit):
    expected = []
    for day in sorted({day for _, _, day, points in feed if points is not None}):
        best_by_player = {
            player: best_points_by_chart(feed, player, day) for player in range(1, 9)
        }
        totals = {
            player: sum_top_n(best_points, limit)
            for player, best_points in best_by_player.items()
            if best_points
        }
        for player, points in totals.items():
            rank = 1 + sum(other > points for other in totals.values())
            if rank <= max_rank:
                expected.append((day, player, points, rank))

    history_df = leaderboards.build_leaderboard_history(
        feed_to_scores(spark, feed), max_rank, limit
    )

    assert sorted_rows(history_df.drop("tournament_year")) == expected


@few_examples
@given(feeds, limits, limits)
def test_targets_match_brute_force_search(spark, feed, max_targets, limit):
    catalog = {
        1: (7, 3),
        2: (7, 9),
        3: (8, None),
        4: (9, 4),
        5: (None, 20),
        7: (7, 4),
        8: (8, 9),
        9: (7, -1),
    }
    best_by_player = {
        player: best_points_by_chart(
            [row for row in feed[:40] if row[1]], player, date.max
        )
        for player in range(1, 9)
    }
    expected = []
    for player, best_points in best_by_player.items():
        max_level = max(
            (catalog[c][0] or 0 for c in best_points if c in catalog), default=0
        )
        losses = sorted(
            (
                sum_top_n(best_points, limit)
                - sum_top_n({**best_points, c: points}, limit),
                c,
            )
            for c, (level, points) in catalog.items()
            if level and points and level <= max_level
        )
        expected += [(player, c, -loss) for loss, c in losses[:max_targets] if loss < 0]
    attempts = [
        make_attempt(player, c, points=points)
        for player, best_points in best_by_player.items()
        for c, points in best_points.items()
    ]
    charts_df = table(
        spark,
        "chart_catalog",
        [make_chart(c, *attributes) for c, attributes in catalog.items()],
    )

    targets_df = goals.find_song_points_targets(
        make_scores_df(spark, attempts), charts_df, max_targets, limit
    )

    assert sorted_rows(targets_df, "player_id", "chart_id", "gain") == sorted(expected)


@few_examples
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-40, 40)), min_size=60),
    st.integers(0, 4),
)
def test_bucketed_rank_and_lag_match_reference(spark, pairs, bucket_bits):
    df = spark.createDataFrame(pairs, "team LONG, value LONG")

    ranked_df = with_rank(df, ["team"], "value", bucket_bits)
    lagged_df = with_previous_value(
        df.distinct(), ["team"], "value", "previous", bucket_bits
    )

    assert sorted_rows(ranked_df) == [
        (t, v, 1 + sum(u == t and w > v for u, w in pairs)) for t, v in sorted(pairs)
    ]
    assert sorted_rows(lagged_df) == [
        (t, v, max((w for u, w in pairs if u == t and w < v), default=None))
        for t, v in sorted(set(pairs))
    ]
