"""Unit tests for column expressions."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from stepledger.functions.arrays import top_n_elements, remove_one, total
from stepledger.functions.dates import longest_streak, play_date
from stepledger.functions.numbers import to_hundredths, rounded_ratio
from stepledger.functions.text import song_label, summary_id, tech_tags
from tests.awkward_tables import INVALID_TIMESTAMPS


def evaluate(spark, expression, schema, inputs):
    """Apply the expression to the columns in ``schema`` and return one result per input row."""
    df = spark.createDataFrame(
        [row if type(row) is tuple else (row,) for row in inputs], schema
    )
    return [row[0] for row in df.select(expression(*map(F.col, df.columns))).collect()]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_play_date_ignores_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamps = [
        "2023-06-19T23:59:59.999Z",
        "2024-02-29T00:00:00.000Z",
        "2024-03-10T02:30:00.000Z",
    ]

    dates = evaluate(session, play_date, "a STRING", timestamps)

    assert dates == [date(2023, 6, 19), date(2024, 2, 29), date(2024, 3, 10)]


def test_play_date_is_null_for_invalid_timestamps(spark):
    timestamps = [*INVALID_TIMESTAMPS, "0000-01-01T00:00:00.000Z"]
    assert evaluate(spark, play_date, "a STRING", timestamps) == [None] * len(
        timestamps
    )


def test_longest_streak_ignores_order_and_crosses_months(spark):
    offset_lists = [[], [5], [3, 1, 2, 9, 10], [0, 2, 4], [40, 0, 1, 38, 39, 37]]
    date_lists = [
        [date(2024, 2, 27) + timedelta(n) for n in offsets] for offsets in offset_lists
    ]
    assert evaluate(spark, longest_streak, "a ARRAY<DATE>", date_lists) == [
        0,
        1,
        3,
        1,
        4,
    ]


def test_to_hundredths_inverts_percent_scaling(spark):
    df = spark.range(-20_000, 20_000)
    assert df.filter(to_hundredths(F.col("id") / 100) != F.col("id")).isEmpty()


@pytest.mark.parametrize("scale", [1, 100])
def test_rounded_ratio_rounds_half_away_from_zero(spark, scale):
    pairs = [
        (numerator, denominator)
        for numerator in range(-20, 21)
        for denominator in (1, 2, 3, 8, 200)
    ]
    pairs.append((9 * 10**18 + 500, 1000))
    exact_ratios = [
        Decimal(numerator) * scale / denominator for numerator, denominator in pairs
    ]

    actual = evaluate(
        spark,
        lambda a, b: rounded_ratio(a, b, scale),
        "a LONG, b LONG",
        [*pairs, (None, 0)],
    )

    assert actual == [
        *(int(value.quantize(1, ROUND_HALF_UP)) for value in exact_ratios),
        None,
    ]


def test_summary_id_pads_without_truncating(spark):
    charts = [("2024", 7), ("2024", 123), ("2024", 1234), ("2024", None)]
    ids = evaluate(spark, summary_id, "a STRING, b LONG", charts)
    assert ids == ["2024007", "2024123", "20241234", None]


def test_song_label_strips_only_spaces(spark):
    labels = evaluate(spark, song_label, "a STRING", ["  ÉLAN Vital ", "\tOak", None])
    assert labels == ["élan vital", "\toak", ""]


def test_tech_tags_are_distinct_runs_of_ascii_letters(spark):
    tags = evaluate(
        spark, tech_tags, "a STRING", ["Twist+, stall- twist", "a2bé", "+-", None]
    )
    assert tags == [["twist", "stall"], ["a", "b"], [], None]


def test_array_total_handles_nulls_like_sql_sum(spark):
    arrays = [[], [None], [3, None, -1], [None, 9, 1, 5]]
    assert evaluate(spark, total, "a ARRAY<LONG>", arrays) == [None, None, 2, 15]
    assert evaluate(
        spark, lambda a: total(top_n_elements(a, 2)), "a ARRAY<LONG>", arrays
    ) == [None, None, 2, 14]


def test_remove_one_leaves_other_occurrences(spark):
    cases = [([5, 5, 3], 5), ([5, 3], 3), ([5], 4), ([], 1)]
    assert evaluate(spark, remove_one, "a ARRAY<LONG>, b LONG", cases) == [
        [5, 3],
        [5],
        [5],
        [],
    ]
