"""Tests that salted joins match plain joins and spread hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from stepledger.operators import salting
from stepledger.operators.salting import Crowds, broadcast_or_salted_join
from tests.support import sorted_rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast and AQE disabled, so Spark does not mitigate skew itself."""
    session = spark.newSession()
    for name, value in SHUFFLE_JOIN_CONF.items():
        session.conf.set(name, value)
    return session


def make_skewed_df(spark, n_rows):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, n_rows, 1, 2).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(salting, "MIN_CROWD_ROWS", 4)
    skewed_df = make_skewed_df(spark, 90).selectExpr(
        "IF(id > 70, NULL, key) AS key", "id DIV 4 AS id"
    )
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (0L, 'a'), (0, 'b'), (1, 'c'), (NULL, 'd'), (999, 'e') AS t(key, name)"
    )

    joined_df = Crowds.of(skewed_df, "key").join(skewed_df, lookup_df, "id", how)

    assert joined_df.columns == ["key", "id", "name"]
    assert sorted_rows(joined_df) == sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_hot_key_is_split_across_partitions_without_aqe(shuffling, monkeypatch):
    monkeypatch.setattr(salting, "broadcast_if_small", lambda df: df)
    lookup_df = shuffling.range(0, 300_000, 1, 2).selectExpr(
        "id AS key", "-id AS value"
    )

    joined_df = broadcast_or_salted_join(
        make_skewed_df(shuffling, 300_000), lookup_df, "key", "id"
    )
    partition_sizes = [
        size
        for _, size in sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("value"))
        )
    ]

    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 30_000


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(100, True), (101, False)])
def test_small_table_is_broadcast_only_within_row_limit(
    shuffling, monkeypatch, capsys, n_rows, is_broadcast
):
    monkeypatch.setattr(salting, "BROADCAST_ROWS", 100)

    broadcast_or_salted_join(
        make_skewed_df(shuffling, 30), shuffling.range(n_rows).toDF("key"), "key", "id"
    ).explain()

    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_salted_join_handles_empty_input_and_rejects_full_join(spark):
    empty_df = make_skewed_df(spark, 0)
    hot_keys = Crowds.of(empty_df, "key")

    assert sorted_rows(hot_keys.join(empty_df, empty_df.select("key"), "id")) == []
    with pytest.raises(ValueError, match="inner or left"):
        hot_keys.join(empty_df, empty_df, "id", "full")
