"""Test token budgets against hand-computed values and document sampling against a reference implementation."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stepledger.llm import mixing, queries, recipes
from stepledger.llm.mixing import MixLevel, MixRecipe, compute_token_budgets, mix
from stepledger.llm.tables import read_table
from stepledger.operators import salting
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    without_skew_handling,
    collect_records,
    rows_per_task,
    read_stored_records,
    words_of,
)
from tests.support import sorted_rows

SIZED_DOCS_SCHEMA = (
    "doc_id BIGINT, domain STRING, lang STRING, source STRING, size BIGINT"
)
LEVELS = [
    MixLevel("domain", {"web": 3, "books": 1}),
    MixLevel("lang", {"en": 1, "de": 1, "xx": 0}),
    MixLevel("source"),
]
LEAVES = [
    ("web", "en", "a", 1000),
    ("web", "en", "b", 20),
    ("web", "de", "a", 200),
    ("web", "xx", "a", 900),
]
LEAVES += [("books", "en", "c", 700)]


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        # Source b has too few tokens, and its shortfall is reallocated only to its sibling a.
        (400, 1, {"web/en/a": 130, "web/en/b": 20, "web/de/a": 150, "books/en/c": 100}),
        # German also has a shortfall, which is reallocated to English web text; books keep their share.
        (
            1200,
            1,
            {"web/en/a": 680, "web/en/b": 20, "web/de/a": 200, "books/en/c": 300},
        ),
        (
            1200,
            3,
            {"web/en/a": 390, "web/en/b": 60, "web/de/a": 450, "books/en/c": 300},
        ),
        # Books get extra budget only once the web supply is exhausted.
        (
            1800,
            1,
            {"web/en/a": 1000, "web/en/b": 20, "web/de/a": 200, "books/en/c": 580},
        ),
        (
            9999,
            1,
            {"web/en/a": 1000, "web/en/b": 20, "web/de/a": 200, "books/en/c": 700},
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, total, max_epochs, expected
):
    docs_df = spark.createDataFrame(
        [(doc_id, *leaf) for doc_id, leaf in enumerate(LEAVES)], SIZED_DOCS_SCHEMA
    )

    budgets_df = compute_token_budgets(
        docs_df, MixRecipe(LEVELS, total, max_epochs=max_epochs), F.col("size")
    )

    assert {
        "/".join(row["leaf"]): row["budget"] for row in collect_records(budgets_df)
    } == {**expected, "web/xx/a": 0}


@pytest.mark.parametrize("slice_bits", [(1, 3), (8, 16)])
def test_samples_shortest_prefix_of_epochs_that_meets_each_leaf_budget(
    spark, monkeypatch, slice_bits
):
    monkeypatch.setattr(mixing, "_SLICE_BITS", slice_bits)
    rng = random.Random(1)
    level_values = [
        ["web"] * 5 + ["books", None],
        ["en"] * 5 + ["de", "xx", None],
        ["hot"] * 9 + ["a", None],
    ]
    rows = [
        (doc_id, *map(rng.choice, level_values), rng.choice([None, 0, -3, 5, 40, 300]))
        for doc_id in range(900)
    ]
    docs_df = spark.createDataFrame(rows, SIZED_DOCS_SCHEMA)
    recipe = MixRecipe(LEVELS, corpus_share=0.9, max_epochs=3, seed=7)
    epoch_hashes = dict(
        sorted_rows(
            docs_df.select(
                "doc_id",
                F.array(
                    *(
                        F.xxhash64(F.lit(7), F.lit(epoch), "doc_id")
                        for epoch in range(3)
                    )
                ),
            )
        )
    )

    expected = []
    for allocation in collect_records(
        compute_token_budgets(docs_df, recipe, F.col("size"))
    ):
        leaf_rows = [row for row in rows if list(row[1:4]) == allocation["leaf"]]
        remaining_budget = allocation["budget"]
        for epoch in range(3):
            for row in sorted(leaf_rows, key=lambda row: epoch_hashes[row[0]][epoch]):
                if (
                    remaining_budget > 0
                    or (epoch + 1) * allocation["supply"] == allocation["budget"] > 0
                ):
                    expected.append((row[0], epoch))
                    remaining_budget -= max(row[4] or 0, 0)

    assert sorted_rows(
        mix(docs_df.repartition(5), recipe, F.col("size")), "doc_id", "epoch"
    ) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_salts_skewed_leaf_when_leaves_cannot_be_broadcast(spark, monkeypatch):
    docs_df = spark.range(0, 9_000, 1, 2).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, -1, id % 500) AS source"
    )
    recipe = MixRecipe([MixLevel("source", {"-1": 250})], corpus_share=0.9)
    expected = sorted_rows(mix(docs_df, recipe, F.lit(7)))
    monkeypatch.setattr(salting, "MIN_CROWD_ROWS", 50)
    monkeypatch.setattr(salting, "broadcast_if_small", lambda df: df)

    mixed_df = mix(docs_df, recipe, F.lit(7))

    with without_skew_handling(spark):
        assert sorted_rows(mixed_df) == expected
        assert max(rows_per_task(mixed_df)) < len(expected) / 6


def test_rows_with_same_doc_id_are_sampled_together(spark):
    docs_df = make_corpus(
        spark, [(doc_id, "one two") for doc_id in [None, *range(9)] for _ in range(2)]
    )

    doc_id_counts = Counter(
        sorted_rows(
            mix(docs_df, MixRecipe([MixLevel(F.lit("all"))], total_tokens=17)), "doc_id"
        )
    )

    assert list(doc_id_counts.values()) == [2] * 5


def test_token_count_defaults_to_word_count(spark):
    budgets_df = compute_token_budgets(
        make_corpus(spark, EDGE_CASE_TEXTS), MixRecipe([MixLevel("doc_id")])
    )
    assert sorted_rows(budgets_df, "leaf", "supply") == [
        ([str(doc_id)], len(words_of(text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_query_meets_budgets_without_python_udfs_or_shuffling_text(
    spark, folders, capsys
):
    result_df = queries.mixed_documents(spark, folders["medium"])
    budgets = collect_records(
        compute_token_budgets(
            read_table(spark, folders["medium"], "documents"),
            recipes.build_training_recipe(),
        )
    )

    sampled_tokens = Counter()
    max_doc_size = Counter()
    for row in collect_records(result_df):
        leaf = (row["lang"], row["source"])
        size = len(words_of(row["text"]))
        sampled_tokens[leaf], max_doc_size[leaf] = sampled_tokens[leaf] + size, max(
            max_doc_size[leaf], size
        )
    assert all(
        0
        <= sampled_tokens[tuple(row["leaf"][1:])] - row["budget"]
        < max_doc_size[tuple(row["leaf"][1:])]
        for row in budgets
    )
    corpus_words = sum(
        len(words_of(doc["text"]))
        for doc in read_stored_records(folders["medium"], "documents")
    )
    assert sum(row["budget"] for row in budgets) == pytest.approx(
        0.8 * corpus_words, abs=len(budgets)
    )
    result_df.explain()
    assert not re.search(r"Python|Arrow|\bExchange", capsys.readouterr().out)


def test_rejects_invalid_recipes():
    with pytest.raises(ValueError, match="weights"):
        MixLevel("lang", {"en": -1})
    with pytest.raises(ValueError, match="recipe"):
        MixRecipe([MixLevel("lang")], max_epochs=0)
