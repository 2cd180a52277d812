"""Test token counts before and after edits against encoding the full text."""

import base64
import random
from pathlib import Path

import pytest
import tiktoken

from stepledger.llm import recipes
from stepledger.llm.tables import read_table, get_tokenizer_path
from stepledger.llm.token_counts import SPLIT_PATTERN, TokenCounter, attach_edits
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    collect_records,
    read_stored_records,
)
from tests.support import sorted_rows

EDITED_DOCS_SCHEMA = "doc_id BIGINT, text STRING, edits ARRAY<STRUCT<start: INT, end: INT, replacement: STRING>>"
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "it",
    "'s",
    "'",
    "ll",
    "12",
    "é",
    "🎵",
    "...",
    "the",
]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(get_tokenizer_path(recipes.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def count():
    lines = Path(get_tokenizer_path(recipes.BYTE_VOCABULARY)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_token_counts_match_tiktoken(spark, folders, counter, count):
    docs_df = (
        read_table(spark, folders["small"], "documents")
        .select("doc_id", "text")
        .union(make_corpus(spark, EDGE_CASE_TEXTS))
    )

    result = sorted_rows(counter.index(docs_df), "text", "n_tokens")

    assert len(result) == len(read_stored_records(folders["small"], "documents")) + len(
        EDGE_CASE_TEXTS
    )
    assert all(n_tokens == count(text) for text, n_tokens in result)


@pytest.mark.parametrize("leaf_segments", [1, 4])
def test_counts_and_tree_sums_stay_exact_after_random_edits(
    spark, count, leaf_segments
):
    counter = TokenCounter(get_tokenizer_path(recipes.BYTE_VOCABULARY), leaf_segments)
    rng = random.Random(leaf_segments)
    docs = []
    expected = []
    for doc_id in range(1_500):
        original = text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 3, 60])))
        edits = []
        for _ in range(rng.randint(0, 8)):
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 1, 2, 9, 999]), len(text))
            edits.append(
                (
                    start,
                    end,
                    "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 40]))),
                )
            )
            text = text[:start] + edits[-1][2] + text[end:]
        docs.append((doc_id, original, edits))
        expected.append(text)

    result = collect_records(
        counter.apply_edits(
            counter.index(spark.createDataFrame(docs, EDITED_DOCS_SCHEMA).coalesce(2))
        ),
        "doc_id",
    )

    assert [(row["text"], row["n_tokens"]) for row in result] == [
        (text, count(text)) for text in expected
    ]
    for row in result:
        assert row["token_tree"]["chars"][1] == len(row["text"])
        for tree in row["token_tree"].values():
            assert all(
                tree[node] == tree[2 * node] + tree[2 * node + 1]
                for node in range(1, len(tree) // 2)
            )


def test_edit_log_updates_stored_index_without_reencoding_full_text(
    spark, tmp_path, counter, count
):
    text = random_text(0, 200_000)
    path = str(tmp_path / "index")
    counter.index(make_corpus(spark, [text, "untouched"])).write.parquet(path)
    edit_log = [
        (0, 2, 0, 3, ""),
        (0, 1, 500_000, 500_010, "new words"),
        (0, 2, 0, 3, ""),
        (9, 1, 0, 0, "nobody's"),
    ]
    edits_df = spark.createDataFrame(
        edit_log, "doc_id BIGINT, sequence INT, start INT, end INT, replacement STRING"
    )

    edited, untouched = collect_records(
        counter.apply_edits(attach_edits(spark.read.parquet(path), edits_df)), "doc_id"
    )

    assert edited["text"] == text[3:500_000] + "new words" + text[500_010:]
    assert edited["n_tokens"] == count(edited["text"]) and edited["n_reencoded"] < 1_000
    assert (untouched["text"], untouched["n_reencoded"]) == ("untouched", 0)


def test_handles_null_and_out_of_range_edits(spark, counter, count):
    cases = [
        (None, None, None),
        (None, [None, (None, 1, "x")], None),
        (None, [(5, 9, "new")], "new"),
        ("a b c", [(-4, 1, None), (99, None, "!")], " b c!"),
        ("a b c", [(2, 0, "x")], "a xb c"),
        ("a b c", [(0, 99, "")], ""),
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)], EDITED_DOCS_SCHEMA
    ).coalesce(1)

    result = collect_records(counter.apply_edits(counter.index(docs_df)), "doc_id")

    assert [(row["text"], row["n_tokens"]) for row in result] == [
        (case[2], count(case[2])) for case in cases
    ]


def test_rebuilds_missing_or_stale_token_tree(spark, counter, count):
    indexed_df = counter.index(
        spark.createDataFrame(
            [(doc_id, "a b", [(0, 0, "x ")]) for doc_id in range(2)], EDITED_DOCS_SCHEMA
        ).coalesce(1)
    )
    stale_df = indexed_df.selectExpr(
        "'one two three' AS text",
        "IF(doc_id = 0, token_tree, NULL) AS token_tree",
        "edits",
    )

    assert (
        sorted_rows(counter.apply_edits(stale_df), "n_tokens")
        == [(count("x one two three"),)] * 2
    )


def test_counts_very_long_whitespace_run(spark, counter):
    assert sorted_rows(
        counter.index(make_corpus(spark, ["a" + " " * 2_000_000 + "b"])), "n_tokens"
    ) == [(2_000_001,)]
