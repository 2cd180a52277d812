"""Test substring deduplication against a brute-force comparison of all sliding windows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stepledger.llm import queries
from stepledger.llm.recompression import find_anchors
from stepledger.llm.substring_dedup import remove_repeats
from stepledger.llm.words import TokenizedTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    configured,
    make_corpus,
    random_text,
    collect_records,
    run_sql,
    fragmented_execution,
    words_of,
)
from tests.support import sorted_rows


def expected_deduplicated_words(texts, window):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


def window_anchors(words, width):
    hashes = TokenizedTexts(pa.array([" ".join(words)])).hashes()
    anchors, _, run_lengths = find_anchors(
        hashes, np.arange(max(len(words) - width + 1, 0)), width
    )
    return np.repeat(anchors, run_lengths)


@given(
    st.lists(st.text("aabcdefg", max_size=70), min_size=4, max_size=4),
    st.sampled_from([1, 2, 5, 20, 50]),
)
@settings(deadline=None, max_examples=300)
def test_equal_windows_have_equal_anchors_regardless_of_context(parts, width):
    passage, before, between, after = parts
    letters = before + passage + between + passage + after + passage

    anchor_by_window = {}
    for start, anchor in enumerate(window_anchors(letters, width)):
        assert (
            anchor_by_window.setdefault(letters[start : start + width], anchor)
            == anchor
        )


def test_anchors_are_sparse_and_rarely_collide():
    hashes = TokenizedTexts(pa.array([random_text(1, 50_000, vocabulary=200)])).hashes()
    anchors = find_anchors(hashes, np.arange(len(hashes) - 19), 20)[0]

    assert len(anchors) < len(hashes) / 6
    assert len(set(anchors)) > 0.98 * len(anchors)


@pytest.mark.parametrize("window", [1, 4, 20])
def test_removes_all_but_first_occurrence_of_each_window(spark, window):
    rng = random.Random(window)
    word_pool = random_text(0, 400).split()

    def make_overlapping_text():
        starts = [rng.randrange(350) for _ in range(4)]
        return "\n".join(
            " ".join(word_pool[start : start + rng.randint(window - 1, window + 30)])
            for start in starts
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(make_overlapping_text() for _ in range(25)),
        *(random_text(seed, 600, vocabulary=2) for seed in range(8)),
    ]
    texts += [
        "la " * 19,
        "la " * 20,
        "la " * 70,
        "do re mi " * 30,
        random_text(1, 60_000) + " " + random_text(1, 30),
        *EDGE_CASE_TEXTS,
    ]

    with fragmented_execution(spark):
        result = collect_records(
            remove_repeats(make_corpus(spark, texts).orderBy(F.desc("doc_id")), window),
            "doc_id",
        )

    for text, row, expected_words in zip(
        texts, result, expected_deduplicated_words(texts, window), strict=True
    ):
        words = words_of(text)
        removed_positions = {
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["end"])
        }
        assert (
            words_of(row["text"])
            == expected_words
            == [word for i, word in enumerate(words) if i not in removed_positions]
        )
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert removed_positions or row["text"] == text


def test_preserves_whitespace_around_removed_passage(spark):
    result = remove_repeats(
        make_corpus(spark, ["a b c", " x\n\na  b\tc y\r\nz "]), window=3
    )
    assert sorted_rows(result, "text") == [(" x\n\ny\r\nz ",), ("a b c",)]


def test_handles_duplicate_and_null_ids(spark):
    docs = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b d"),
        (2, "e f g"),
        (3, "f g"),
        (None, "a b h a b"),
        (None, "a b"),
    ]

    result = sorted_rows(
        remove_repeats(make_corpus(spark, docs), window=2), "doc_id", "text"
    )

    assert result == [
        (None, "a b"),
        (None, "a b h "),
        (1, "a b c"),
        (1, "a b c"),
        (2, "d"),
        (2, "e f g"),
        (3, ""),
    ]


def test_both_text_passes_reuse_one_shuffle(spark, folders):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = queries.deduplicated_passages(spark, folders["tiny"])
        result.collect()
    assert re.search(
        r"ReusedExchange \[doc_id#\w+, text#",
        result._jdf.queryExecution().executedPlan().toString(),
    )


def test_query_matches_reference_sql(spark, folders):
    expected = run_sql(folders["small"], queries.DEDUPLICATED_PASSAGES_SQL)
    assert sorted_rows(
        queries.deduplicated_passages(spark, folders["small"])
    ) == sorted_rows(expected)
