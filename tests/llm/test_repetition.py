"""Test the repetition metrics against brute-force n-gram counts."""

import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stepledger.llm import queries
from stepledger.llm.repetition import judge_repetition, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    collect_records,
    read_stored_records,
    words_of,
)
from tests.support import sorted_rows


def repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def assert_repetition_metrics(text, row):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    assert row["n_words"] == len(words)
    assert row["word_chars"] == sum(map(len, words))
    assert row["n_symbols"] == sum(character in "#*$%&|<>" for character in text or "")
    assert row["n_dup_lines"] == sum(line in lines[:i] for i, line in enumerate(lines))
    assert row["n_repeat_words"] == len(repeated_ngram_positions(words, 3))
    assert row["n_covered_words"] == len(repeated_ngram_positions(words, 10))
    assert row["base_failed"] == (
        len(words) < 50 or 100 * row["n_repeat_words"] > 50 * len(words)
    )
    assert not repeated_ngram_positions(words, row["longest_repeat"] + 1)
    assert not row["longest_repeat"] or repeated_ngram_positions(
        words, row["longest_repeat"]
    )


@given(st.lists(st.integers(1, 3), max_size=80))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]

    suffix_array, lcp = build_suffix_array(np.array(symbols))

    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_metrics_for_edge_case_and_repetitive_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b " * 400,
        "x\n\n \nx\nx \n \nx\r\n#*$%&|<>!",
        random_text(0, 50_000, 500),
    ]
    texts += [random_text(seed, 40 * seed, vocabulary=seed) for seed in range(1, 9)] * 2

    for text, row in zip(
        texts,
        collect_records(judge_repetition(make_corpus(spark, texts)), "doc_id"),
        strict=True,
    ):
        assert_repetition_metrics(text, row)
        positions = {
            position
            for span in row["repeat_spans"]
            for position in range(span["start"], span["end"])
        }
        assert positions == repeated_ngram_positions(words_of(text), 10)


def test_each_threshold_rejects_just_past_its_boundary(spark):
    def make_text_with_repeat(repeat_length, filler_length):
        return f"{random_text(1, repeat_length)} {random_text(2, filler_length)} {random_text(1, repeat_length)}"

    texts = [
        random_text(0, 50),
        random_text(0, 49),
        make_text_with_repeat(15, 70),
        make_text_with_repeat(15, 69),
    ]
    texts += [
        make_text_with_repeat(200, 2000),
        make_text_with_repeat(201, 2000),
        make_text_with_repeat(25, 50),
        make_text_with_repeat(25, 49),
    ]

    outcomes = [
        (row["base_failed"], row["kept"])
        for row in collect_records(
            judge_repetition(make_corpus(spark, texts)), "doc_id"
        )
    ]

    kept = (False, True)
    rejected = (False, False)
    base_failed = (True, False)
    assert outcomes == [
        kept,
        base_failed,
        kept,
        rejected,
        kept,
        rejected,
        rejected,
        base_failed,
    ]


def test_rows_with_null_or_duplicate_ids_are_evaluated_independently(spark):
    docs_df = make_corpus(
        spark,
        [
            (None, random_text(0, 60)),
            (1, random_text(0, 60)),
            (1, random_text(0, 60)),
            (1, None),
        ],
    )
    assert sorted_rows(judge_repetition(docs_df), "doc_id", "kept") == [
        (None, True),
        (1, False),
        (1, True),
        (1, True),
    ]


def test_query_computes_metrics_for_all_documents_and_keeps_clean_ones(spark, folders):
    result = collect_records(
        queries.repetition_verdicts(spark, folders["small"]), "doc_id"
    )

    for doc, row in zip(
        read_stored_records(folders["small"], "documents"), result, strict=True
    ):
        assert_repetition_metrics(doc["text"], row)
    clean_rows = [
        result[label["doc_id"]]
        for label in read_stored_records(folders["small"], "labels")
        if label["quality"]
    ]
    assert all(row["kept"] or row["n_words"] < 50 for row in clean_rows)
