"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import string
from itertools import combinations

import pytest

from stepledger.llm import jaccard_join, queries
from stepledger.llm.components import smallest_reachable
from stepledger.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from stepledger.operators import salting
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    run_sql,
    fragmented_execution,
    read_stored_records,
    words_of,
)
from tests.support import sorted_rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = words_of((text or "").translate(ASCII_LOWERCASE_MAP))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, percent):
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in enumerate(shingle_sets)
            if shingle_set
        ],
        2,
    )
    return [
        (id_a, id_b, overlap / (len(set_a) + len(set_b) - overlap))
        for (id_a, set_a), (id_b, set_b) in pairs
        if 100 * min(len(set_a), len(set_b)) >= percent * max(len(set_a), len(set_b))
        if 100 * (overlap := len(set_a & set_b))
        >= percent * (len(set_a) + len(set_b) - overlap)
    ]


def expected_components(texts, width, percent):
    shingle_sets = [shingles(text, width) for text in texts]
    labels = list(range(len(texts)))
    for id_a, id_b, _ in brute_force_similar_pairs(shingle_sets, percent):
        low, high = sorted((labels[id_a], labels[id_b]))
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates(seed):
    """Generate clusters of texts by repeated small edits, so that many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id, (length, vocab_size) in enumerate(
        [(12, 4), (30, 5), (60, 999), (70, 999), (150, 999), (400, 30)]
    ):
        variants = [random_text(seed + cluster_id, length, vocab_size).split()]
        for _ in range(40):
            words = list(rng.choice(variants))
            pos = rng.randrange(length)
            words[pos : pos + rng.randint(0, 3)] = rng.choices(
                ["x", "Y", "y", f"n{pos}"], k=rng.randint(0, 3)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\nwords",
        "élan",
        "Élan",
        random_text(7, 30_000),
        random_text(7, 28_000),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 100)])
def test_components_match_brute_force(spark, width, percent):
    texts = generate_near_duplicates(width)
    with fragmented_execution(spark):
        result = sorted_rows(
            similarity_components(
                make_corpus(spark, texts), SimilarityConfig(width, percent / 100)
            )
        )
    assert result == expected_components(texts, width, percent)


def test_components_match_brute_force_with_salted_joins(spark, monkeypatch):
    monkeypatch.setattr(salting, "MIN_CROWD_ROWS", 1)
    monkeypatch.setattr(salting, "broadcast_if_small", lambda df: df)
    texts = generate_near_duplicates(4)

    assert sorted_rows(
        similarity_components(make_corpus(spark, texts), SimilarityConfig(3, 0.85))
    ) == expected_components(texts, 3, 85)


@pytest.mark.parametrize("crowd_rows", [salting.MIN_CROWD_ROWS, 1])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, monkeypatch, crowd_rows
):
    monkeypatch.setattr(salting, "MIN_CROWD_ROWS", crowd_rows)
    texts = generate_near_duplicates(0)
    shingle_sets = [shingles(text, 2) for text in texts]

    pairs_df, membership_df = find_similar_pairs(
        make_corpus(spark, texts), SimilarityConfig(2, 0.75)
    )

    set_ids = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    assert sorted_rows(membership_df, "doc_id", "set_id") == list(enumerate(set_ids))
    assert sorted_rows(pairs_df) == [
        pair
        for pair in brute_force_similar_pairs(shingle_sets, 75)
        if pair[:2] == (set_ids[pair[0]], set_ids[pair[1]])
    ]


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs passed to each ``_verify`` call."""
    counts, original_verify = [], jaccard_join._verify

    def count_and_verify(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    return counts


def make_edited_text(doc_id, positions):
    return " ".join(
        f"e{doc_id}x{i}" if i in positions else word
        for i, word in enumerate(random_text(0, 200).split())
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, verified):
    texts = [make_edited_text(doc_id, [doc_id % 200]) for doc_id in range(1_500)]

    result_df = similarity_components(
        make_corpus(spark, texts), SimilarityConfig(3, 0.9)
    )

    assert set(sorted_rows(result_df, "component_id")) == {(0,)}
    assert sum(verified) < 10 * len(texts)


def test_sketches_prune_most_candidates_below_threshold(spark, verified):
    texts = [
        make_edited_text(doc_id, random.Random(doc_id).sample(range(200), 3))
        for doc_id in range(300)
    ]

    result_df = similarity_components(
        make_corpus(spark, texts), SimilarityConfig(3, 0.9)
    )

    assert sorted_rows(result_df) == expected_components(texts, 3, 90)
    assert sum(verified) < 5 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = random_text(0, 40)
    longer_text = random_text(0, 49)
    docs = [
        (5, text),
        (2, longer_text),
        (2, longer_text),
        (None, text),
        (None, text),
        (7, None),
        (8, None),
        (9, "a"),
        (9, "b c"),
    ]

    deduplicated = sorted_rows(drop_near_duplicates(make_corpus(spark, docs)))

    assert deduplicated == [
        (None, text),
        (None, text),
        (2, longer_text),
        (7, None),
        (8, None),
        (9, "b c"),
    ]


def test_connected_components_converge_on_chain_and_star_graphs(spark):
    node_ids = random.Random(1).sample(range(-500, 500), 130)
    chain, star = node_ids[:80], node_ids[80:]
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), *((max(star), node) for node in star)],
        "a LONG, b LONG",
    )

    with fragmented_execution(spark):
        roots = sorted_rows(smallest_reachable(edges_df))
        with pytest.raises(RuntimeError, match="not settled"):
            smallest_reachable(edges_df, max_rounds=1)

    assert roots == sorted(
        (node, min(group))
        for group in (chain, star)
        for node in group
        if node != min(group)
    )


def test_query_matches_brute_force_and_reference_sql(spark, folders):
    texts = [doc["text"] for doc in read_stored_records(folders["small"], "documents")]
    result_df = queries.near_duplicate_components(spark, folders["small"])
    assert sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == expected_components(texts, 3, 90)
    assert sorted_rows(result_df) == sorted_rows(
        run_sql(folders["small"], queries.NEAR_DUPLICATE_COMPONENTS_SQL)
    )
