"""Test sampled segmentations against exhaustive path enumeration and with encode/decode round trips."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from stepledger.llm import queries, recipes
from stepledger.llm.piece_sampling import PieceSampler
from stepledger.llm.tables import get_tokenizer_path
from stepledger.llm.words import mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    collect_records,
    fragmented_execution,
    read_stored_records,
)
from tests.support import sorted_rows


@pytest.fixture(scope="module")
def sampler():
    return PieceSampler(get_tokenizer_path(recipes.PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(recipes.PIECE_MODEL)
    )


def enumerate_segmentations(model, text):
    if not text:
        return [()]
    prefixes = [
        ((model[text[:end]],), end)
        for end in range(1, len(text) + 1)
        if model[text[:end]] != model.unk_id()
    ]
    if model[text[0]] == model.unk_id():
        prefixes.append(
            (tuple(model[f"<0x{byte:02X}>"] for byte in text[0].encode()), 1)
        )
    return [
        prefix + suffix
        for prefix, end in prefixes
        for suffix in enumerate_segmentations(model, text[end:])
    ]


@pytest.mark.parametrize("text", ["tested", "an  été", "a\n𓀀in"])
def test_paths_are_sampled_in_proportion_to_weight(sampler, model, text):
    num_samples = 100_000
    vocabulary = sampler.vocabulary

    ids, offsets = vocabulary.sample(
        pa.array([text] * num_samples), mix64(np.arange(num_samples, dtype=np.uint64))
    )

    path_counts = Counter(
        tuple(ids[start:end].tolist()) for start, end in pairwise(offsets)
    )
    weights = {
        path: np.exp(vocabulary.weights[list(path)].sum())
        for path in enumerate_segmentations(model, f" {text}".replace(" ", "▁"))
    }
    assert 1 < len(path_counts) and set(path_counts) <= set(weights)
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(path_counts[path] - expected) <= 5 * expected**0.5 + 2


@given(st.lists(st.text(max_size=30) | st.text(" ▁\nab🎵", max_size=300), max_size=5))
@settings(deadline=None)
def test_arbitrary_text_round_trips(sampler, texts):
    ids, offsets = sampler.vocabulary.sample(
        pa.array(texts, pa.string()), np.arange(len(texts))
    )
    assert sampler.vocabulary.spell(ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]


def test_edge_case_and_long_texts_round_trip(spark, sampler):
    texts = [*EDGE_CASE_TEXTS, "ab" * 300_000, random_text(0, 100_000)]

    encoded_df = sampler.encode(make_corpus(spark, texts)).drop("text")
    result = collect_records(sampler.decode(encoded_df), "doc_id")

    assert [row["text"] for row in result] == texts
    assert [(row["piece_ids"], row["n_pieces"]) for row in result[:2]] == [
        (None, 0),
        ([], 0),
    ]
    assert all(
        len(row["piece_ids"]) == row["n_pieces"] and min(row["piece_ids"]) > 2
        for row in result[2:]
    )


def test_sampling_depends_only_on_key_and_seed(spark, sampler):
    docs_df = make_corpus(
        spark,
        [
            (key, "the same unremarkable sentence " * 9)
            for key in [None, None, 1, 1, *range(2, 12)]
        ],
    )

    sampled = sorted_rows(sampler.encode(docs_df), "doc_id", "piece_ids")
    with fragmented_execution(spark):
        assert (
            sorted_rows(sampler.encode(docs_df.repartition(3)), "doc_id", "piece_ids")
            == sampled
        )
    reseeded = sorted_rows(sampler.encode(docs_df, seed=1), "doc_id", "piece_ids")

    assert sampled[0] == sampled[1] and sampled[2] == sampled[3]
    assert len({tuple(ids) for _, ids in sampled + reseeded}) == 24


def test_special_and_invalid_ids_decode_to_valid_text(spark, sampler, model):
    ids = [
        model.bos_id(),
        model["▁a"],
        None,
        -5,
        99_999,
        model["<0xC3>"],
        model["b"],
        model.eos_id(),
    ]
    assert sorted_rows(
        sampler.decode(spark.createDataFrame([(ids,)], "piece_ids ARRAY<INT>")), "text"
    ) == [("a\ufffdb",)]


def test_sentencepiece_decodes_query_result(spark, folders, model):
    result = collect_records(queries.sampled_pieces(spark, folders["small"]), "doc_id")

    assert all(row["lossless"] for row in result)
    assert [model.decode(row["piece_ids"]) for row in result] == [
        doc["text"] for doc in read_stored_records(folders["small"], "documents")
    ]
