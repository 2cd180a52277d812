"""Test word tokenization and hashing against a regex-based reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stepledger.llm.batches import slice_by_size
from stepledger.llm.words import TokenizedTexts, hash_sequences
from tests.llm.support import words_of

TEXTS = st.lists(st.none() | st.text("aaaab\x00é \n\x1c\xa0", max_size=60), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]

    assert [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)] + [
        "a" * 100,
        "a" * 101,
    ]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == len(variants)


def test_sequence_hashes_match_only_for_equal_sequences():
    letters = "abbabaabbaababba" * 3
    hashes = TokenizedTexts(pa.array([" ".join(letters)])).hashes()
    starts, ends = np.triu_indices(len(letters) + 1, 1)

    sequence_hashes = hash_sequences(hashes, starts, ends).tolist()

    expected = [letters[start:end] for start, end in zip(starts, ends)]
    assert (
        len(set(sequence_hashes))
        == len(set(expected))
        == len(set(zip(sequence_hashes, expected)))
    )


def test_slices_cover_all_rows_and_split_after_large_row():
    assert slice_by_size(pa.array(["a", None, "b" * 50, "c", "d"]), 10) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert slice_by_size(pa.array([], pa.string()), 10) == []
