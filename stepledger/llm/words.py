"""Tokenize a batch of texts into NumPy arrays, and hash words and word sequences.

A word is a maximal run of characters other than the space and U+0009 to U+000D.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers of the SplitMix64 generator: its increment and its two mixing constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of a hash and an integer value."""
    return mix64(
        hashes.view(np.uint64) + values.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given lengths, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans, which must be sorted by start. Adjacent spans are not merged."""
    if not len(starts):
        return starts, ends
    running_max_end = np.maximum.accumulate(ends)
    is_boundary = starts[1:] >= running_max_end[:-1]
    return (
        starts[np.append(True, is_boundary)],
        running_max_end[np.append(is_boundary, True)],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the whitespace bytes that separate words."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's bytes and bounds, inverting ``to_binary_array``. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def wrap_strings(strings: pa.Array, prefix: bytes, suffix: bytes = b"") -> pa.Array:
    """Add ``prefix`` and ``suffix`` to each string. Nulls are treated as empty."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(
        prefix, strings.cast(pa.large_binary()).fill_null(b""), suffix, separator
    )


class TokenizedTexts:
    """A batch of texts split into words, with word indices running across the whole batch.

    ``data`` holds each text's bytes, prefixed with one space, between consecutive ``text_bounds``.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, self.text_bounds = flatten_binary_array(wrap_strings(texts, b" "))
        self.data = np.append(data, np.full(8, 32, np.uint8))
        if lower:
            self.data |= (self.data - np.uint8(65) < 26).view(np.uint8) << 5
        space_mask = is_space(self.data)
        transitions = np.flatnonzero(space_mask[1:] != space_mask[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte chunks."""
        chunk_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        sums = mix64(chunk_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_extra = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_extra)
            offset = 8 * expand_ranges(np.ones_like(n_extra), n_extra)
            chunks = (
                chunk_view[self.starts[word_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
            )
            sums[long_words] += np.add.reduceat(
                combine_hashes(mix64(chunks), offset), lengths_to_bounds(n_extra)[:-1]
            )
        return combine_hashes(sums, lengths)

    def total_per_text(
        self, word_indices: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Sum ``values`` per text, assigning each to the text of the corresponding word in ``word_indices``."""
        return np.bincount(self.text_of[word_indices], values, len(self.counts)).astype(
            np.int64
        )

    def span_lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Group sorted word spans into one list per text, with indices relative to that text's first word."""
        first_word = self.bounds[self.text_of[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - first_word, ends - first_word], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(starts, self.bounds), pa.int32()), spans
        )


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, variant: int = 0
) -> np.ndarray:
    """Return the polynomial hash of each ``hashes[start:end]``. Variants 0 and 1 are independent of each other."""
    base = (GOLDEN_RATIO_64, _MIX_MULTIPLIER_2)[variant]
    powers = np.cumprod(np.full(len(hashes), base))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    inverse_power = np.uint64(pow(int(base), -len(hashes), 2**64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(hashes) - 1 - starts]
        * inverse_power
    )
