"""Recompression: a locally consistent parse, in which identical passages parse alike at any position.

Each round first replaces every run of one symbol with a new symbol, then does the same for every pair of a
"left" and a "right" symbol (Jez, "Recompression", 2016). A new symbol's ID is a hash of its children, and one
bit of the ID determines its side. All tasks therefore compute the same IDs without a shared dictionary.

Whether a symbol is created depends only on its *context*: its own words and a few on either side. Two identical
windows therefore share all symbols whose context lies within them, and select the same one as their *anchor*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stepledger.llm.words import combine_hashes, hash_sequences

# Sentinel context bound for symbols that depend on words outside the input.
_OUT_OF_BOUNDS = 2**30 - 1


class Symbols(NamedTuple):
    """Symbol IDs (``names``) in text order, each with its context as the word range ``[low, high)``."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(self.names[indices], self.low[indices], self.high[indices])


def levels(hashes: np.ndarray, reach: int) -> Iterator[Symbols]:
    """Yield the word-level symbols, then each step's new symbols whose context spans at most ``reach`` words."""
    positions = np.arange(len(hashes), dtype=np.int32)
    symbols = Symbols(hashes, positions, positions + 1)
    yield symbols
    for step in range(63):
        if not (symbols.high - symbols.low < reach).any():
            return
        symbols, merged_idx = (
            _compress_pairs(symbols, side_bit=step)
            if step % 2
            else _compress_runs(symbols)
        )
        yield symbols.take(
            merged_idx[symbols.high[merged_idx] - symbols.low[merged_idx] <= reach]
        )


def find_anchors(
    hashes: np.ndarray, window_starts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows at ``window_starts`` into ranges of consecutive windows with the same anchor.

    Returns each range's anchor (hashed together with its context), first window and window count. Contexts
    of about half a window rarely match by chance, but are short enough for each to anchor many windows.
    """
    symbols_by_level = list(levels(hashes, reach=window_size // 2 + 1))
    symbols = Symbols(*(np.concatenate(column) for column in zip(*symbols_by_level)))
    level = np.repeat(
        np.arange(len(symbols_by_level), dtype=np.uint64),
        [len(level_symbols.names) for level_symbols in symbols_by_level],
    )
    # Prioritize by level, then symbol ID, then position. The low 32 bits hold the symbol's index.
    priority = (
        level << 58 | symbols.names >> 38 << 32 | np.arange(len(level), dtype=np.uint64)
    )
    anchor_idx = (
        _max_priority_per_window(symbols, priority, len(hashes), window_size)[
            window_starts
        ]
        & 0xFFFFFFFF
    ).astype(np.int64)

    range_starts = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
    anchors = symbols.take(anchor_idx[range_starts])
    anchor_hashes = combine_hashes(
        anchors.names, hash_sequences(hashes, anchors.low, anchors.high)
    )
    return (
        anchor_hashes,
        window_starts[range_starts],
        np.diff(range_starts, append=len(window_starts)),
    )


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Merge runs of identical symbols. A run's context includes both neighbours, which determine its bounds."""
    run_starts = np.flatnonzero(
        np.append(True, symbols.names[1:] != symbols.names[:-1])
    )
    run_lengths = np.diff(run_starts, append=len(symbols.names))
    symbol_ids = symbols.names[run_starts]
    merged_idx = np.flatnonzero(run_lengths > 1)
    symbol_ids[merged_idx] = combine_hashes(
        symbol_ids[merged_idx], run_lengths[merged_idx]
    )
    low, high = _get_context_bounds(symbols)
    return (
        Symbols(symbol_ids, low[run_starts], high[run_starts + run_lengths]),
        merged_idx,
    )


def _compress_pairs(symbols: Symbols, side_bit: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs. An unpaired symbol's context includes the neighbour it could not pair with."""
    is_left = symbols.names & np.uint64(1 << side_bit) == 0
    is_pair_start = is_left & np.append(~is_left[1:], False)
    group_starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    symbol_ids = symbols.names[group_starts]
    merged_idx = np.flatnonzero(is_pair_start[group_starts])
    symbol_ids[merged_idx] = combine_hashes(
        symbol_ids[merged_idx], symbols.names[group_starts[merged_idx] + 1]
    )
    low, high = _get_context_bounds(symbols)
    second_idx = group_starts + is_left[group_starts]
    return Symbols(symbol_ids, low[second_idx], high[second_idx]), merged_idx


def _get_context_bounds(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return, at each index ``i``, the context start of symbol ``i - 1`` and the context end of symbol ``i``."""
    return np.append(np.int32(-_OUT_OF_BOUNDS), symbols.low), np.append(
        symbols.high, np.int32(_OUT_OF_BOUNDS)
    )


def _max_priority_per_window(
    symbols: Symbols, priority: np.ndarray, n_words: int, window_size: int
) -> np.ndarray:
    """Return, for the window starting at each word, the maximum priority of the symbols whose context it contains."""
    context_sizes = symbols.high - symbols.low
    max_context_size = context_sizes.max(initial=0)
    max_by_start = np.zeros(n_words + window_size, np.uint64)
    max_by_window = np.zeros(n_words, np.uint64)
    for size in range(1, window_size + 1):
        if size <= max_context_size:
            matching_idx = np.flatnonzero(context_sizes == size)
            np.maximum.at(
                max_by_start, symbols.low[matching_idx], priority[matching_idx]
            )
        np.maximum(
            max_by_window,
            max_by_start[window_size - size :][:n_words],
            out=max_by_window,
        )
    return max_by_window
