"""Quality filters for repetition within a document, measured with a word-level suffix array.

Occurrences of a repeated passage are adjacent in the suffix array: they form an interval in which the longest
common prefix (LCP) is at least the passage's length. The deepest such interval around a suffix gives the
longest repeat starting there, and a repeat is maximal if no earlier one contains it.
Each document is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.llm.batches import add_arrow_columns, encode_utf8
from stepledger.llm.words import TokenizedTexts, combine_hashes, is_space, merge_spans

_IS_SYMBOL_BYTE = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SHORT_REPEAT_LENGTH = 3
_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "longest_repeat BIGINT, n_covered_words BIGINT, repeat_spans ARRAY<STRUCT<start: INT, end: INT>>"
)


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a document must meet to pass the repetition filter. Lengths are in words."""

    min_words: int = 50
    # Maximum percentage of words in trigrams that occur more than once.
    max_repeat_percent: int = 50
    # Minimum length for a maximal repeat to count as a passage; shorter ones are treated as common phrases.
    min_passage: int = 10
    # Maximum fraction of words covered by repeated passages, including their first occurrences.
    max_covered: float = 0.3
    max_longest_repeat: int = 200


def judge_repetition(
    docs: DataFrame, limits: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics for each ``text`` and flag whether it passes the filter.

    Adds ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters in ``#*$%&|<>``);
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line); ``n_repeat_words`` (words in trigrams
    that occur more than once); ``longest_repeat``; ``repeat_spans`` (the union of the repeated passages, as
    word offsets) and ``n_covered_words`` (words in those spans). ``base_failed`` flags texts that are too short
    or have too many repeated words. ``kept`` also requires coverage and the longest repeat to be within limits.

    Every row is returned and evaluated on its full text, regardless of other columns. Null and empty texts have
    zero metrics and are rejected. Occurrences may overlap. Existing columns with an output name are overwritten.
    """
    metrics_df = add_arrow_columns(
        docs,
        _METRICS_SCHEMA,
        partial(_compute_repetition_metrics, limits.min_passage),
        encode_utf8("text"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    coverage_ok = F.col("n_covered_words") <= limits.max_covered * n_words
    longest_repeat_ok = F.col("longest_repeat") <= limits.max_longest_repeat
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & coverage_ok & longest_repeat_ok,
        }
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of ``symbols``. The last symbol must be unique.

    Prefix doubling re-sorts only suffixes that are still tied, so typical prose needs a few shrinking passes.
    """
    suffix_array = np.argsort(symbols)
    tied_idx = np.arange(len(symbols))
    sort_keys = symbols[suffix_array]
    rank = np.empty(len(symbols), np.int32)
    ranks_by_level = []
    while True:
        is_group_start = np.append(True, sort_keys[1:] != sort_keys[:-1])
        rank[suffix_array[tied_idx]] = np.maximum.accumulate(tied_idx * is_group_start)
        tied_idx = tied_idx[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(tied_idx):
            return suffix_array, _compute_lcp(suffix_array, ranks_by_level)
        suffixes = suffix_array[tied_idx]
        sort_keys = (
            rank[suffixes].astype(np.int64) << 32
            | rank[suffixes + 2 ** len(ranks_by_level)]
        )
        ranks_by_level.append(rank.copy())
        sort_order = np.argsort(sort_keys)
        suffix_array[tied_idx], sort_keys = suffixes[sort_order], sort_keys[sort_order]


def _compute_lcp(
    suffix_array: np.ndarray, ranks_by_level: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP array by binary lifting. ``ranks_by_level[k]`` ranks the prefixes of length ``2 ** k``."""
    pairs = np.arange(len(suffix_array) - 1)
    pairs_by_level = []
    for rank in ranks_by_level:
        pairs = pairs[rank[suffix_array[pairs]] == rank[suffix_array[pairs + 1]]]
        pairs_by_level.append(pairs.astype(np.int32))
    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    for level in reversed(range(len(ranks_by_level))):
        rank = ranks_by_level[level]
        pairs = pairs_by_level[level]
        matched_lengths = lcp[pairs]
        lcp[
            pairs[
                rank[suffix_array[pairs] + matched_lengths]
                == rank[suffix_array[pairs + 1] + matched_lengths]
            ]
        ] += (2**level)
    return lcp


def _find_maximal_repeats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeated span that is not contained in a longer one."""
    # Give each text its own alphabet and end sentinel so that one suffix array covers the whole batch.
    text_idx = np.arange(len(words.counts))
    symbols = np.insert(
        combine_hashes(words.hashes(), words.text_of), words.bounds[1:], text_idx
    )
    suffix_array, lcp = build_suffix_array(symbols)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(np.append(0, lcp), np.append(lcp, 0))
    repeat_lengths = np.delete(repeat_lengths, words.bounds[1:] + text_idx)
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def _compute_repetition_metrics(min_passage: int, texts: pa.Array) -> dict:
    words = TokenizedTexts(texts)
    starts, lengths = _find_maximal_repeats(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.text_of[starts], lengths)

    def merge_repeat_spans(min_length: int) -> tuple[np.ndarray, np.ndarray]:
        mask = lengths >= min_length
        return merge_spans(starts[mask], starts[mask] + lengths[mask])

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.text_bounds[:-1], dtype=np.int64)

    (short_starts, short_ends), (passage_starts, passage_ends) = merge_repeat_spans(
        _SHORT_REPEAT_LENGTH
    ), merge_repeat_spans(min_passage)
    return {
        "n_words": words.counts,
        "word_chars": count_bytes((words.data & 0xC0 != 0x80) & ~is_space(words.data)),
        "n_symbols": count_bytes(_IS_SYMBOL_BYTE.take(words.data)),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
        "n_repeat_words": words.total_per_text(short_starts, short_ends - short_starts),
        "longest_repeat": longest_repeat,
        "n_covered_words": words.total_per_text(
            passage_starts, passage_ends - passage_starts
        ),
        "repeat_spans": words.span_lists(passage_starts, passage_ends),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))
