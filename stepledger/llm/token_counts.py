"""Exact byte-level BPE token counts, updated incrementally without re-encoding whole documents.

The pre-tokenizer always splits where whitespace follows non-whitespace, and never looks across that boundary.
A text's token count is therefore the sum over the *segments* between boundaries. ``index`` stores these sums in
one segment tree per document. ``apply_edits`` re-encodes only the leaves an edit affects and updates the sums.
Rows are independent, so neither step shuffles.
"""

import base64
import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.llm.batches import add_arrow_columns
from stepledger.llm.segment_tree import SegmentTree
from stepledger.llm.words import (
    to_binary_array,
    flatten_binary_array,
    is_space,
    expand_ranges,
)
from stepledger.operators.joins import broadcast_if_small

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Non-ASCII characters that the pattern treats as whitespace (Unicode White_Space property).
_UNICODE_SPACES = (
    "\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_WHITESPACE_CHARS = f"\t-\r {_UNICODE_SPACES}"
_SEGMENT_BOUNDARY_PATTERN = re.compile(f"(?<=[^{_WHITESPACE_CHARS}])(?=[\t-\r ])")
# A whitespace run is a single pre-token, excluding its last character if text follows.
_LONG_WHITESPACE_PATTERN = re.compile(
    f"([{_WHITESPACE_CHARS}]{{1000,}}(?![^{_WHITESPACE_CHARS}]))"
)

_TOKEN_TREE_SCHEMA = (
    "token_tree STRUCT<chars: ARRAY<INT>, tokens: ARRAY<INT>>, n_tokens BIGINT"
)
_SLICE_BYTES = 2**22
_MAX_CACHED_SEGMENTS = 400_000


class TokenCounter:
    """Count tokens using a ``.tiktoken`` rank file. Special-token strings are treated as ordinary text.

    Each leaf of a document's tree spans up to ``leaf_segments`` segments. A segment is roughly one word.
    """

    def __init__(self, rank_file: str, leaf_segments: int = 32):
        with open(rank_file, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        self._encoder = _SegmentEncoder(ranks, leaf_segments)

    def index(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens`` and ``token_tree`` for each ``text``. Persist the result to apply edits later.

        Every row is returned. Null and empty texts have zero tokens, and long texts are never truncated.
        Other columns pass through unless they have an output column's name.
        """
        return add_arrow_columns(
            docs,
            _TOKEN_TREE_SCHEMA,
            self._encoder.index,
            F.make_valid_utf8("text"),
            slice_size=_SLICE_BYTES,
        )

    def apply_edits(self, indexed_df: DataFrame) -> DataFrame:
        """Apply each row's ``edits`` and update ``text``, ``token_tree`` and ``n_tokens``.

        An edit replaces the 0-based code point range ``[start, end)`` with its ``replacement``. Edits apply
        in order, each to the result of the previous one. Adds ``n_reencoded``, the number of code points encoded.

        Offsets are clamped to the text, and an ``end`` that is null or before ``start`` means an insertion.
        A null replacement is treated as empty. Null edits and edits with a null start are skipped. A null
        text is treated as empty, and stays null if no edit applies.
        """
        edits = F.transform(
            "edits",
            lambda edit: F.struct(edit["start"], edit["end"], edit["replacement"]),
        )
        typed_edits = edits.cast(
            "array<struct<start: bigint, end: bigint, replacement: string>>"
        )
        input_cols = F.make_valid_utf8("text"), F.col("token_tree"), typed_edits
        return add_arrow_columns(
            indexed_df,
            f"text STRING, {_TOKEN_TREE_SCHEMA}, n_reencoded BIGINT",
            self._encoder.edit,
            *input_cols,
        )


def attach_edits(docs: DataFrame, edit_log_df: DataFrame) -> DataFrame:
    """Add ``edits`` to ``docs`` from a log of ``doc_id``, ``sequence``, ``start``, ``end`` and ``replacement``.

    Edits are sorted by those columns, nulls first. Identical log entries are deduplicated.
    """
    entry = F.struct("sequence", "start", "end", "replacement")
    edits_df = edit_log_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(entry)).alias("edits")
    )
    return docs.drop("edits").join(broadcast_if_small(edits_df), "doc_id", "left")


class _SegmentCountCache(dict):
    """Lazily computed token counts, keyed by segment. Only short segments are cached."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._encode = self._encoder(SPLIT_PATTERN)

    def _encoder(self, pattern: str):
        encoding = tiktoken.Encoding(
            "counts", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    @cached_property
    def _encode_unsplit(self):
        return self._encoder(r"(?s).+")

    def __missing__(self, segment: str) -> int:
        if len(segment) > 64:
            # The split pattern's lookahead overflows on very long whitespace runs, so encode those without it.
            parts = _LONG_WHITESPACE_PATTERN.split(segment)
            return sum(
                map(
                    len,
                    [
                        *map(self._encode, parts[0::2]),
                        *map(self._encode_unsplit, parts[1::2]),
                    ],
                )
            )
        if len(self) >= _MAX_CACHED_SEGMENTS:
            self.clear()
        count = self[segment] = len(self._encode(segment))
        return count


class _SegmentEncoder:
    def __init__(self, ranks: dict[bytes, int], leaf_segments: int):
        self._ranks = ranks
        self._leaf_segments = leaf_segments

    @cached_property
    def _count(self):
        return _SegmentCountCache(self._ranks).__getitem__

    def index(self, texts: pa.Array) -> dict:
        data, text_bounds = flatten_binary_array(texts)
        segment_bounds = _find_segment_bounds(data, text_bounds)
        segments = to_binary_array(data, segment_bounds).dictionary_encode()
        dictionary_idx = segments.indices.to_numpy()
        distinct_segments = segments.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )

        first_segment_idx = np.searchsorted(segment_bounds, text_bounds)
        n_leaves = -(-np.diff(first_segment_idx) // self._leaf_segments)
        leaf_starts = np.repeat(
            first_segment_idx[:-1], n_leaves
        ) + self._leaf_segments * expand_ranges(np.zeros_like(n_leaves), n_leaves)
        chars, tokens = (
            np.add.reduceat(
                np.fromiter(map(count_fn, distinct_segments), np.int64)[dictionary_idx],
                leaf_starts,
            ).tolist()
            for count_fn in (len, self._count)
        )
        leaf_ranges = pairwise([0, *np.cumsum(n_leaves).tolist()])
        return _build_tree_columns(
            [
                SegmentTree.over(chars[start:end], tokens[start:end])
                for start, end in leaf_ranges
            ]
        )

    def edit(
        self, texts: pa.Array, stored_trees: pa.Array, edit_lists: pa.Array
    ) -> dict:
        texts, n_reencoded = texts.to_pylist(), [0] * len(texts)
        tree_columns = (
            column.to_numpy(zero_copy_only=False) for column in stored_trees.flatten()
        )
        trees = []
        for row_idx, (chars, tokens, edits) in enumerate(
            zip(*tree_columns, edit_lists.to_pylist())
        ):
            text = texts[row_idx] or ""
            if chars is None or tokens is None or chars[1] != len(text):
                trees.append(SegmentTree.over(*self._leaves(text, room=0)))
                n_reencoded[row_idx] = len(text)
            else:
                trees.append(SegmentTree(chars.tolist(), tokens.tolist()))
            for edit in edits or ():
                if edit and edit["start"] is not None:
                    texts[row_idx], region_length = self._apply(
                        texts[row_idx] or "", trees[row_idx], **edit
                    )
                    n_reencoded[row_idx] += region_length
        return {"text": texts, "n_reencoded": n_reencoded, **_build_tree_columns(trees)}

    def _apply(
        self,
        text: str,
        tree: SegmentTree,
        start: int,
        end: int | None,
        replacement: str | None,
    ):
        """Apply one edit to the text and its tree.

        The re-encoded region includes an unchanged character on each side so its outer boundaries stay valid.
        """
        start = min(max(start, 0), len(text))
        end = min(max(end or 0, start), len(text))
        first_leaf, region_start = tree.locate(max(start - 1, 0))
        last_leaf, last_leaf_start = tree.locate(max(min(end, len(text) - 1), 0))
        region_end = last_leaf_start + tree.chars[last_leaf]
        region = text[region_start:start] + (replacement or "") + text[end:region_end]
        tree.replace(
            first_leaf,
            last_leaf,
            *self._leaves(region, room=last_leaf - first_leaf + 1),
        )
        return text[:region_start] + region + text[region_end:], len(region)

    def _leaves(self, region: str, room: int) -> tuple[list[int], list[int]]:
        """Split a region into leaves and return their character and token counts.

        Leaves may grow to twice their usual size to fit in ``room`` slots.
        """
        segments = _SEGMENT_BOUNDARY_PATTERN.split(region)
        leaf_size = self._leaf_segments
        if len(segments) <= 2 * leaf_size * room:
            leaf_size = -(-len(segments) // room)
        leaves = [
            segments[start : start + leaf_size]
            for start in range(0, len(segments), leaf_size)
        ]
        return [sum(map(len, leaf)) for leaf in leaves], [
            sum(map(self._count, leaf)) for leaf in leaves
        ]


def _build_tree_columns(trees: list[SegmentTree]) -> dict:
    return {
        "token_tree": [vars(tree) for tree in trees],
        "n_tokens": [tree.tokens[1] for tree in trees],
    }


def _find_segment_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the text bounds and every byte offset where ASCII whitespace follows a non-whitespace character."""
    space_mask = is_space(data)
    candidates = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = True
    after_multibyte = candidates[data[candidates - 1] >= 0x80]
    preceding_bytes = sum(
        data.take(after_multibyte - offset, mode="clip").astype(np.int64)
        << 8 * (offset - 1)
        for offset in (1, 2, 3)
    )
    space_codes = [
        int.from_bytes(character.encode(), "big") for character in _UNICODE_SPACES
    ]
    is_boundary[
        after_multibyte[
            np.isin(preceding_bytes, space_codes)
            | np.isin(preceding_bytes & 0xFFFF, space_codes)
        ]
    ] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
