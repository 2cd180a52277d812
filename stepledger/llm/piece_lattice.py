"""Exact sampling from the lattice of all SentencePiece segmentations of a text.

Forward filtering sums the weights of all paths into each node. Backward sampling then draws the last piece
in proportion to the weight of the paths that end with it, and repeats back to the start (Kudo, 2018).

No piece crosses the boundary before a word, so the lattice decomposes into one small lattice per word. These are
built once per distinct word in a slice, and all occurrences are sampled together with independent draws.
"""

import numpy as np
import pyarrow as pa

from stepledger.llm.words import (
    lengths_to_bounds,
    to_binary_array,
    combine_hashes,
    flatten_binary_array,
    expand_ranges,
    wrap_strings,
)

# Longer runs without a space get a forced piece boundary at roughly this interval.
MAX_UNIT_BYTES = 256

_SPACE_MARK = "▁"
_NONE = -1


class PieceVocabulary:
    """A model's vocabulary stored as arrays, so tasks do not need the ``sentencepiece`` package.

    A path's weight is the product of its piece probabilities raised to the power ``alpha``. Unigram models store
    these probabilities. BPE models store only merge ranks, so probabilities are approximated with Zipf's law.
    """

    def __init__(self, model_file: str, alpha: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = list(range(model.get_piece_size()))
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_masks = [
            predicate(ids)
            for predicate in (
                model.is_byte,
                model.is_control,
                model.is_unknown,
                model.is_unused,
            )
        ]
        normal_ids = np.flatnonzero(~np.any(special_masks, axis=0)).tolist()
        piece_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }

        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        self._trie = _SuffixTrie(id_to_bytes)
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )
        self.lengths = np.diff(flatten_binary_array(self.spellings)[1])
        self.weights = np.zeros(len(ids))
        self.weights[normal_ids] = alpha * _compute_log_probabilities(
            np.array(model.get_score(normal_ids))
        )
        self.weights[self.byte_ids] = self.weights.min()
        # The pieces ending at a node are the longest match and its suffixes, so suffix links enumerate them all.
        self.shorter = np.full(len(ids), _NONE)
        self.shorter[normal_ids] = [
            self._next_shorter(piece, piece_to_id) for piece in piece_to_id
        ]

    def _next_shorter(self, piece: str, piece_to_id: dict[str, int]) -> int:
        suffix_ids = (
            piece_to_id[piece[start:]]
            for start in range(1, len(piece))
            if piece[start:] in piece_to_id
        )
        return next(
            suffix_ids, _NONE if len(piece) == 1 else self.byte_ids[piece.encode()[-1]]
        )

    def sample(
        self, texts: pa.Array, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one segmentation per text. Return the flattened piece ids and each text's offsets into them."""
        data, text_bounds = flatten_binary_array(wrap_strings(texts, b" "))
        unit_bounds = _find_unit_bounds(data, text_bounds)
        units = to_binary_array(data, unit_bounds).dictionary_encode()
        lattice = _Lattice(self, units.dictionary)

        row = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(unit_bounds, text_bounds))
        )
        valid_units = np.flatnonzero(np.diff(text_bounds)[row] > 1)
        row = row[valid_units]
        last_byte = unit_bounds[valid_units + 1] - 1
        node = lattice.bounds[units.indices.to_numpy()[valid_units] + 1] - 1
        # Draws depend on the row's seed and the offset within its text, never on other rows.
        rng_state = combine_hashes(seeds[row], last_byte - text_bounds[row])
        piece_ending_at = np.full(len(data), _NONE, np.int32)
        while len(node):
            piece = piece_ending_at[last_byte] = lattice.draw(
                node, (rng_state >> 11).view(np.int64) * 2.0**-53
            )
            length = self.lengths[piece]
            active = np.flatnonzero(lattice.longest[node - length] != _NONE)
            length = length[active]
            node = node[active] - length
            last_byte = last_byte[active] - length
            rng_state = combine_hashes(rng_state[active], length)
        ends = np.flatnonzero(piece_ending_at != _NONE)
        return piece_ending_at[ends], np.searchsorted(ends, text_bounds)

    def spell(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each sequence of ``ids`` to bytes, without the leading space. Control and unknown ids are skipped."""
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.lengths)))
        data, piece_bounds = flatten_binary_array(self.spellings.take(masked_ids))
        starts = piece_bounds[bounds[:-1]]
        sizes = np.diff(piece_bounds[bounds])
        has_leading_space = sizes > 0
        has_leading_space[has_leading_space] = data[starts[has_leading_space]] == 32
        return to_binary_array(
            np.delete(data, starts[has_leading_space]),
            lengths_to_bounds(sizes - has_leading_space),
        )

    def longest_ending(
        self, data: np.ndarray, sentinel_positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest piece that ends at each byte and covers none of the ``sentinel_positions``."""
        symbols = data.astype(np.int64)
        symbols[sentinel_positions] = 256
        longest = self._trie.longest_match(symbols)
        longest = np.where(longest == _NONE, self.byte_ids[data], longest)
        longest[sentinel_positions] = _NONE
        return longest


class _Lattice:
    """Forward-filtered lattices for a batch of units. Each has a start node followed by one node per byte."""

    def __init__(self, vocabulary: PieceVocabulary, units: pa.Array):
        self.vocabulary = vocabulary
        data, self.bounds = flatten_binary_array(wrap_strings(units, b"\0"))
        self.longest = vocabulary.longest_ending(data, self.bounds[:-1])
        self.log_total = np.zeros(len(data))
        nodes = self.bounds[:-1]
        end_nodes = self.bounds[1:] - 1
        while len(nodes := nodes[(active := nodes < end_nodes)] + 1):
            end_nodes = end_nodes[active]
            self.log_total[nodes] = self._sum_incoming(nodes)

    def _log_through(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of the paths that reach each node via the given last piece."""
        return (
            self.log_total[nodes - self.vocabulary.lengths[pieces]]
            + self.vocabulary.weights[pieces]
        )

    def _sum_incoming(self, nodes: np.ndarray) -> np.ndarray:
        pieces = self.longest[nodes]
        base_log_weight = self._log_through(nodes, pieces)
        relative_sum = np.ones(len(nodes))
        indices = np.arange(len(nodes))
        while len(
            active := np.flatnonzero(
                (pieces := self.vocabulary.shorter[pieces]) != _NONE
            )
        ):
            pieces, indices = pieces[active], indices[active]
            relative_sum[indices] += np.exp(
                self._log_through(nodes[indices], pieces) - base_log_weight[indices]
            )
        return base_log_weight + np.log(relative_sum)

    def draw(self, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample the last piece of a path into each node, by inverse transform sampling along the suffix links."""
        sampled = self.longest[nodes]
        pieces, indices = sampled, np.arange(len(nodes))
        while len(indices):
            uniform = uniform - np.exp(
                self._log_through(nodes, pieces) - self.log_total[nodes]
            )
            pieces = self.vocabulary.shorter[pieces]
            active = np.flatnonzero((uniform >= 0) & (pieces != _NONE))
            nodes = nodes[active]
            pieces = pieces[active]
            indices = indices[active]
            uniform = uniform[active]
            sampled[indices] = pieces
        return sampled


class _SuffixTrie:
    """A trie of reversed pieces. Each state's transition row covers its min to max next byte, plus a no-match slot."""

    def __init__(self, id_to_bytes: dict[int, bytes]):
        children, pieces = [{}], [_NONE]
        for piece_id, piece_bytes in id_to_bytes.items():
            state = 0
            for byte in reversed(piece_bytes):
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
                    pieces.append(_NONE)
            pieces[state] = piece_id
        spans = [range(min(row), max(row) + 1) if row else range(0) for row in children]
        self.pieces = np.array(pieces, np.int32)
        self.lowest = np.array([span.start for span in spans], np.uint8)
        self.width = np.array([len(span) for span in spans], np.uint16)
        self.row = lengths_to_bounds(self.width + 1).astype(np.int32)
        transitions = [
            row.get(byte, 0)
            for row, span in zip(children, spans)
            for byte in (*span, None)
        ]
        self.table = np.array(transitions, np.int32)

    def longest_match(self, symbols: np.ndarray) -> np.ndarray:
        """Match backwards from all positions at once. The first symbol must be a sentinel that is in no piece."""
        longest = np.full(len(symbols), _NONE)
        ends = np.arange(len(symbols))
        state = np.zeros(1, np.int64)
        depth = 0
        while len(ends):
            column = np.minimum(
                (symbols[ends - depth] - self.lowest[state]).view(np.uint64),
                self.width[state],
            )
            state = self.table[self.row[state] + column.view(np.int64)]
            active = np.flatnonzero(state)
            ends = ends[active]
            state = state[active].astype(np.int64)
            depth = depth + 1
            piece = self.pieces[state]
            matched = np.flatnonzero(piece != _NONE)
            longest[ends[matched]] = piece[matched]
        return longest


def _compute_log_probabilities(scores: np.ndarray) -> np.ndarray:
    if (scores != np.round(scores)).any():
        return scores
    inverse_rank = 1 / (np.argsort(-scores, kind="stable").argsort() + 1)
    return np.log(inverse_rank / inverse_rank.sum())


def _find_unit_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Split before each text and each run of spaces, and at UTF-8 character boundaries within oversized units."""
    is_space = data == 32
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    n_splits = (np.diff(bounds) - 1) // MAX_UNIT_BYTES
    if not n_splits.any():
        return bounds
    split_offsets = np.repeat(bounds[:-1], n_splits) + MAX_UNIT_BYTES * expand_ranges(
        np.ones_like(n_splits), n_splits
    )
    for _ in range(3):
        split_offsets -= data[split_offsets] & 0xC0 == 0x80
    is_boundary[split_offsets] = True
    return np.flatnonzero(is_boundary)
