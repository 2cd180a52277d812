"""Segment tree of a document's character and token counts."""

from operator import add


class SegmentTree:
    """Two array-backed sum trees, ``chars`` and ``tokens``, where node ``i`` has children ``2i`` and ``2i + 1``.

    Node 1 holds the totals, and the second half of each list holds the leaves. Leaves may be empty.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "SegmentTree":
        """Build a tree from per-leaf character and token counts."""
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    def locate(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at ``position``."""
        node = 1
        start = 0
        first_leaf = len(self.chars) // 2
        while node < first_leaf:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves ``first`` through ``last`` and update their ancestors' sums.

        If the new leaves do not fit in that range, the tree is rebuilt from its leaf counts.
        """
        n_free_slots = last - first + 1 - len(chars)
        if n_free_slots < 0:
            old_nodes = list(zip(self.chars, self.tokens))
            leaves = [
                leaf
                for leaf in (
                    *old_nodes[len(old_nodes) // 2 : first],
                    *zip(chars, tokens),
                    *old_nodes[last + 1 :],
                )
                if leaf[0]
            ]
            self.chars, self.tokens = (
                _build_sum_tree(list(counts)) for counts in zip(*leaves)
            )
            return
        self.chars[first : last + 1] = chars + [0] * n_free_slots
        self.tokens[first : last + 1] = tokens + [0] * n_free_slots
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    nodes = level = leaves + [0] * (
        2 ** max(len(leaves) - 1, 0).bit_length() - len(leaves)
    )
    while len(level) > 1:
        level = list(map(add, level[0::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]
