"""A kd-tree over stable projections: top levels that partition a table into regions, and a subtree per shard.

Vectors are projected onto a few Gaussian directions. The ratio of projected to true squared distance then
follows a chi-square distribution. This gives each query a *stopping radius*: the projected distance beyond
which a vector better than its current k-th neighbour lies only with a small, configurable probability.

An extra coordinate lifts a region's vectors onto a sphere, reducing inner-product to nearest-neighbour search.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Matrix products round differently from the final scores, so only prune candidates that are clearly worse.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. ``confidence`` is the minimum probability of finding each true neighbour.

    A task processes at most about ``shard_rows`` vectors and ``block_queries`` queries. The region tree has up to
    ``max_regions`` regions, and is fitted on a sample of at most ``sample_per_region`` projections per region.
    """

    confidence: float = 0.97
    projections: int = 8
    seed: int = 0
    leaf_rows: int = 128
    shard_rows: int = 16_384
    block_queries: int = 16_384
    max_regions: int = 1_024
    sample_per_region: int = 256

    def __post_init__(self):
        if not 0 < self.confidence < 1 or self.projections < 2 or self.projections % 2:
            raise ValueError(
                "confidence must lie between 0 and 1, and projections be a positive even number"
            )
        if (
            min(
                self.leaf_rows,
                self.shard_rows,
                self.block_queries,
                self.max_regions,
                self.sample_per_region,
            )
            < 1
        ):
            raise ValueError("sizes must be positive")

    @property
    def pole(self) -> np.ndarray:
        """The projection of the extra lifting coordinate, which is the same for vectors of any dimension."""
        return self._gaussians(1)[0]

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the norms of ``vectors`` and the projections of their unit vectors."""
        norms = np.hypot.reduce(vectors, axis=1, initial=0.0)
        return (
            norms,
            (vectors / norms[:, None]) @ self._gaussians(1 + vectors.shape[1])[1:],
        )

    def stopping_radius(self, cosines: np.ndarray) -> np.ndarray:
        """Return the squared stopping radius of queries whose k-th neighbours have these ``cosines`` on the sphere."""
        return self._quantile * (2 - 2 * cosines + _TOLERANCE)

    @cached_property
    def _quantile(self) -> float:
        return chi_square_quantile(self.confidence, self.projections)

    def _gaussians(self, n_rows: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (n_rows, self.projections)
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF by bisection, using its closed form for even degrees of freedom ``dof``."""

    def cdf(value: float) -> float:
        terms = (
            (value / 2) ** power / math.factorial(power) for power in range(dof // 2)
        )
        return 1 - math.exp(-value / 2) * sum(terms)

    low, high = 0.0, 100.0 + 4 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class RegionTree:
    """The top ``depth`` levels of a kd-tree fitted on a ``sample``. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axes = np.zeros(2**depth, int)
        self.cuts = np.zeros(2**depth)
        nodes = np.ones(len(sample), int)
        for _ in range(depth):
            for node in np.unique(nodes):
                points = sample[nodes == node]
                self.axes[node] = points.var(axis=0).argmax()
                self.cuts[node] = np.median(points[:, self.axes[node]])
            nodes = self._children(nodes, sample)

    def region_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf node that contains each point."""
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = self._children(nodes, points)
        return nodes

    def _children(self, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
        return 2 * nodes + (
            points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
        )


class ProjectedIndex:
    """A kd-tree index over one shard's vectors, lifted onto a sphere of at least ``radius`` and then projected.

    ``n_verified`` counts the (query, vector) pairs that have passed the radius test so far.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        settings: SearchSettings,
        radius: float = 0.0,
    ):
        self.ids = ids
        self.vectors = vectors
        self.settings = settings
        self.n_verified = 0
        norms, points = settings.project(vectors)
        self.radius = max(radius, norms.max())
        scaled_norms = norms[:, None] / self.radius
        self.points = (
            scaled_norms * points + np.sqrt(1 - scaled_norms**2) * settings.pole
        )
        self.leaves = self._split(np.arange(len(ids)), settings.leaf_rows)
        self.lows = np.array([self.points[rows].min(axis=0) for rows in self.leaves])
        self.highs = np.array([self.points[rows].max(axis=0) for rows in self.leaves])

    def _split(self, rows: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
        """Recursively split ``rows`` at the median of the widest axis and return the leaves."""
        if len(rows) <= leaf_rows:
            return [rows]
        points = self.points[rows]
        lower, upper = np.array_split(
            rows[np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")],
            2,
        )
        return self._split(lower, leaf_rows) + self._split(upper, leaf_rows)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k``. Unfilled slots have a score of ``-inf``.

        ``min_scores`` holds each query's k-th score from earlier searches. Lower-scoring candidates are pruned.
        """
        norms, projected = self.settings.project(queries)
        box_distances = squared_distances_to_boxes(projected, self.lows, self.highs)
        # Search in rounds so that each leaf handles a batch of queries. Each round doubles the leaves visited.
        visit_rounds = np.log2(
            box_distances.argsort(axis=1, kind="stable").argsort(axis=1) + 1
        ).astype(int)
        top_k = _TopKBuffer(len(queries), k)
        min_scores = np.broadcast_to(min_scores, len(queries))
        for round_idx in range(visit_rounds.max() + 1):
            for leaf, rows in enumerate(self.leaves):
                active = np.flatnonzero(visit_rounds[:, leaf] == round_idx)
                kth_scores = np.maximum(top_k.scores[active, -1], min_scores[active])
                stop_radius = self.settings.stopping_radius(
                    kth_scores / norms[active] / self.radius
                )
                in_radius = box_distances[active, leaf] <= stop_radius
                if in_radius.any():
                    active = active[in_radius]
                    is_candidate = (
                        _squared_distances(projected[active], self.points[rows])
                        <= stop_radius[in_radius, None]
                    )
                    is_candidate &= query_ids[active, None] != self.ids[rows]
                    thresholds = (
                        kth_scores[in_radius] - _TOLERANCE * norms[active] * self.radius
                    )
                    query_idx, ids, scores = self._verify(
                        queries[active], rows, is_candidate, thresholds
                    )
                    top_k.offer(active[query_idx], ids, scores)
        return top_k.ids, top_k.scores

    def _verify(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        is_candidate: np.ndarray,
        thresholds: np.ndarray,
    ):
        """Return the candidate pairs that reach their query's threshold, with scores summed in component order."""
        self.n_verified += np.count_nonzero(is_candidate)
        vectors = self.vectors[rows]
        query_idx, vector_idx = np.nonzero(
            is_candidate & (queries @ vectors.T >= thresholds[:, None])
        )
        scores = np.zeros(len(query_idx))
        for query_component, vector_component in zip(queries.T, vectors.T):
            scores += query_component[query_idx] * vector_component[vector_idx]
        return query_idx, self.ids[rows[vector_idx]], scores


class _TopKBuffer:
    """The running top-k ids and scores of each query, sorted by descending score."""

    def __init__(self, n_queries: int, k: int):
        self.ids = np.zeros((n_queries, k), np.int64)
        self.scores = np.full((n_queries, k), -np.inf)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.append(np.repeat(updated, k), query_idx)
        ids = np.append(self.ids[updated], ids)
        scores = np.append(self.scores[updated], scores)
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(k)
        ]
        self.ids[updated], self.scores[updated] = ids[top_idx], scores[top_idx]


def squared_distances_to_boxes(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point (rows) to each bounding box (columns)."""
    coordinates = zip(points.T[:, :, None], lows.T, highs.T)
    return sum(
        (values - values.clip(low, high)) ** 2 for values, low, high in coordinates
    )


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (
        (queries**2).sum(axis=1)[:, None]
        + (points**2).sum(axis=1)
        - 2 * queries @ points.T
    )
