"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering (Bouros et al., 2012).

With shingles sorted by ascending frequency, two similar sets must share one of their first few shingles, their
*prefix*. Sets with the same size and prefix form a group. Groups are joined on prefix shingles and pruned by
size and positional filters, and only the remaining candidate pairs are expanded into members and verified.

Three optimizations keep the cost close to linear:

- Shingles unique to one document sort first. A document whose prefix contains only unique shingles cannot
  match anything, and counting a sample of the shingle space is enough to prove this for most documents.
- Documents with identical shingle sets are deduplicated before the join.
- For connected components, each group is first compared only with the pivot set of each prefix shingle. The
  full pass then skips pairs that are already connected, avoiding all-pairs comparison of near-duplicates.

Shingles are compared by 64-bit fingerprints. Joins on a shingle, set or group are salted for skewed keys.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepledger.functions.names import temp_column_name
from stepledger.llm.batches import (
    add_arrow_columns,
    flat_map_texts,
    to_list_array,
    encode_utf8,
)
from stepledger.llm.components import smallest_reachable
from stepledger.llm.tables import write_to_staging, get_unique_doc_ids
from stepledger.llm.words import TokenizedTexts, lengths_to_bounds, hash_sequences
from stepledger.operators.joins import broadcast_if_small
from stepledger.operators.salting import Crowds, broadcast_or_salted_join
from stepledger.sources.workspace import keeping_last_table

# The screening pass samples the prefix fraction of the shingle space plus this margin. It affects only performance.
_SCREEN_MARGIN = 0.14
# Fields of a set's sketch, each holding 64 parity bits.
_PARITIES = [f"parity_{lane}" for lane in range(4)]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields a single shingle, and a
    text with no words yields none.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def reached(self, overlap, union):
        """Check ``overlap / union >= threshold`` using integer arithmetic. Accepts columns or arrays."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return overlap * ratio.denominator >= union * ratio.numerator


class _SimilarityIndex(NamedTuple):
    documents: DataFrame  # doc_id, n_shingles, set_id (smallest doc_id with the same shingle set)
    sets: DataFrame  # set_id, size, shingles
    members: DataFrame  # set_id, group_id, sketch
    postings: DataFrame  # shingle, group_id, head (smallest set_id), size, rest (suffix length, including this shingle)
    large_groups: Crowds  # skewed group_id keys in members
    common_shingles: Crowds  # skewed shingle keys in postings


@keeping_last_table()
def similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated.
    Rows with the same id are deduplicated, keeping the one with the most shingles. Rows with a null id are
    dropped. Other columns are ignored, and empty input produces empty output.
    """
    index = _build_index(docs, similarity)
    pivot_roots = smallest_reachable(
        _verify(_get_pivot_pairs(index, similarity), index, similarity).drop(
            "similarity"
        )
    )
    members = write_to_staging(
        _relabel_with_roots(
            index.members.withColumn("part", F.col("set_id")),
            "part",
            pivot_roots,
            "set_id",
        ),
        "parts",
    )
    cross_edges = _verify(
        _get_cross_component_pairs(members, index, similarity), index, similarity
    )
    merged_roots = smallest_reachable(cross_edges.select("part", "other_part"))
    labelled = index.documents.withColumnRenamed("set_id", "component_id")
    for roots in (pivot_roots, merged_roots):
        labelled = write_to_staging(
            _relabel_with_roots(labelled, "component_id", roots, "doc_id"),
            "document-components",
        )
    return labelled


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Pairs have ``set_id < other_id`` and a ``similarity``. The mapping has ``doc_id, n_shingles, set_id``, where
    ``set_id`` is the smallest document id with that set. Edge cases are handled as in ``similarity_components``,
    which is the better choice when large clusters of near-duplicates would produce too many pairs.
    """
    index = _build_index(docs, similarity)
    cross_group_pairs = _get_cross_component_pairs(
        index.members.withColumn("part", F.col("group_id")), index, similarity
    )
    other_members = index.members.toDF("other_id", "group_id", "other_sketch")
    same_group_pairs = index.large_groups.join(index.members, other_members, "set_id")
    same_group_pairs = same_group_pairs.filter("set_id < other_id").filter(
        _passes_sketch_filter(similarity)
    )
    pairs = cross_group_pairs.select(
        F.least("set_id", "other_id"), F.greatest("set_id", "other_id")
    )
    return (
        _verify(
            same_group_pairs.select("set_id", "other_id").union(pairs),
            index,
            similarity,
        ),
        index.documents,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Rows with the same id are deduplicated, keeping the longest text. Rows with a null id or no words are
    never treated as near-duplicates.
    """
    duplicate_ids = (
        similarity_components(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rank_col = temp_column_name("place")
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.octet_length("text").desc(), "text"
    )
    ranked = docs.filter(F.col("doc_id").isNotNull()).withColumn(
        rank_col, F.row_number().over(longest_first)
    )
    unique_docs = ranked.filter(F.col(rank_col) == 1).drop(rank_col)
    deduplicated = unique_docs.join(
        broadcast_if_small(duplicate_ids),
        unique_docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def _build_index(docs: DataFrame, similarity: SimilarityConfig) -> _SimilarityIndex:
    profiles = _build_shingle_profiles(docs, similarity)
    sets = write_to_staging(
        profiles.filter(F.col("digest").isNotNull())
        .groupBy("digest", F.col("n_shingles").alias("size"))
        .agg(
            F.min("doc_id").alias("set_id"),
            F.first("shingles").alias("shingles"),
            F.count("*").alias("copies"),
        ),
        "shingle-sets",
    )
    prefixes = write_to_staging(_build_prefixes(sets, similarity), "prefixes")
    groups = prefixes.groupBy("group_id", "size", "n_shared", "prefix").agg(
        F.min("set_id").alias("head")
    )
    entries = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    postings = entries.selectExpr(
        "shingle", "group_id", "head", "size", "n_shared - place AS rest"
    )
    postings = write_to_staging(postings, "postings")

    doc_digests = profiles.select("doc_id", "n_shingles", "digest")
    skewed_digests = Crowds(sets.select("digest", "copies"))
    matched = skewed_digests.join(
        doc_digests, sets.select("digest", "set_id"), "doc_id"
    ).drop("digest")
    singletons = doc_digests.filter(F.col("digest").isNull()).select(
        "doc_id", "n_shingles", F.col("doc_id").alias("set_id")
    )
    members = prefixes.select("set_id", "group_id", "sketch")
    skewed_keys = Crowds.of(members, "group_id"), Crowds.of(postings, "shingle")
    return _SimilarityIndex(
        matched.unionByName(singletons), sets, members, postings, *skewed_keys
    )


def _build_shingle_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's shingle count, plus its shingle set and digest unless screening rules out a match."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), encode_utf8("text").alias("text")
    ).dropna()
    unique_shingle_counts = write_to_staging(
        flat_map_texts(
            texts,
            "shingle BIGINT, doc_id BIGINT",
            partial(_emit_screened_shingles, similarity),
        )
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
        .join(get_unique_doc_ids(texts), "doc_id", "left_semi"),
        "private-shingles",
    )
    profiles = add_arrow_columns(
        texts.join(broadcast_if_small(unique_shingle_counts), "doc_id", "left"),
        "n_shingles BIGINT, digest BINARY, shingles ARRAY<BIGINT>",
        partial(_compute_profile_columns, similarity),
        F.col("text"),
        F.coalesce("n_private", F.lit(0)),
    )
    largest_profiles = profiles.groupBy("doc_id").agg(
        F.max(F.struct("n_shingles", "digest", "shingles")).alias("profile")
    )
    return write_to_staging(
        largest_profiles.select("doc_id", "profile.*"), "shingle-profiles"
    )


def _build_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build each set's prefix and sketch from its shared shingles; unique shingles count only toward its size."""
    shingles = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = write_to_staging(
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1"),
        "holders",
    )
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    per_set = (
        Crowds(shared_shingles)
        .join(shingles, shared_shingles, "set_id")
        .repartition("set_id")
        .groupBy("set_id", "size")
    )
    lane = F.pmod(F.shiftright("shingle", 6), F.lit(len(_PARITIES)))
    bit = F.expr("shiftleft(1L, CAST(shingle & 63 AS INT))")
    parities = [
        F.bit_xor(F.when(lane == i, bit).otherwise(0)).alias(name)
        for i, name in enumerate(_PARITIES)
    ]
    per_set = per_set.agg(
        sorted_by_frequency.alias("shared"), F.count("*").alias("n_shared"), *parities
    )
    prefix = F.filter(
        "shared",
        lambda _, position: similarity.reached(
            F.col("n_shared") - position, F.col("size")
        ),
    )
    sketch = F.struct("size", "n_shared", *_PARITIES)
    return (
        per_set.filter(similarity.reached(F.col("n_shared"), F.col("size")))
        .select(
            "set_id", "size", "n_shared", prefix.alias("prefix"), sketch.alias("sketch")
        )
        .withColumn("group_id", F.xxhash64("size", "prefix"))
    )


def _passes_positional_filter(similarity: SimilarityConfig) -> Column:
    """Check that both sets have enough shingles, from their first common one onward, to reach the threshold."""
    max_overlap = F.least("rest", "other_rest")
    return similarity.reached(
        max_overlap, F.col("size") + F.col("other_size") - max_overlap
    )


def _passes_sketch_filter(similarity: SimilarityConfig) -> Column:
    """Check that the overlap upper bound given by the parity sketches reaches the threshold.

    Each differing bit implies a shingle in only one set, so most non-matches are pruned without the full sets.
    """
    left = F.col("sketch")
    right = F.col("other_sketch")
    hamming_distance = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in _PARITIES
    )
    max_overlap = F.shiftright(
        left["n_shared"] + right["n_shared"] - hamming_distance, 1
    )
    return similarity.reached(max_overlap, left["size"] + right["size"] - max_overlap)


def _get_pivot_pairs(
    index: _SimilarityIndex, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each group's members with the pivot of each prefix shingle: the set in which it appears earliest."""
    earliest_posting = F.min(
        F.struct((F.col("size") - F.col("rest")).alias("place"), "head", "size", "rest")
    )
    pivots = index.postings.groupBy("shingle").agg(earliest_posting.alias("set"))
    pivots = pivots.selectExpr(
        "shingle",
        "set.head AS other_id",
        "set.size AS other_size",
        "set.rest AS other_rest",
    )
    joined = index.common_shingles.join(
        index.postings, write_to_staging(pivots, "centres"), "group_id"
    )
    group_pivots = (
        joined.filter(_passes_positional_filter(similarity))
        .select("group_id", "other_id")
        .distinct()
    )
    pairs = index.large_groups.join(index.members, group_pivots, "set_id")
    return pairs.filter("set_id != other_id").select("set_id", "other_id")


def _get_cross_component_pairs(
    members: DataFrame, index: _SimilarityIndex, similarity: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs of sets in different components, as labelled by the ``part`` column.

    Each group is first joined to a per-shingle summary of every other component, and only then to that
    component's groups, so pairs within a component are never generated, even as intermediate rows.
    """
    group_components = members.select("group_id", "part").distinct()
    postings = write_to_staging(
        index.large_groups.join(group_components, index.postings, "part"),
        "part-postings",
    )
    other_postings = postings.select("shingle", "group_id", "part", "size", "rest")
    other_postings = other_postings.toDF(
        "shingle", "other_group", "other_part", "other_size", "other_rest"
    )
    summaries = other_postings.groupBy("shingle", "other_part").agg(
        F.min("other_size").alias("other_size"), F.max("other_rest").alias("other_rest")
    )
    probes = (
        Crowds.of(postings, "shingle")
        .join(
            postings.withColumn("posting", F.xxhash64("group_id", "part")),
            summaries,
            "posting",
        )
        .filter(
            (F.col("part") > F.col("other_part"))
            & _passes_positional_filter(similarity)
        )
        .drop("other_size", "other_rest")
    )
    group_pairs = (
        Crowds.of(other_postings, "shingle", "other_part")
        .join(other_postings, probes, "other_group")
        .filter(_passes_positional_filter(similarity))
        .select("group_id", "part", "other_group", "other_part")
        .distinct()
    )
    skewed_groups = Crowds.of(members, "group_id", "part")
    other_members = members.toDF(
        "other_id", "other_group", "other_sketch", "other_part"
    )
    pairs = skewed_groups.join(members, group_pairs, "set_id")
    pairs = skewed_groups.join(
        other_members, pairs, "other_id", on=["other_group", "other_part"]
    )
    return pairs.filter(_passes_sketch_filter(similarity)).select(
        "set_id", "other_id", "part", "other_part"
    )


def _verify(
    pairs: DataFrame, index: _SimilarityIndex, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard ``similarity`` reaches the threshold.

    The pivot of a near-duplicate cluster is paired with every member, so salting replicates its set across tasks.
    """
    pairs = write_to_staging(pairs, "candidates")
    sets = index.sets.select("set_id", "size", "shingles")
    skewed_sets = Crowds.of(
        pairs.select(F.explode(F.array("set_id", "other_id")).alias("set_id")), "set_id"
    )
    other_sets = sets.toDF("other_id", "other_size", "other_shingles")
    joined = skewed_sets.join(
        skewed_sets.join(pairs, sets, "other_id"), other_sets, "set_id", on=["other_id"]
    )
    # Use explode so that predicate pushdown cannot inline the intersection into each term of the filter below.
    with_overlap = joined.withColumn(
        "overlap",
        F.explode(F.array(F.size(F.array_intersect("shingles", "other_shingles")))),
    )
    overlap = F.col("overlap").cast("long")
    union = F.col("size") + F.col("other_size") - overlap
    matches = with_overlap.filter(similarity.reached(overlap, union))
    return matches.select(*pairs.columns, (overlap / union).alias("similarity"))


def _relabel_with_roots(
    df: DataFrame, label_col: str, roots: DataFrame, id_col: str
) -> DataFrame:
    joined = broadcast_or_salted_join(
        df, roots.toDF(label_col, "root"), label_col, id_col
    )
    return joined.withColumn(label_col, F.coalesce("root", label_col)).select(
        df.columns
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the row index of each hash."""
    words = TokenizedTexts(texts, lower=True)
    remaining = words.remaining()
    starts = np.flatnonzero(
        remaining >= np.repeat(np.minimum(words.counts, width), words.counts)
    )
    shingles = hash_sequences(
        words.hashes(), starts, starts + np.minimum(remaining[starts], width)
    ).view(np.int64)
    for start, end in pairwise(np.searchsorted(starts, words.bounds).tolist()):
        shingles[start:end].sort()
    row_indices = words.text_of[starts]
    is_distinct = (np.diff(shingles, prepend=0) != 0) | (
        np.diff(row_indices, prepend=-1) != 0
    )
    return shingles[is_distinct], row_indices[is_distinct]


def _emit_screened_shingles(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> dict:
    shingles, row_indices = _compute_shingle_sets(batch["text"], similarity.width)
    sampled = np.flatnonzero(
        shingles & 0xFFFF < (1 - similarity.threshold + _SCREEN_MARGIN) * 2**16
    )
    return {
        "shingle": shingles[sampled],
        "doc_id": batch["doc_id"].take(row_indices[sampled]),
    }


def _compute_profile_columns(
    similarity: SimilarityConfig, texts: pa.Array, n_private: pa.Array
) -> dict:
    shingles, row_indices = _compute_shingle_sets(texts, similarity.width)
    sizes = np.bincount(row_indices, minlength=len(texts))
    is_candidate = (sizes > 0) & similarity.reached(sizes - n_private.to_numpy(), sizes)
    shingles, bounds = shingles[is_candidate[row_indices]], lengths_to_bounds(
        sizes * is_candidate
    )
    digests = [
        (
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            if end > start
            else None
        )
        for start, end in pairwise(bounds.tolist())
    ]
    return {
        "n_shingles": sizes,
        "digest": digests,
        "shingles": to_list_array(shingles, bounds),
    }
