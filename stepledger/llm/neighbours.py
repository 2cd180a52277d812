"""Approximate inner-product search using stable projections and a kd-tree (SRS; Sun et al., 2014).

A query visits the tree's leaves in order of distance and scores the projected candidates on the original vectors,
until a chi-square test shows that a better neighbour is unlikely to lie further out (see ``projected_tree``).

The top levels of the tree partition the table into *regions*. Each region is hash-partitioned into *shards* of
bounded size, so many duplicate vectors cannot skew a task. A shard's queries are likewise split into *blocks*.

1. Each query searches one shard of its home region. Its k-th score there sets its stopping radius.
2. It then searches only the regions within that radius, and returns only candidates that reach that score.

Pruning depends on the data: the test skips most searches on clustered vectors and none on uniform noise.
Apart from the sample used to fit the tree, every broadcast or collected table has one row per region.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepledger.llm.batches import add_arrow_columns, to_list_array
from stepledger.llm.projected_tree import (
    ProjectedIndex,
    SearchSettings,
    RegionTree,
    squared_distances_to_boxes,
)
from stepledger.llm.tables import write_to_staging
from stepledger.llm.words import lengths_to_bounds
from stepledger.operators.ordering import top_n_per_group
from stepledger.sources.workspace import keeping_last_table

# Number of queries that traverse a tree together. Bounds the working arrays regardless of block size.
_QUERY_BATCH_SIZE = 2_048
_CELL_KEY = ["dimensions", "region", "shard", "block"]


@keeping_last_table()
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` ``vectors`` by inner product for each of the ``queries``.

    Both tables have ``vec_id`` and ``embedding``, and a query never matches its own id. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, which is exact in double precision. Ties go to the smaller id,
    and a query with ``k`` or fewer candidates returns all of them.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate ids keep the minimum vector.
    Other columns are ignored, and empty input gives an empty result.
    """
    region_tree = _fit_region_tree(vectors, settings)
    vectors_df = write_to_staging(
        _assign_regions(vectors, region_tree, settings), "placed-vectors"
    )
    queries_df = write_to_staging(
        _assign_regions(queries, region_tree, settings), "placed-queries"
    )
    region_stats = write_to_staging(
        _compute_region_stats(vectors_df, settings), "regions"
    )
    region_lookup = F.broadcast(region_stats.select("region", "shards", "radius"))
    index_df = vectors_df.join(region_lookup, "region").withColumn(
        "shard", _assign_bucket("shards")
    )

    home_probes = queries_df.join(region_lookup, "region").withColumns(
        {"shard": _assign_bucket("shards"), "known": F.lit(-math.inf)}
    )
    home_top_k = write_to_staging(
        _best(_search_shards(index_df, home_probes, k, settings), k), "home-neighbours"
    )

    kth_scores = home_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS known"
    )
    bounded_queries = (
        queries_df.withColumnRenamed("region", "home")
        .join(kth_scores, "id", "left")
        .fillna({"known": -math.inf})
    )
    probes = (
        _route_queries_to_regions(bounded_queries, region_stats, settings)
        .join(region_lookup, "region")
        .withColumn("shard", _explode_buckets("shards"))
    )
    remaining_probes = probes.filter(
        (F.col("region") != F.col("home"))
        | (F.col("shard") != _assign_bucket("shards"))
    )
    return write_to_staging(
        _best(
            home_top_k.drop("rank").unionByName(
                _search_shards(index_df, remaining_probes, k, settings)
            ),
            k,
        ),
        "neighbours",
    )


def _fit_region_tree(vectors: DataFrame, settings: SearchSettings) -> RegionTree:
    """Fit a tree on a sample, deep enough for a region to fit in one shard unless capped by ``max_regions``."""
    n_rows = max(1, vectors.count())
    depth = min(
        ((n_rows - 1) // settings.shard_rows).bit_length(),
        settings.max_regions.bit_length() - 1,
    )
    sample_size = settings.sample_per_region * 2**depth
    sampled_df = vectors.filter(
        F.pmod(F.xxhash64(F.lit(settings.seed), "vec_id"), F.lit(n_rows)) < sample_size
    )
    sample = (
        _project_vectors(sampled_df, settings)
        .select("id", "point")
        .orderBy("id")
        .limit(sample_size)
        .toArrow()
    )
    return RegionTree(_to_matrix(sample["point"], settings.projections), depth)


def _assign_regions(
    df: DataFrame, region_tree: RegionTree, settings: SearchSettings
) -> DataFrame:
    def assign_region(points: pa.Array) -> dict:
        return {
            "region": region_tree.region_of(_to_matrix(points, settings.projections))
        }

    return add_arrow_columns(
        _project_vectors(df, settings), "region INT", assign_region, F.col("point")
    )


def _project_vectors(df: DataFrame, settings: SearchSettings) -> DataFrame:
    def project(vectors: pa.Array) -> dict:
        lengths = pc.list_value_length(vectors).to_numpy()
        norms = np.empty(len(vectors))
        points = np.empty((len(vectors), settings.projections))
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            norms[indices], points[indices] = settings.project(
                _to_matrix(vectors.take(indices), length)
            )
        return {
            "norm": norms,
            "point": to_list_array(
                points.ravel(), np.arange(len(vectors) + 1) * settings.projections
            ),
        }

    return add_arrow_columns(
        _get_valid_vectors(df),
        "norm DOUBLE, point ARRAY<DOUBLE>",
        project,
        F.col("vector"),
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    # Keep single-precision vectors as floats to halve the shuffle size; tasks upcast them to double.
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return (
        df.filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(vector, lambda component: component != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min(vector).alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _compute_region_stats(vectors_df: DataFrame, settings: SearchSettings) -> DataFrame:
    """Compute each region's number of ``shards``, sphere ``radius``, and the bounding box of its lifted points."""
    n_shards = F.ceil(F.count("*") / settings.shard_rows)
    region_sizes = vectors_df.groupBy("region").agg(
        n_shards.alias("shards"), F.max("norm").alias("radius")
    )
    scaled_norm = F.col("norm") / F.col("radius")
    lift_coord = F.sqrt(1 - scaled_norm * scaled_norm)
    lifted = [
        scaled_norm * F.col("point")[axis] + lift_coord * pole
        for axis, pole in enumerate(settings.pole.tolist())
    ]
    bounding_box = F.array(*map(F.min, lifted)).alias("low"), F.array(
        *map(F.max, lifted)
    ).alias("high")
    return (
        vectors_df.join(F.broadcast(region_sizes), "region")
        .groupBy(region_sizes.columns)
        .agg(*bounding_box)
    )


def _route_queries_to_regions(
    queries: DataFrame, region_stats: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return one row per query and ``region`` whose bounding box is within the query's stopping radius."""
    boxes = region_stats.toArrow()
    region_ids = boxes["region"].to_numpy()
    radii = boxes["radius"].to_numpy()
    lows, highs = (
        _to_matrix(boxes[corner], settings.projections) for corner in ("low", "high")
    )

    def find_candidate_regions(points: pa.Array, normalised_scores: pa.Array) -> dict:
        box_distances = squared_distances_to_boxes(
            _to_matrix(points, settings.projections), lows, highs
        )
        in_radius = box_distances <= settings.stopping_radius(
            normalised_scores.to_numpy()[:, None] / radii
        )
        return {
            "regions": to_list_array(
                region_ids[in_radius.nonzero()[1]],
                lengths_to_bounds(in_radius.sum(axis=1)),
            )
        }

    inputs = (F.col("point"), F.col("known") / F.col("norm"))
    slice_size = _QUERY_BATCH_SIZE * settings.projections
    routed_df = write_to_staging(
        add_arrow_columns(
            queries,
            "regions ARRAY<INT>",
            find_candidate_regions,
            *inputs,
            slice_size=slice_size,
        ),
        "routes",
    )
    return routed_df.withColumn("region", F.explode("regions")).drop("regions")


def _search_shards(
    index_df: DataFrame, probes: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    """Return the top ``k`` for each (query, shard) pair in ``probes``. Regions without queries are not shuffled."""
    n_blocks = F.ceil(F.count("*") / F.max("shards") / settings.block_queries)
    block_counts = F.broadcast(probes.groupBy("region").agg(n_blocks.alias("blocks")))
    shards_df = index_df.join(block_counts, "region").withColumn(
        "block", _explode_buckets("blocks")
    )
    blocks_df = probes.join(block_counts, "region").withColumn(
        "block", _assign_bucket("blocks")
    )
    return (
        shards_df.select(*_CELL_KEY, "id", "vector", "radius")
        .groupBy(_CELL_KEY)
        .cogroup(
            blocks_df.select(*_CELL_KEY, "id", "vector", "known").groupBy(_CELL_KEY)
        )
        .applyInArrow(
            partial(_search_cell, k=k, settings=settings),
            "query_id BIGINT, vec_id BIGINT, score DOUBLE",
        )
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k
    ).select("query_id", "rank", "vec_id", "score")


def _assign_bucket(count_col: str) -> Column:
    """Hash ``id`` into ``count_col`` buckets, salted with the column name so shards and blocks are independent."""
    return F.pmod(F.xxhash64(F.lit(count_col), "id"), F.col(count_col))


def _explode_buckets(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _search_cell(
    shard: pa.Table, block: pa.Table, *, k: int, settings: SearchSettings
) -> pa.Table:
    if not len(shard) or not len(block):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    # Sort by id so that the result does not depend on input row order.
    shard, block, n_dims = (
        shard.sort_by("id"),
        block.sort_by("id"),
        shard["dimensions"][0].as_py(),
    )
    vectors = _to_matrix(shard["vector"], n_dims)
    queries = _to_matrix(block["vector"], n_dims)
    index = ProjectedIndex(
        shard["id"].to_numpy(), vectors, settings, shard["radius"][0].as_py()
    )
    query_ids = block["id"].to_numpy()
    min_scores = block["known"].to_numpy()
    batches = [
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(block), _QUERY_BATCH_SIZE)
    ]
    ids, scores = map(
        np.vstack,
        zip(
            *(
                index.search(query_ids[batch], queries[batch], k, min_scores[batch])
                for batch in batches
            )
        ),
    )
    is_filled = scores > -np.inf
    return pa.table(
        {
            "query_id": query_ids[is_filled.nonzero()[0]],
            "vec_id": ids[is_filled],
            "score": scores[is_filled],
        }
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array), np.float64).reshape(
        len(list_array), n_dims
    )
