"""Sample a corpus to target mixture weights over a hierarchy such as domain, language and source.

The token budget is allocated top-down. Each node splits its budget among its children by weight, and a child's
shortfall is redistributed to its siblings. It propagates to an ancestor only when all siblings are exhausted.
Each leaf then samples its documents in a seeded order, over as many epochs as its budget requires.

Only built-in DataFrame operations are used. The sampling plan is computed from ids and token counts, then joined
to the documents as a lookup table with one row per leaf, which avoids shuffling the texts or fully sorting a leaf.
If the lookup table is too large to broadcast, the join is salted so that a large leaf does not cause task skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepledger.functions.names import temp_column_name
from stepledger.llm.tables import write_to_staging
from stepledger.llm.words import WORD_PATTERN
from stepledger.operators.salting import broadcast_or_salted_join
from stepledger.sources.workspace import keeping_last_table

# Number of leading hash bits used to bucket documents in each pass that narrows down a leaf's cutoff.
_SLICE_BITS = (8, 16)


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: the ``key`` that assigns documents to nodes, and the nodes' relative weights.

    Key values missing from ``weights``, including null, use ``default``. Nodes with weight 0 are excluded.
    """

    key: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, name: Column) -> Column:
        """Return the weight of the node identified by ``name``."""
        cases = self.weights.items()
        return reduce(
            lambda acc, case: F.when(name == case[0], case[1]).otherwise(acc),
            cases,
            F.lit(self.default),
        )


@dataclass(frozen=True)
class MixRecipe:
    """Mixture configuration: the hierarchy ``levels``, ordered from root to leaf, and the token budget.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count. Each
    document is sampled at most ``max_epochs`` times.
    """

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.corpus_share, self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, at least one epoch and a budget that is not negative"
            )

    def leaf(self) -> Column:
        """Return a document's root-to-leaf path as an array of node names."""
        return F.array(*(F.coalesce(level.key).cast("string") for level in self.levels))


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, as an approximation of its token count."""
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def mix(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch``, preserving all columns.

    ``token_count`` gives a document's size and defaults to its word count. Each leaf samples in order until
    it reaches its budget, so it overshoots by less than one document. If the budget exceeds the total capacity,
    all eligible documents are sampled ``max_epochs`` times. Sampling is deterministic given the data and seed.

    A null key forms its own node. Null, empty and negative sizes count as 0; such documents are still sampled
    by their position in the order, but a leaf with no tokens yields no rows. Rows in a leaf with the same
    ``doc_id``, including null, are included or excluded together. An existing ``epoch`` column is overwritten.
    """
    with keeping_last_table():
        sizes = _stage_document_sizes(docs, recipe, token_count)
        cutoffs = write_to_staging(
            _compute_epoch_cutoffs(
                sizes,
                write_to_staging(_allocate_leaf_budgets(sizes, recipe), "leaf-budgets"),
                recipe,
            ),
            "leaf-cuts",
        )
    leaf_col = temp_column_name("leaf")
    cutoff_col = temp_column_name("cut")
    lookup = cutoffs.select(
        F.col("leaf").alias(leaf_col),
        F.struct("whole_epochs", "last").alias(cutoff_col),
    )
    joined = broadcast_or_salted_join(
        docs.withColumn(leaf_col, recipe.leaf()), lookup, leaf_col, "doc_id", "inner"
    ).drop(leaf_col)
    whole_epochs = F.col(cutoff_col)["whole_epochs"]
    in_partial_epoch = F.coalesce(
        _epoch_sort_key(recipe, whole_epochs) <= F.col(cutoff_col)["last"], F.lit(False)
    )
    n_epochs = whole_epochs + in_partial_epoch.cast("int")
    return joined.withColumn(
        "epoch", F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1)))
    ).drop(cutoff_col)


def compute_token_budgets(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None = None
) -> DataFrame:
    """Return each ``leaf`` with its available tokens (``supply``) and the ``budget`` that ``mix`` would target."""
    return _allocate_leaf_budgets(
        _stage_document_sizes(docs, recipe, token_count), recipe
    )


def _stage_document_sizes(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None
) -> DataFrame:
    size = F.greatest(
        (word_count() if token_count is None else token_count).cast("long"), F.lit(0)
    )
    return write_to_staging(
        docs.select(recipe.leaf().alias("leaf"), "doc_id", size.alias("tokens")),
        "document-sizes",
    )


def _epoch_sort_key(recipe: MixRecipe, epoch: Column) -> Column:
    """Return a document's sort key within an epoch: a seeded hash, with ``doc_id`` as the tiebreaker."""
    return F.struct(
        F.xxhash64(F.lit(recipe.seed), epoch, "doc_id").alias("draw"),
        F.col("doc_id").alias("id"),
    )


def _allocate_leaf_budgets(sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    def path_prefix(depth: int, name: str) -> Column:
        return F.slice("leaf", 1, depth).alias(name)

    weights = [
        level.weight_of(F.col("leaf")[depth])
        for depth, level in enumerate(recipe.levels)
    ]
    capacity = F.when(
        F.array_min(F.array(*weights)) > 0, F.col("supply") * recipe.max_epochs
    ).otherwise(0)
    leaves = write_to_staging(
        sizes.groupBy("leaf").agg(F.sum("tokens").alias("supply")), "leaf-supply"
    )
    total_budget = (
        F.sum("supply") * recipe.corpus_share
        if recipe.total_tokens is None
        else F.max(F.lit(recipe.total_tokens))
    )
    allocations = leaves.groupBy(path_prefix(0, "parent")).agg(
        total_budget.cast("double").alias("budget")
    )
    for depth, weight in enumerate(weights):
        children = leaves.groupBy(
            path_prefix(depth, "parent"),
            path_prefix(depth + 1, "node"),
            weight.alias("weight"),
        )
        children = children.agg(F.sum(capacity).alias("capacity")).filter(
            "capacity > 0"
        )
        allocations = _allocate_sibling_budgets(
            children.join(allocations, "parent")
        ).toDF("parent", "budget")
    budget = F.coalesce(F.round("budget").cast("long"), F.lit(0))
    return leaves.join(allocations.toDF("leaf", "budget"), "leaf", "left").withColumn(
        "budget", budget
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate the parent's budget by weighted water-filling, giving each child ``min(capacity, rate * weight)``.

    Children saturate in ascending order of capacity per unit weight. Each child yields a candidate rate by
    assuming that all earlier children are saturated; the maximum candidate is the rate that exhausts the budget.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "node"
    )
    preceding_capacity = F.sum("capacity").over(saturation_window) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(
            F.desc(F.col("capacity") / F.col("weight")), F.desc("node")
        )
    )
    with_rates = children.withColumn(
        "rate", (F.col("budget") - preceding_capacity) / remaining_weight
    )
    return with_rates.select(
        "node",
        F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight")),
    )


def _compute_epoch_cutoffs(
    sizes: DataFrame, leaf_budgets: DataFrame, recipe: MixRecipe
) -> DataFrame:
    """Return each leaf's number of full epochs and the ``last`` sort key included in its final, partial epoch."""
    epoch_plans = leaf_budgets.filter("budget > 0").selectExpr(
        "leaf",
        "CAST(budget DIV supply AS INT) AS whole_epochs",
        "try_mod(budget, supply) AS wanted",
    )
    with_sort_keys = broadcast_or_salted_join(
        sizes, epoch_plans, "leaf", "doc_id", "inner"
    ).withColumn("place", _epoch_sort_key(recipe, F.col("whole_epochs")))
    candidates = with_sort_keys
    for n_bits in _SLICE_BITS:
        bucket = F.shiftright("place.draw", 64 - n_bits)
        cutoff_buckets = write_to_staging(
            _find_budget_cutoff(candidates.withColumn("slice", bucket), "slice"),
            "last-slices",
        )
        bucketed = with_sort_keys.drop("wanted").withColumn("slice", bucket)
        candidates = broadcast_or_salted_join(
            bucketed, cutoff_buckets, ["leaf", "slice"], "doc_id", "inner"
        )
    cutoff_keys = _find_budget_cutoff(candidates, "place").select(
        "leaf", F.col("place").alias("last")
    )
    return epoch_plans.drop("wanted").join(cutoff_keys, "leaf", "left")


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Return each leaf's ``order_col`` value where cumulative tokens reach ``wanted``, and the budget left for it."""
    totals = df.groupBy("leaf", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    remaining_budgets = totals.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining_budgets.filter("wanted > 0 AND wanted <= tokens").select(
        "leaf", order_col, "wanted"
    )
