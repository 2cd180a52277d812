"""Convert reply trees to training conversations using only built-in DataFrame operations.

A *messages* table has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
A *branch* is the path from a root to a leaf. Branches are found and ranked without the message texts, which are
never staged and are shuffled once, by tree; only oversized trees are split across partitions.
All branches of a tree share its root, so every join of branches to messages salts its skewed keys.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepledger.llm.chat_template import ChatTemplate
from stepledger.llm.tables import write_to_staging
from stepledger.operators.joins import broadcast_if_small
from stepledger.operators.salting import Crowds, broadcast_or_salted_join
from stepledger.sources.workspace import keeping_last_table

_MESSAGE = ["tree_id", "message_id"]
_BRANCH = ["tree_id", "leaf_id"]
_LAST_TURN = 2**63 - 1

# Trees with more messages than this are treated as skewed and partitioned by message, then by branch.
CROWDED_TREE_MESSAGES = 1_024


def format_best_branches(
    messages: DataFrame,
    branches_per_tree: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each tree's top ``branches_per_tree`` branches (all if ``None``) as one conversation each.

    Branches are ranked by mean message score, ignoring nulls. Unscored branches rank last, and ties go to
    the longer branch, then to the smaller leaf ID. Returns ``tree_id``, ``leaf_id``, ``branch_rank``,
    ``branch_score``, ``path`` (IDs from the root), ``formatted`` and ``loss_spans``: the code point ranges
    (0-based, end-exclusive) of the texts from ``trained_roles``.

    A null role or text is treated as empty, and text length is unlimited. A message with a null or missing
    parent is a root. Messages with a null tree or message ID, or a cycle among their ancestors, are dropped.
    Duplicate IDs resolve to the first row ordered by parent, score, role and text. Other columns are ignored.
    """
    messages = messages.select(*_MESSAGE, "parent_id", "score", "role", "text").dropna(
        subset=_MESSAGE
    )
    edges_df = messages.groupBy(_MESSAGE).agg(
        F.min(F.struct("parent_id", "score")).alias("link")
    )
    content_df = messages.select(
        *_MESSAGE, F.struct("parent_id", "score", "role", "text").alias("said")
    )
    # A missing parent appears as a step in its branch but has no content, so drop the resulting null.
    turns_agg = F.array_compact(F.array(F.min("said")))
    turn_dfs = _select_best_branch_turns(
        edges_df.select(*_MESSAGE, "link.*"), content_df, turns_agg, branches_per_tree
    )
    return reduce(
        DataFrame.union, (_format(turns, template, trained_roles) for turns in turn_dfs)
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, treating each conversation as a linear reply tree.

    Returns the same columns as ``format_best_branches``, with turn numbers as message IDs. Duplicate rows are
    retained: rows in the same turn are ordered by role and text, and a null turn becomes the maximum BIGINT.
    A null role or text is treated as empty, rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    content_df = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").alias("tree_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("message_id"),
        F.struct("role", "text").alias("said"),
    )
    previous_turn = F.lag("message_id").over(
        Window.partitionBy("tree_id").orderBy("message_id")
    )
    message_ids_df = content_df.select(_MESSAGE).distinct()
    edges_df = message_ids_df.withColumns(
        {"parent_id": previous_turn, "score": F.lit(None).cast("double")}
    )
    turn_dfs = _select_best_branch_turns(
        edges_df, content_df, F.sort_array(F.collect_list("said")), branches_per_tree=1
    )
    return reduce(
        DataFrame.union, (_format(turns, template, trained_roles) for turns in turn_dfs)
    )


@keeping_last_table()
def branch_steps(messages: DataFrame) -> DataFrame:
    """Return one row per message on each leaf-to-root path: ``tree_id``, ``leaf_id``, ``message_id``, ``height``.

    Uses pointer jumping: each self-join doubles the distance covered, so a thread of 1,000 replies needs ten.
    Alongside the steps, the working table holds a *jump* from each message to its ancestor at exactly that
    distance. Both steps and jumps are extended by joining to the jumps.
    """
    edges_df = messages.select(*_MESSAGE, "parent_id")
    parents_df = edges_df.select(
        "tree_id", F.col("parent_id").alias("message_id")
    ).distinct()
    leaves_df = edges_df.join(parents_df, _MESSAGE, "left_anti")
    paths_df = leaves_df.selectExpr(
        "tree_id", "message_id AS origin", "message_id", "0L AS height"
    ).union(
        edges_df.filter("parent_id IS NOT NULL").selectExpr(
            "tree_id", "message_id", "parent_id", "1L"
        )
    )
    distance, n_jumps = 1, None
    while True:
        paths_df = write_to_staging(paths_df, "branch-steps")
        jumps_df = (
            paths_df.filter(F.col("height") == distance)
            .drop("height")
            .toDF(*_MESSAGE, "above")
        )
        n_jumps, prev_n_jumps = jumps_df.count(), n_jumps
        # An acyclic tree loses jumps every iteration, so an unchanged count means the rest all lead into cycles.
        if n_jumps in (0, prev_n_jumps):
            return paths_df.filter(F.col("height") < distance).withColumnRenamed(
                "origin", "leaf_id"
            )
        joined_df = broadcast_or_salted_join(
            paths_df, jumps_df, _MESSAGE, "origin", "inner"
        )
        extended_df = joined_df.select(
            "tree_id", "origin", "above", F.col("height") + distance
        )
        paths_df = paths_df.filter(F.col("height") < distance).union(extended_df)
        distance = 2 * distance


def _select_best_branch_turns(
    edges_df: DataFrame,
    content_df: DataFrame,
    turns_agg: Column,
    branches_per_tree: int | None,
) -> list[DataFrame]:
    """Return the top branches' turns as two DataFrames: regular trees (partitioned by tree) and skewed trees.

    ``turns_agg`` aggregates a message's ``said`` structs from ``content_df`` into an array of turns.
    """
    edges_df = write_to_staging(edges_df, "reply-links")
    steps_df = branch_steps(edges_df)
    top_branches_df = _rank_branches(steps_df, edges_df)
    if branches_per_tree is not None:
        top_branches_df = top_branches_df.filter(
            F.col("branch_rank") <= branches_per_tree
        )
    step = F.struct("leaf_id", "branch_rank", "branch_score", "height").alias("step")
    selected_steps_df = write_to_staging(
        steps_df.join(top_branches_df, _BRANCH).select(*_MESSAGE, step), "chosen-steps"
    )

    large_trees_df = (
        edges_df.groupBy("tree_id")
        .count()
        .filter(F.col("count") > CROWDED_TREE_MESSAGES)
    )
    skewed_ids_df = broadcast_if_small(
        write_to_staging(large_trees_df.select("tree_id"), "crowded-trees")
    )
    # Union and aggregate instead of joining, which would first shuffle the texts by message.
    combined_df = content_df.unionByName(selected_steps_df, allowMissingColumns=True)
    grouped = (
        combined_df.join(skewed_ids_df, "tree_id", "anti")
        .repartition("tree_id")
        .groupBy(_MESSAGE)
    )
    regular_df = grouped.agg(
        turns_agg.alias("spoken"), F.collect_list("step").alias("steps")
    )

    skewed_steps_df = selected_steps_df.join(skewed_ids_df, "tree_id", "semi")
    skewed_content_df = (
        content_df.join(skewed_ids_df, "tree_id", "semi")
        .groupBy(_MESSAGE)
        .agg(turns_agg.alias("spoken"))
    )
    step_dfs = regular_df.withColumn("step", F.explode("steps")), Crowds.of(
        skewed_steps_df, *_MESSAGE
    ).join(skewed_steps_df, skewed_content_df, "step")
    turn_dfs = (
        df.select(*_MESSAGE, "step", F.posexplode("spoken").alias("place", "said"))
        for df in step_dfs
    )
    return [
        df.select(*_MESSAGE, "place", "said.role", "said.text", "step.*")
        for df in turn_dfs
    ]


def _rank_branches(steps_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Rank each tree's complete branches: those that reach a message with no parent, or an ID with no message."""
    scores_df = messages.select(
        *_MESSAGE, "parent_id", F.nanvl("score", F.lit(None)).alias("score")
    )
    # Use exact decimal sums so that ties do not depend on row order.
    mean_score = F.try_avg(F.col("score").try_cast("decimal(28, 9)")).cast("double")
    branches_df = (
        broadcast_or_salted_join(steps_df, scores_df, _MESSAGE, "leaf_id")
        .groupBy(_BRANCH)
        .agg(
            mean_score.alias("branch_score"),
            F.count("*").alias("length"),
            F.bool_or(F.col("parent_id").isNull()).alias("whole"),
        )
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc_nulls_last("branch_score"), F.desc("length"), "leaf_id"
    )
    rank = F.row_number().over(rank_window)
    return branches_df.filter("whole").select(
        *_BRANCH, rank.alias("branch_rank"), "branch_score"
    )


def _format(
    turns: DataFrame, template: ChatTemplate, trained_roles: Sequence[str]
) -> DataFrame:
    turn_window = Window.partitionBy(_BRANCH).orderBy(F.desc("height"), "place")
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    rendered_df = (
        turns.withColumn("body", template.escape(F.col("text")))
        .withColumn(
            "turn",
            F.concat(template.header(F.col("role")), "body", F.lit(template.turn_end)),
        )
        .withColumn(
            "end",
            (
                F.sum(F.length("turn")).over(cumulative_window) - len(template.turn_end)
            ).cast("int"),
        )
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    turn = F.struct(
        "end",
        "message_id",
        "turn",
        F.when(F.col("role").isin(*trained_roles), span).alias("loss"),
    )
    branch_cols = [*_BRANCH, "branch_rank", "branch_score"]
    return (
        rendered_df.groupBy(branch_cols)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            *branch_cols,
            F.col("turns.message_id").alias("path"),
            F.array_join("turns.turn", "").alias("formatted"),
            F.array_compact("turns.loss").alias("loss_spans"),
        )
    )
