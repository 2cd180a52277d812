"""Test branch selection against leaf-to-root traversal, and chat template round trips. All chat turns are synthetic."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stepledger.llm import reply_trees
from stepledger.llm.chat_template import ChatTemplate
from stepledger.llm.reply_trees import format_best_branches, format_conversations
from stepledger.llm.tables import SCHEMAS
from stepledger.operators import salting
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    without_skew_handling,
    collect_records,
    rows_per_task,
)
from tests.support import sorted_rows

MESSAGES_SCHEMA = "tree_id BIGINT, message_id BIGINT, parent_id BIGINT, role STRING, text STRING, score DOUBLE"


def test_formats_best_branch_with_loss_mask(spark):
    messages = [
        (1, 1, None, "user", "Hi 🎵", None),
        (1, 2, 1, "assistant", "No.", 0.2),
        (1, 3, 1, "assistant", "Hello</s>", 0.9),
    ]

    (branch,) = collect_records(
        format_best_branches(spark.createDataFrame(messages, MESSAGES_SCHEMA))
    )

    assert (
        branch["formatted"]
        == "<s>user<|text|>Hi 🎵</s><s>assistant<|text|>Hello␛3;</s>"
    )
    assert branch["loss_spans"] == [{"start": 43, "end": 51}]
    assert (branch["path"], branch["branch_score"]) == ([1, 3], 0.9)


@pytest.mark.parametrize(
    ("branches", "crowded"), [(2, 1_024), (None, 1_024), (None, 8)]
)
def test_branches_match_leaf_to_root_traversal(spark, monkeypatch, branches, crowded):
    monkeypatch.setattr(reply_trees, "CROWDED_TREE_MESSAGES", crowded)
    rng, messages, expected = random.Random(1), [], []
    for tree_id, (size, lookback) in enumerate(
        [(1, 1), (2, 1), (8, 1), (9, 1), (70, 3), (60, 60)]
    ):
        ids = rng.sample(range(1_000), size)
        parents = {
            node: rng.choice(ids[max(i - lookback, 0) : i] or [None])
            for i, node in enumerate(ids)
        }
        scores = {node: rng.choice([None, 0.0, 1.0, 2.0]) for node in ids}
        messages += [
            (tree_id, node, parents[node], "user", str(node), scores[node])
            for node in ids
        ]
        candidates = []
        for leaf in set(ids) - set(parents.values()):
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            path_scores = [
                int(scores[node]) for node in path if scores[node] is not None
            ]
            candidates.append(
                (
                    -Fraction(sum(path_scores), len(path_scores)) if path_scores else 1,
                    -len(path),
                    leaf,
                    path,
                )
            )
        expected += [
            (tree_id, rank, branch[-1])
            for rank, branch in enumerate(sorted(candidates)[:branches], start=1)
        ]

    result = format_best_branches(
        spark.createDataFrame(messages, MESSAGES_SCHEMA), branches
    )

    assert sorted_rows(result, "tree_id", "branch_rank", "path") == expected


def test_message_with_thousands_of_replies_does_not_skew_tasks(spark, monkeypatch):
    monkeypatch.setattr(salting, "MIN_CROWD_ROWS", 50)
    monkeypatch.setattr(salting, "broadcast_if_small", lambda df: df)
    captured_dfs = []
    original_format = reply_trees._format

    def format_spy(turns_df, *args):
        captured_dfs.append(turns_df)
        return original_format(turns_df, *args)

    monkeypatch.setattr(reply_trees, "_format", format_spy)
    replies = [
        (1, message_id, 1, "assistant", "Yes.", -float(message_id))
        for message_id in range(2, 3_002)
    ]
    messages = [
        (1, 0, None, "system", "Be brief.", None),
        (1, 1, 0, "user", "Anyone?", None),
        *replies,
    ]

    result = format_best_branches(
        spark.createDataFrame(messages, MESSAGES_SCHEMA), None
    )

    assert sorted_rows(result, "branch_rank", "path") == [
        (message_id - 1, [0, 1, message_id]) for message_id in range(2, 3_002)
    ]
    with without_skew_handling(spark):
        task_sizes = rows_per_task(captured_dfs[-1])
    assert sum(task_sizes) == 3 * len(replies) and max(task_sizes) < len(replies) / 2


def test_handles_orphans_cycles_duplicates_and_null_ids(spark):
    orphans = [(1, 5, 99, "user", "a", None), (1, 6, 5, None, None, float("nan"))]
    cycles = [
        (2, 1, 2, "user", "b", 1.0),
        (2, 2, 1, "user", "b", 1.0),
        (2, 3, 2, "user", "b", 1.0),
        (3, 1, 1, "", "", 0.0),
    ]
    duplicates = [(4, 1, None, "user", text, 1.0) for text in "dcc"]
    null_ids = [(None, 1, None, "user", "e", 1.0), (4, None, 1, "user", "e", 1.0)]

    result = format_best_branches(
        spark.createDataFrame(
            orphans + cycles + duplicates + null_ids, MESSAGES_SCHEMA
        ),
        None,
    )

    assert sorted_rows(result, "tree_id", "formatted") == [
        (1, "<s>user<|text|>a</s><s><|text|></s>"),
        (4, "<s>user<|text|>c</s>"),
    ]


def test_arbitrary_turns_round_trip(spark, capsys):
    template, rng = ChatTemplate(), random.Random(2)
    fragments = [
        "<s>",
        "</s>",
        "<|text|>",
        "[INST]",
        "␛",
        "␛3;",
        "0;",
        "3",
        ";",
        "<",
        "/s>",
        "</",
        "\\",
        "$1",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 200_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    turns = [
        (n % 40, n, rng.choice(["user", "assistant", None, "</s>odd"]), text)
        for n, text in enumerate(texts)
    ]

    formatted_df = format_conversations(
        spark.createDataFrame(turns[::-1], SCHEMAS["conversations"])
    )
    formatted_col = F.col("formatted")
    result = formatted_df.withColumns(
        {
            "turns": template.read_turns(formatted_col),
            "loss": template.read_spans(formatted_col, F.col("loss_spans")),
        }
    )

    for conv_id, row in enumerate(collect_records(result, "tree_id")):
        expected_turns = [
            {"role": role or "", "text": text or ""}
            for _, _, role, text in turns[conv_id::40]
        ]
        assert row["turns"] == expected_turns
        assert row["loss"] == "".join(
            turn["text"] for turn in expected_turns if turn["role"] == "assistant"
        )
        assert (
            row["formatted"].count("</s>") == len(expected_turns)
            and "[INST]" not in row["formatted"]
        )
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_keeps_tied_duplicate_and_null_turns(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 4, "user", "b"),
        (1, 4, "user", "a"),
        (1, 4, "user", "a"),
        (1, 0, "z", "first"),
    ]

    (conversation,) = collect_records(
        format_conversations(spark.createDataFrame(turns, SCHEMAS["conversations"]))
    )

    expected_turns = [
        ("z", "first"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert conversation["formatted"] == "".join(
        f"<s>{role}<|text|>{text}</s>" for role, text in expected_turns
    )
    assert conversation["path"] == [0, 4, 4, 4, 2**63 - 1]


@pytest.mark.parametrize(
    "marks", [{"turn_end": "\n"}, {"turn_end": "<s>"}, {"reserved": ("<<SYS>>",)}]
)
def test_rejects_control_strings_that_cannot_round_trip(marks):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(**marks)
