"""Test every operator and stage on empty input and with extra columns that collide with internal column names."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import corpus_pipeline
from stepledger import llm
from stepledger.llm import jaccard_join, mixing, quality_classifier, recipes
from stepledger.llm.main_text import extract_main_text
from stepledger.llm.neighbours import nearest_neighbours
from stepledger.llm.piece_sampling import PieceSampler
from stepledger.llm.repetition import judge_repetition
from stepledger.llm.reply_trees import format_best_branches, format_conversations
from stepledger.llm.substring_dedup import remove_repeats
from stepledger.llm.tables import SCHEMAS, get_tokenizer_path
from stepledger.llm.token_counts import TokenCounter
from tests.llm.support import random_text
from tests.support import sorted_rows

PACKAGE_SOURCE = "".join(
    path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
)
INTERNAL_COLUMN_NAMES = {
    *re.findall(r'(?:alias|withColumn)\("(\w+)"', PACKAGE_SOURCE),
    *re.findall(r"(\w+) (?:BIGINT|ARRAY|INT)\b", PACKAGE_SOURCE),
}


def count_tokens(table):
    counter = TokenCounter(get_tokenizer_path(recipes.BYTE_VOCABULARY))
    return counter.apply_edits(counter.index(table))


def encode_and_decode(table):
    sampler = PieceSampler(get_tokenizer_path(recipes.PIECE_MODEL))
    return sampler.decode(sampler.encode(table))


OPERATORS = {
    "remove_repeats": remove_repeats,
    "format_best_branches": format_best_branches,
    "format_conversations": format_conversations,
    "nearest_neighbours": lambda table: nearest_neighbours(table, table),
    "judge_repetition": judge_repetition,
    "mix": lambda table: mixing.mix(table, recipes.build_training_recipe()),
    "drop_near_duplicates": jaccard_join.drop_near_duplicates,
    "extract_main_text": extract_main_text,
    "encode_and_decode": encode_and_decode,
    "count_tokens": count_tokens,
    "classify": lambda table: quality_classifier.train_quality_model(
        table, table
    ).score(table),
    **{
        name: lambda table, stage=stage: stage(table.sparkSession, table, "")
        for name, stage in corpus_pipeline.STAGES
    },
}


@pytest.fixture(scope="module")
def table(spark):
    """Return a DataFrame with every operator's input columns, including a duplicate row and a row of nulls."""
    docs = [
        (doc_id, random_text(doc_id % 2, 60), "en", "src0", 1)
        for doc_id in (0, 1, 2, 2)
    ] + [(None,) * 5]
    id_exprs = [
        f"doc_id AS {name}"
        for name in (
            "vec_id",
            "conv_id",
            "turn",
            "tree_id",
            "message_id",
            "quality",
            "score",
        )
    ]
    return (
        spark.createDataFrame(docs, SCHEMAS["documents"])
        .coalesce(1)
        .selectExpr(
            "*",
            *id_exprs,
            "-1 - doc_id AS parent_id",
            "lang AS role",
            "text AS html",
            "array(1f, doc_id) AS embedding",
        )
        .selectExpr(
            "*",
            "array(struct(doc_id AS start, 5 AS end, lang AS replacement)) AS edits",
        )
    )


@pytest.fixture(scope="module")
def results(table):
    """Yield futures for every operator's results, run concurrently because each mostly waits on Spark."""
    extra_columns = sorted(INTERNAL_COLUMN_NAMES - {*table.columns, "AS"}) + [
        "cleared",
        "owned",
        "column_0",
        "dotted.name",
    ]
    wide_df = table.selectExpr(
        "*", *(f"'extra' AS `{column}`" for column in extra_columns)
    )

    def run_operator(name, df):
        return OPERATORS[name](df).toArrow()

    with ThreadPoolExecutor(6) as pool:
        inputs = table, wide_df, table.filter("doc_id < 0")
        yield {
            name: [pool.submit(run_operator, name, df) for df in inputs]
            for name in OPERATORS
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_ignores_extra_columns_and_handles_empty_input(results, name):
    baseline, with_extras, empty = (future.result() for future in results[name])

    def normalize_rows(result):
        return sorted(map(str, result.select(baseline.column_names).to_pylist()))

    assert normalize_rows(with_extras) == normalize_rows(baseline) != []
    assert {
        value
        for row in sorted_rows(with_extras.drop_columns(baseline.column_names))
        for value in row
    } <= {"extra"}
    assert empty.column_names == baseline.column_names and not len(empty)
