"""Test the pipeline stages in sequence, each on the output of the previous stage."""

from collections import Counter

import sentencepiece

import corpus_pipeline
from stepledger.llm import recipes
from stepledger.llm.tables import SCHEMAS, write_to_staging, get_tokenizer_path
from tests.llm.support import (
    random_text,
    collect_records,
    read_stored_records,
    words_of,
)
from tests.llm.test_substring_dedup import expected_deduplicated_words


def test_each_stage_filters_its_injected_defects(spark):
    clean_texts = {doc_id: random_text(doc_id, 200) for doc_id in range(40)}
    shared_passage = random_text(100, 55)
    injected_texts = {
        50: None,
        51: "spam " * 300,
        60: clean_texts[0],
        61: clean_texts[1].upper() + " and a little more",
        70: f"{random_text(70, 100)} {shared_passage}",
        71: f"{shared_passage} {random_text(71, 100)}",
        72: shared_passage,
    }
    rows = [
        (doc_id, text, "en", "src0" if doc_id > 1 else "src1", None)
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    docs_df = spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(2)
    stage_outputs = {}
    input_dtypes = docs_df.dtypes

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = write_to_staging(stage(spark, docs_df, ""), name)
        stage_outputs[name] = collect_records(docs_df, "doc_id")
        assert docs_df.dtypes == input_dtypes

    assert [row["doc_id"] for row in stage_outputs["quality_rules"]] == [
        *clean_texts,
        60,
        61,
        70,
        71,
        72,
    ]
    assert [row["doc_id"] for row in stage_outputs["near_duplicates"]] == [
        *clean_texts,
        70,
        71,
        72,
    ]
    assert {row["doc_id"]: row["text"] for row in stage_outputs["substring_dedup"]} == {
        **clean_texts,
        70: injected_texts[70],
        71: random_text(71, 100),
    }
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_outputs["substring_dedup"]
    )
    copy_counts = Counter(row["doc_id"] for row in stage_outputs["source_mixing"])
    assert copy_counts[0] == copy_counts[1] == 2 and 28 <= len(copy_counts) <= 34


def test_pipeline_outputs_encoded_texts_without_duplicate_passages(
    spark, folders, output
):
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(recipes.PIECE_MODEL)
    )
    originals = {
        doc["doc_id"]: doc["text"]
        for doc in read_stored_records(folders["small"], "documents")
    }

    corpus_pipeline.main([folders["small"], output])

    result = collect_records(spark.read.parquet(output), "doc_id")
    texts = {row["doc_id"]: model.decode(row["piece_ids"]) for row in result}
    assert 0.4 * len(originals) < len(texts) < 0.9 * len(originals)
    assert all(len(texts[row["doc_id"]]) == row["n_chars"] for row in result)
    assert sum(text == originals[doc_id] for doc_id, text in texts.items()) > 0.8 * len(
        texts
    )
    assert expected_deduplicated_words(texts.values(), 20) == [
        words_of(text) for text in texts.values()
    ]
