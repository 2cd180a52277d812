"""Queries that apply the corpus operators to whole tables. Each query takes ``(spark, data_dir)``.

Each ``*_SQL`` constant is a naive reference implementation of its query in DuckDB SQL.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepledger.llm import (
    jaccard_join,
    mixing,
    quality_classifier,
    recipes,
    substring_dedup,
)
from stepledger.llm.main_text import extract_main_text
from stepledger.llm.neighbours import nearest_neighbours
from stepledger.llm.piece_sampling import PieceSampler
from stepledger.llm.repetition import judge_repetition
from stepledger.llm.tables import read_table, get_tokenizer_path

_WORDS_SQL = r"""regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"""

DEDUPLICATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
passages AS (
    SELECT doc_id, place AS start,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM placed),
repeats AS (
    SELECT doc_id, start FROM passages WHERE len(passage) = 20
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE
lowered AS (SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
starts AS (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS start FROM texts WHERE len(words) > 0),
shingles AS (SELECT DISTINCT doc_id, array_to_string(words[start:start + 2], ' ') AS shingle FROM starts),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM sized one JOIN sized other USING (shingle)
    GROUP BY ALL HAVING 100 * count(*) >= 90 * (min(one.n_shingles + other.n_shingles) - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM texts
    UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and a hash of its remaining text."""
    deduped_df = substring_dedup.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.fillna("").select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 of all vectors by inner product, for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metrics_df = judge_repetition(read_table(spark, data_dir, "documents"))
    return metrics_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "longest_repeat",
        "n_covered_words",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, with one row per document for each epoch that includes it."""
    return mixing.mix(
        read_table(spark, data_dir, "documents"), recipes.build_training_recipe()
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.9 on three-word shingles."""
    config = jaccard_join.SimilarityConfig(width=3, threshold=0.9)
    return jaccard_join.similarity_components(
        read_table(spark, data_dir, "documents"), config
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and flag whether it round-trips losslessly."""
    sampler = PieceSampler(get_tokenizer_path(recipes.PIECE_MODEL))
    decoded_df = sampler.decode(
        sampler.encode(read_table(spark, data_dir, "documents")), output="decoded"
    )
    return decoded_df.selectExpr(
        "doc_id", "n_pieces", "piece_ids", "decoded <=> text AS lossless"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of a 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_classifier.train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
