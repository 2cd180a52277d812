"""From raw documents to token ids for training: filter, de-duplicate twice, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return exactly the ``documents`` columns, so extra columns are dropped. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepledger.llm import jaccard_join, mixing, recipes, substring_dedup
from stepledger.llm.piece_sampling import PieceSampler
from stepledger.llm.repetition import judge_repetition
from stepledger.llm.tables import (
    get_column_names,
    read_table,
    write_to_staging,
    get_tokenizer_path,
)
from stepledger.session import build_session, build_local_session
from stepledger.sources.workspace import keeping_last_table

DOCUMENT_COLUMNS = get_column_names("documents")


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the row-level quality rules, including those with null or empty text."""
    return judge_repetition(docs).filter("kept").select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Rows that share an id are deduplicated to one. Rows with a null id or no words are all kept.
    """
    return jaccard_join.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS),
        jaccard_join.SimilarityConfig(width=5, threshold=0.8),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 20 or more words that already occurred earlier, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Documents that had no words pass through unchanged.
    """
    deduped_df = substring_dedup.remove_repeats(
        docs.select(DOCUMENT_COLUMNS), window=20
    )
    remaining_df = deduped_df.filter("n_removed < n_words OR n_words = 0")
    return remaining_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. Documents from small sources may appear twice; null names form their own groups."""
    return mixing.mix(
        docs.select(DOCUMENT_COLUMNS), recipes.build_training_recipe()
    ).select(DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with sampled piece ids, seeded by ``doc_id``. Null text gives null; empty text, an empty array."""
    encoded_df = PieceSampler(get_tokenizer_path(recipes.PIECE_MODEL)).encode(
        docs.select(DOCUMENT_COLUMNS)
    )
    return encoded_df.drop("text")


STAGES = [
    ("quality_rules", drop_repetitive),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("piece_encoding", encode_pieces),
]


@keeping_last_table()
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared staging directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = write_to_staging(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    options = parser.parse_args(argv)
    spark = build_local_session(options.local) if options.local else build_session()
    run(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
