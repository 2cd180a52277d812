"""Helpers for corpus tables, staging tables and tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepledger.sources.workspace import materialize

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, quality INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the columns listed in ``SCHEMAS`` from ``<data_dir>/<table_name>.parquet``, keeping the stored types."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(
        get_column_names(table_name)
    )


def get_column_names(table_name: str) -> list[str]:
    """Return the column names of a corpus table."""
    return [column.split()[0] for column in SCHEMAS[table_name].split(", ")]


def write_to_staging(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in the shared directory and let Spark clean up the upstream shuffle files.

    A multi-step job then needs disk space only for its largest step, not for all steps combined. If the
    session already configures shuffle file cleanup, that setting is respected.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        return materialize(df, purpose)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_KEY)


def get_unique_doc_ids(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` values that occur in exactly one row."""
    return (
        docs.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .filter("rows = 1")
        .select("doc_id")
    )


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
