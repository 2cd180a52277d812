"""Test helpers and small synthetic corpora."""

import random
import re
from contextlib import contextmanager

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stepledger.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two words  ",
    "no\xa0break wide \x1c sep\x85next \u3000 line",
    "nul\x00 nul\x00\x00 nul ▁mark ▁",
    "Élan ÉLAN 🎵🎵 日本語のテキスト <s> </s> <|endoftext|>",
    "x" * 5_000 + " " + "é" * 700 + " " * 3_000 + "\n\nend",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words, vocabulary=50_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_corpus(spark, texts):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, or from texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING").coalesce(2)


def collect_records(df, sort_key=None):
    table = df.toArrow()
    return (table.sort_by(sort_key) if sort_key else table).to_pylist()


def read_stored_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def fragmented_execution(spark):
    """Use tiny Arrow batches and disable partition coalescing, so related rows are not co-located by chance."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return configured(spark, settings)


def without_skew_handling(spark):
    """Use 16 shuffle partitions and disable AQE and automatic broadcast joins, so Spark cannot mitigate skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    return configured(spark, settings)


def rows_per_task(df):
    return [
        row["count"]
        for row in collect_records(df.groupBy(F.spark_partition_id()).count())
    ]
