"""Scratch space for intermediate results, on storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stepledger.sources.filesystem import Folder

_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("made_in_block")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under the shared folder that ``spark.checkpoint.dir`` points to."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch path and delete it on exit. Its data must not be read after the block.

    Many file systems delete a folder one file at a time, so subfolders are deleted in parallel.
    """
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        folder = Folder(spark, path)
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    Folder.remove,
                    [Folder(spark, f"{path}/{name}") for name in folder.names()],
                )
            )
        folder.remove()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives downstream queries column pruning and accurate size statistics,
    so Spark broadcasts the table only when it is actually small. The table is written to its own new
    folder, which is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    folder = Folder(spark, path)
    folder.remove_at_exit()
    _scoped_scratch_folders.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def keeping_last_table() -> Iterator[None]:
    """On exit, delete every table materialized in the block or function except the last, which is its result."""
    scratch_folders = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        _scoped_scratch_folders.get([]).extend(scratch_folders[-1:])
        for folder in scratch_folders[:-1]:
            folder.remove()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stepledger-"))
    return sc.getCheckpointDir()
