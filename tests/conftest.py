"""Shared pytest fixtures: the Spark session, test datasets and failure injection."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from stepledger.session import build_local_session
from stepledger.sources.filesystem import Folder
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return dataset directories by name: generated samples, edge-case tables and empty tables."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "tiny": str(samples_dir / "sf0.001"),
        "small": str(samples_dir / "sf0.01"),
        "medium": str(samples_dir / "sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stopping():
    """Simulate a job failure just before a commit to the named tables, or just after it if ``after`` is set."""

    @contextmanager
    def inject_failure(*tables, after=False):
        original_create_text = Folder.create_text

        def create_text_or_fail(folder, name, text):
            is_target_table = folder.uri().split("/")[-2] in tables
            if after or not is_target_table:
                original_create_text(folder, name, text)
            if is_target_table:
                raise InterruptedError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", create_text_or_fail)
            yield

    return inject_failure
