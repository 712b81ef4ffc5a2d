"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_landing_tables
from tickloom.session import build_session

# Test jobs are too short to benefit from the JVM's optimising JIT compiler.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone other than UTC or the exchange's to expose time-zone-dependent results.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": QUICK_START_JVM,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample landing tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small landing tables full of edge cases and return their directory."""
    return write_landing_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def start_all(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[..., dict[object, Future]]]:
    """Yield a function that submits `task(case)` for each `case` in the module's selected tests.

    Query planning dominates small Spark jobs, so running them concurrently saves minutes.
    """
    items = (item for item in request.session.items if item.path == request.path)
    param_sets = (item.callspec.params for item in items if hasattr(item, "callspec"))
    cases = dict.fromkeys(params["case"] for params in param_sets if "case" in params)
    pool = ThreadPoolExecutor(max_workers=6)
    yield lambda task: {case: pool.submit(task, case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def tiny_batches(configure: Callable[[str, object], None]) -> None:
    """Use tiny Arrow batches so that Python tasks must carry state across batch boundaries."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
