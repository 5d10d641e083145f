import os
from pathlib import Path

import pytest

from afterdeal.session import build_session
from tests.portfolios import make_edge_case_tables, write_portfolio
from tests.support import as_if_large


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            # Results must not depend on the time zone, so run the tests in an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # Small pages, fewer files and less JIT compilation speed up the many tiny test jobs.
            "spark.buffer.pageSize": "1m",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m "
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:MetaspaceSize=400m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark):
    with as_if_large(spark):
        yield spark


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_portfolio(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_portfolio(tmp_path_factory.mktemp("empty"))
