import os
from pathlib import Path

import pytest

from claimstar.runtime.session import build_session
from claimstar.sources.store import TableStore
from tests.odd_source import write_edge_case_source


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession tuned for many short jobs on small datasets."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:MetaspaceSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_source(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session", params=["sample", "odd"])
def source_dir(request) -> str:
    """Parametrize tests over the realistic sample tables and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
