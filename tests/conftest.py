import os
from pathlib import Path

import pytest

from stayledger.session import local_session
from stayledger.sources.warehouse import Warehouse
from tests.markets import write_edge_case_market

# Tests run many code paths on small datasets, so the JVM's fast C1 compiler works best.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
    }
    session = local_session(8, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("odd-market"), seed=1)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
