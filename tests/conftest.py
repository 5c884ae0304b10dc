import os
import shutil
import tempfile

import pytest
from pyspark.sql import SparkSession

from turnstile.session import RECOMMENDED_CONF


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copies of the tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="turnstile-tests-")
    builder = (SparkSession.builder.master("local[*]")
               .appName("turnstile-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", scratch))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    shutil.rmtree(scratch, ignore_errors=True)


@pytest.fixture(scope="session")
def shuffled_bytes():
    """A function that runs a query and returns how many bytes of rows it shuffled."""
    def of(node) -> int:
        if hasattr(node, "plan") and node.nodeName().endswith("QueryStage"):
            return of(node.plan())
        if node.nodeName() == "AdaptiveSparkPlan":
            return of(node.executedPlan())
        size = node.metrics().get("dataSize")
        own = size.get().value() if node.nodeName() == "Exchange" and size.isDefined() else 0
        children = node.children()
        return own + sum(of(children.apply(i)) for i in range(children.size()))

    def run(df) -> int:
        df.collect()
        return of(df._jdf.queryExecution().executedPlan())
    return run
