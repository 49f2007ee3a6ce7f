import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("logsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Tests only: a private scratch folder stands in for shared storage.
        folder = tempfile.mkdtemp(prefix="logsift-ckpt-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def table_folder(data_dir: str, name: str) -> str:
    """A table folder under the test data folder; skips the test if it is absent."""
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    return folder


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
