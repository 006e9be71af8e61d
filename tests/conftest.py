import os
import threading
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from gleanery.session import build_session
from tests.awkward_tables import build_edge_case_tables
from tests.support import JceCipher, Tables, get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def jce(spark):
    return JceCipher(spark)


@pytest.fixture(scope="session")
def sample():
    """Return the standard tables at a scale factor that covers every kind of data quality issue."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(jce, tmp_path_factory):
    """Return small handwritten tables in which each row covers an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables(jce))


@pytest.fixture(scope="session")
def empty(jce, tmp_path_factory):
    """Return tables that are all empty except for the key catalog."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {"key_catalog": build_edge_case_tables(jce)["key_catalog"]},
    )


@pytest.fixture(scope="session")
def all_tables(request, awkward, empty):
    """Return the sample tables, if available, followed by the edge-case and empty tables."""
    samples = (
        [request.getfixturevalue("sample")] if "TEST_DATA_DIR" in os.environ else []
    )
    return [*samples, awkward, empty]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic execution on large datasets."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def losing_shuffles(spark, many_partitions):
    """Unregister all shuffle output twice a second to force Spark to recompute stages."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(0.5):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()
