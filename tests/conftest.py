import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from dewline.session import build_session
from dewline.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(root / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(root / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session options for the duration of one test."""
    original_conf = {}

    def set_option(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of every intermediate table written to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan(writer, *args, **kwargs):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    return plans


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
