import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dialbook.session import session_builder
from dialbook.sources.schemas import SCHEMAS
from tests.messy import write_messy_tables
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:+UseParallelGC -Dderby.stream.error.file={tmp_dir}/derby.log"
    session = (
        session_builder("dialbook-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    """A folder of small generated tables with many nulls, ties, duplicates and edge cases."""
    folder = tmp_path_factory.mktemp("messy")
    write_messy_tables(folder, seed=1)
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def frames(spark, messy_folder):
    """The messy tables as a dict of DataFrames that a test can modify."""
    reader = spark.read
    return {
        name: reader.schema(schema.ddl).parquet(f"{messy_folder}/{name}.parquet")
        for name, schema in SCHEMAS.items()
    }


@pytest.fixture(params=["sf0.01", "messy"])
def folder(request, data_root, messy_folder):
    """The source table folder, parametrized over the sample and messy datasets."""
    return messy_folder if request.param == "messy" else str(data_root / request.param)
