"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.session import build_session
from tests.sizes import plans_for_large_tables
from tests.tables import make_edge_case_tables, with_all_null_columns, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with DST. Results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Path to a sample dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to small tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def hollow_dir(tmp_path_factory):
    """Path to edge-case tables with many all-null columns."""
    return write_tables(
        tmp_path_factory.mktemp("hollow"),
        **with_all_null_columns(make_edge_case_tables(seed=2)),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def frame(spark):
    """Factory that builds a DataFrame of known size from tuples or single-column values."""

    def build(rows, ddl):
        schema = StructType.fromDDL(ddl)
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        records = [dict(zip(schema.names, row)) for row in tuples]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return build


@pytest.fixture(scope="session")
def evaluate(frame):
    """Helper that applies a column function to values and returns the results in input order."""

    def apply(function, values, value_type="string"):
        df = frame(list(enumerate(values)), f"n int, value {value_type}")
        return [
            result for _, result in sorted(df.select("n", function("value")).collect())
        ]

    return apply


@pytest.fixture
def as_if_large(spark):
    """Run a test with the query plans used for large inputs."""
    with plans_for_large_tables(spark):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Parametrize a test over the query plans for small and large inputs."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
