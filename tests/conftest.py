import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from quaystar.operators.joins import HOT_KEYS_SETTING, HOT_ROWS_SETTING
from quaystar.runtime import create_scratch_namespace, unique_name
from quaystar.sinks.database import Database
from quaystar.sinks.export import ExportTarget
from quaystar.sinks.store import SESSION_CATALOG, Store
from tests.awkward import generate_edge_case_tables
from tests.plan_rules import assert_distributed
from tests.shop import SHOP_EXTRACTS
from tests.support import write_tables

# Force small inputs through the large-scale code paths: disable automatic broadcast joins and
# partition coalescing, and make the number of hot keys exceed the broadcast limit.
LARGE_SCALE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_ROWS_SETTING: "2",
    HOT_KEYS_SETTING: "3",
}
# The optimising JIT compiler is not worth its cost on tiny inputs, and Derby needs no log file.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-Dderby.stream.error.method=java.io.Writer.nullWriter"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force the large-scale code paths and assert that each Parquet write has a distributed plan."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_distributed(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
    for name, value in LARGE_SCALE.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_SCALE:
        spark.conf.unset(name)


@pytest.fixture
def store(spark):
    return Store.scratch(spark)


@pytest.fixture
def dataset(spark):
    return ExportTarget(
        spark, SESSION_CATALOG, create_scratch_namespace(spark, "export")
    )


@pytest.fixture
def database():
    """Return an in-memory Derby database embedded in the test process."""
    return Database(
        f"jdbc:derby:memory:{unique_name('test')};create=true", connections=2
    )


@pytest.fixture
def shop_folder(tmp_path):
    """Write the five CSV extracts of a small shop and return their folder."""
    for name, text in SHOP_EXTRACTS.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    return tmp_path


@pytest.fixture(scope="session")
def sample_folder():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_extracts(sample_folder):
    return str(sample_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_extracts(sample_folder):
    return str(sample_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_extracts(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_extracts(tmp_path_factory):
    tables = {
        name: table.slice(0, 0) for name, table in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["small", "awkward", "empty"])
def any_extracts(request):
    """Run a test on sample, edge-case (using the large-scale code paths) and empty extracts."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_extracts")
