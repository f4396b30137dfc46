import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cardwarden.plans.catalog import PLANS
from cardwarden.session import build_session
from cardwarden.warehouse.store import TableStore
from tests.support.awkward_bank import generate_edge_case_tables
from tests.support.tables import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        # Use a time zone with DST to expose timestamp conversions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Keep even tiny datasets split across several partitions, as a large table would be.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def data_dir(request, folder):
    return request.getfixturevalue(folder)


@pytest.fixture(scope="session")
def running_plans(request, spark, awkward_dir):
    """Submit the plans of all selected tests to a thread pool, since on small data they spend most of their time waiting.

    The edge-case dataset runs with automatic broadcast joins disabled to exercise the salted joins.
    """
    default_session = spark.newSession()
    no_broadcast_session = spark.newSession()
    default_session.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def run_plan(plan, data_dir):
        return PLANS[plan](
            no_broadcast_session if data_dir == awkward_dir else default_session,
            data_dir,
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    unique_runs = dict.fromkeys(
        (case["plan"], request.getfixturevalue(case["folder"])) for case in cases
    )
    pool = ThreadPoolExecutor(6)
    yield {key: pool.submit(run_plan, *key) for key in unique_runs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_plans, plan, data_dir):
    """Return a plan's output as an Arrow table, for tests decorated with ``parametrize_plans``."""
    return running_plans[plan, data_dir].result()


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))
