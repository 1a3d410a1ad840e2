"""Shared fixtures: a session-scoped SparkSession and the results of the reports under test."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from lotline.runtime import RECOMMENDED_SETTINGS
from tests.support.jts import Jts

pytest.register_assert_rewrite("tests.support.compare")

_CONCURRENT_REPORTS = 2


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that reports are checked on",
    )


def pytest_collection_modifyitems(items):
    """Run report tests last, so that reports are computed in the background during the other tests."""
    items.sort(key=lambda item: "report" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = RECOMMENDED_SETTINGS | {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[8]")
        .appName("lotline-tests")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def jts(spark):
    return Jts(spark)


@pytest.fixture(scope="session", autouse=True)
def running_reports(request):
    """Submit the reports that the selected tests need. Each leaves most cores idle, so they run concurrently."""
    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    queries = dict.fromkeys(
        spec.params["report"] for spec in callspecs if spec and "report" in spec.params
    )
    query_args = (
        [request.getfixturevalue(name) for name in ("spark", "data_dir")]
        if queries
        else []
    )
    pool = ThreadPoolExecutor(_CONCURRENT_REPORTS)
    yield {
        query: pool.submit(lambda query_fn: query_fn(*query_args).toArrow(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def report(request, running_reports):
    """Return the Arrow result of the report selected by the test's ``parametrize_reports`` marker."""
    return running_reports[request.param].result()
