import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest

from jobsieve.queries import all_queries
from jobsieve.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_tables

# Disable auto-broadcast joins and partition coalescing so small inputs are planned like large ones.
MANY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

# The datasets that every query runs on, mapped to their Spark config overrides.
DATASETS = {
    "sample": {},
    "awkward": {
        **MANY_PARTITIONS_CONF,
        "spark.sql.session.timeZone": "Pacific/Chatham",
    },
    "empty": {},
}


class Result(NamedTuple):
    columns: list[str]
    rows: list


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test inputs are too small to justify full JIT optimization or detailed plan output.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.ui.explainMode": "simple",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.jobsieve.buckets": "3",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
        }
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config until the end of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    settings(MANY_PARTITIONS_CONF)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dirs(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=list(DATASETS))
def dataset(request):
    return request.param


@pytest.fixture
def data_dir(data_dirs, dataset):
    return data_dirs[dataset]


@pytest.fixture(scope="session")
def finished_queries(request, spark, data_dirs):
    """Run the queries needed by the selected tests concurrently, each in its own session."""

    def run_query(dataset, name):
        session = spark.newSession()
        for key, value in DATASETS[dataset].items():
            session.conf.set(key, value)
        df = all_queries()[name](session, data_dirs[dataset])
        return Result(df.columns, df.collect())

    tests = request.session.items
    cases = [test.callspec.params for test in tests if "result" in test.fixturenames]
    unique_cases = sorted(
        {(case["dataset"], case["name"]) for case in cases}, reverse=True
    )
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_query, *case) for case in unique_cases}


@pytest.fixture
def result(finished_queries, dataset, name):
    """Return the dataset's result for the query named in ``@parametrize_queries``."""
    return finished_queries[dataset, name].result()
