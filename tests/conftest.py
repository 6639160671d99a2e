"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from ledgerferry.cli import get_folder_jobs
from ledgerferry.runtime import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import CLUSTER_LIKE_CONF, SCHEMAS, settings, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.01", False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    tables = generate_edge_case_tables()
    tables["converted_rows"] = [
        row for row in tables["dump_rows"] if row["side"] == "staging"
    ]
    for name, rows in tables.items():
        write_table(folder, name, rows[::2])
        write_table(folder, name, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


@pytest.fixture
def cluster_settings(spark) -> Iterator[None]:
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["sample", "awkward", "awkward without ANSI"])
def data_dir(request, spark) -> Iterator[str]:
    """Yield the sample data folder, or the edge-case folder with Spark config overrides."""
    overrides = {
        "awkward": CLUSTER_LIKE_CONF,
        "awkward without ANSI": {"spark.sql.ansi.enabled": "false"},
    }
    with settings(spark, overrides.get(request.param, {})):
        yield request.getfixturevalue(f"{request.param.split()[0]}_dir")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture(scope="module")
def finished_jobs() -> dict[tuple, Future]:
    return {}


@pytest.fixture
def run_job(spark, request, finished_jobs):
    """Provide a function that runs a job on a folder, for tests parametrized by `job_name`.

    A small job leaves most cores idle, so the first case runs all selected jobs concurrently
    and caches their results.
    """
    variant = request.node.callspec.params.get("data_dir")
    cases = [
        item for item in request.session.items if item.function is request.function
    ]

    def run(job_name: str, folder: str) -> pa.Table:
        def execute_job(name: str) -> pa.Table:
            return get_folder_jobs()[name](spark, folder).toArrow()

        if (variant, job_name) not in finished_jobs:
            with ThreadPoolExecutor(6) as pool:
                for name in {case.callspec.params["job_name"] for case in cases}:
                    finished_jobs[variant, name] = pool.submit(execute_job, name)
        return finished_jobs[variant, job_name].result()

    return run
