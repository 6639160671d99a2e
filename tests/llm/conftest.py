"""Fixtures for corpus tests, which run on multiple partitions without automatic broadcast joins."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(autouse=True)
def as_on_a_cluster(cluster_settings) -> None:
    return cluster_settings


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
