from __future__ import annotations

import pytest

from matinee.sources.dataset import Dataset
from matinee.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset
from tests.support import data_dir, open_duckdb, create_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_test_session(str(tmp_path_factory.mktemp("spark")))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(dataset_dir)
    return Dataset(spark, str(dataset_dir))


@pytest.fixture(scope="session", params=["awkward", "sf0.01"])
def data(request, spark, awkward):
    """Parametrize tests over the handwritten edge-case dataset and a generated dataset."""
    return (
        awkward
        if request.param == "awkward"
        else Dataset(spark, data_dir(request.param))
    )


@pytest.fixture(scope="session")
def sql(data):
    """Return a DuckDB connection with the tables of `data` registered as views."""
    return open_duckdb(data.folder)
