"""Shared fixtures: one local session and small DataFrame builders."""

from __future__ import annotations

import os
import tempfile

import pytest

from atelier.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="atelier-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            spark__checkpoint__dir=f"{root}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return base


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="atelier-run-")


def items_df(spark, rows):
    """Items from ``{item_id: {feature: value}}``."""
    data = [(int(i), {k: float(v) for k, v in f.items()}) for i, f in rows.items()]
    return spark.createDataFrame(data, "item_id long, features map<string,double>")


def ratings_df(spark, rows):
    return spark.createDataFrame(rows, "user_id long, item_id long, rating int")
