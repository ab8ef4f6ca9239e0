"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import pytest

from groundhum.session import build_session
from row_comparison import data_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, app="groundhum-tests")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
