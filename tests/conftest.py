"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and the small ``odd`` copy beside them, when present).
"""

from __future__ import annotations

import os
import pathlib
import tempfile

import pytest

from mailgraph.session import local_session


def data_root() -> pathlib.Path:
    return pathlib.Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="mailgraph-tests")
    # A fresh private work folder for lineage cuts in this test run.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mailgraph-test-work-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = data_root().parent / "odd"
    if not odd.exists():
        odd = data_root() / "odd"
    if not odd.exists():
        pytest.skip("no odd table folder next to the scale folders")
    return str(odd)
