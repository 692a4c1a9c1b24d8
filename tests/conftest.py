"""Shared fixtures: one local Spark session and the folder of sample tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table sets; tests read the smallest one.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from wildrange.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="wildrange-tests")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="wildrange-test-")
