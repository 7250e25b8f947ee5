"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os

import pytest

from courierlens.session import build_session


def data_dir(scale: str) -> str:
    """A folder of source tables below TEST_DATA_DIR: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'.

    The small copy with NULLs, repeats and conflicting keys ('odd') is optional; tests that use it are skipped
    when it is absent.
    """
    root = os.environ["TEST_DATA_DIR"]
    folder = f"{root.rstrip('/')}/{scale}"
    if scale == "odd" and not os.path.isdir(folder):
        pytest.skip("no odd-data folder below TEST_DATA_DIR")
    return folder


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="courierlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
