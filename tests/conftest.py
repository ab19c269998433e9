"""Shared fixtures: one local Spark session and the sample table folders.

The folder that holds the sample scales (sf0.001, sf0.01, sf0.1) and the small
``odd`` copy with nulls and repeats comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from fleetlens.session import build_session  # noqa: E402


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4)
    yield session
    session.stop()
