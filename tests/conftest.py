from __future__ import annotations

import os
from pathlib import Path

import pytest

from earnmark import Settings
from earnmark.session import build_session
from tests.helpers import TEST_SESSION_CONF, write_dirty_copy
from tests.tangled_tables import write_fuzzed_tables
from tests.worked_month import ExampleMonth


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    return build_session("local[*]", TEST_SESSION_CONF | checkpoint_conf)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the test tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough(supplied, tmp_path_factory) -> str:
    """A copy of the supplied tables with extra nulls, duplicate rows and several hot keys."""
    return write_dirty_copy(supplied, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def tangled(tmp_path_factory) -> str:
    return write_fuzzed_tables(tmp_path_factory.mktemp("tangled"), seed=1)


@pytest.fixture(scope="session")
def worked(tmp_path_factory) -> str:
    return ExampleMonth().write(tmp_path_factory.mktemp("worked"))


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Default settings with an output directory that persists for the whole test."""
    return Settings(output=str(tmp_path / "output"))
