import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from vitrine.session import build_session

    work = tempfile.mkdtemp(prefix="vitrine-tests-")
    session = build_session(
        "local[4]",
        spark__sql__shuffle__partitions="4",
        spark__checkpoint__dir=f"{work}/checkpoints",
        vitrine__work__dir=f"{work}/work",
        spark__driver__memory="4g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder():
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def medium_folder():
    return f"{data_dir()}/sf0.01"
