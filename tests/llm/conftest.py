import os
from pathlib import Path

import pytest

from tests.tables import TableStore


@pytest.fixture(scope="session")
def corpus() -> TableStore:
    return TableStore(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
