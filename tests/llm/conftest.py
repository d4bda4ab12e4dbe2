import os

import pytest

from cartlake.llm.queries import load_production_ranks


@pytest.fixture(scope="session")
def corpus():
    """Return the directory of a sample corpus with 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def ranks():
    return load_production_ranks()
