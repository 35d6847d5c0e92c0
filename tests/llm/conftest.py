import os

import pytest

from logwright.llm.plans import PIECE_MODEL
from tests.support import CLUSTER_LIKE_SETTINGS, settings


@pytest.fixture
def like_a_cluster(spark):
    """Simulate a cluster with multiple tasks, small Arrow batches and optional broadcasts disabled."""
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
