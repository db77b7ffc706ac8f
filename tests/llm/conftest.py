import os
from pathlib import Path

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from topicmill.operators import joins

settings.register_profile("repeatable", deadline=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def labelled_dir(sample_dir) -> str:
    """Return a sample data directory with enough labels to train a model."""
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def tokenizer():
    """Return a function that loads a tokenizer file from TOKENIZER_DIR."""
    return lambda filename: Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )


@pytest.fixture
def without_broadcasts(configured, monkeypatch):
    """Disable broadcast joins so that joins are planned as they would be for a large corpus."""
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
