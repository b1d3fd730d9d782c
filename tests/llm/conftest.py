import os

import pytest

from pledgemill.llm.tables import BYTE_BPE_FILE, resolve_tokenizer_path
from tests.support.frames import settings


@pytest.fixture(scope="session")
def tokenizers_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of the tokenizer files.")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def byte_bpe(tokenizers_folder):
    return resolve_tokenizer_path(BYTE_BPE_FILE, tokenizers_folder)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so that small shuffles keep all eight partitions, like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
