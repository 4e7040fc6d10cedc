"""Fixtures for the text corpus operators."""

import pytest

from trialframe.llm.blocks import BLOCK_BYTES_CONF, FAN_OUT_CONF
from trialframe.llm.bpe import ByteLevelBpe
from trialframe.llm.licenses import train_classifier
from trialframe.sources.tables import read_table


@pytest.fixture
def small_blocks(configure, at_scale) -> None:
    """Lower the block size and fan-out so a small corpus spans many blocks and needs relays."""
    configure({BLOCK_BYTES_CONF: 8_000, FAN_OUT_CONF: 5})


@pytest.fixture(scope="session")
def vocabulary() -> ByteLevelBpe:
    return ByteLevelBpe.load()


@pytest.fixture(scope="session")
def license_classifier(spark, sample_dir):
    return train_classifier(read_table(spark, sample_dir, "documents"))
