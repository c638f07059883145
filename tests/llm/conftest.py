import pytest

from pitchcast.llm.byte_bpe import ByteBpe


@pytest.fixture(scope="session")
def vocabulary():
    return ByteBpe.load()
