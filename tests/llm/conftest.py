import pytest

from stayledger.llm.bpe import Vocabulary
from stayledger.llm.queries import RANK_FILE, vocabulary_file


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(vocabulary_file(RANK_FILE))


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")
