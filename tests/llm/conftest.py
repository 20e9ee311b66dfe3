from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from bordereau.llm.corpus import read_tokenizer
from bordereau.llm.queries import WORD_TOKENIZER
from tests.llm.support import write_corpus


@pytest.fixture(scope="session")
def sample(sample_folder: Path) -> str:
    return str(sample_folder / "sf0.01")


@pytest.fixture
def corpus(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows as corpus tables and returns their folder. Omitted tables are empty."""
    return lambda *documents, **tables: write_corpus(
        tmp_path_factory.mktemp("corpus"), *documents, **tables
    )


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return read_tokenizer(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def word_ids(word_tokenizer: str) -> Callable[[str | None], list[int]]:
    """Return a function that encodes a full text to reference token ids with the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_str(word_tokenizer)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
