import pytest
import tiktoken

from tillhouse.llm.bpe import Vocabulary
from tillhouse.llm.queries import VOCABULARY_FILE


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a function that encodes text into reference token IDs using tiktoken."""
    ranks = dict(vocabulary.ranks)
    encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
