import pytest
import tiktoken

from reelmart.llm.bpe import BytePairTokenizer
from reelmart.llm.vocabularies import (
    BYTE_RANKS_FILE,
    SPLIT_PATTERN,
    read_ranks,
    resolve_tokenizer_path,
)


@pytest.fixture(scope="session")
def tokenizer():
    return BytePairTokenizer.from_file(resolve_tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="session")
def tiktoken_ids():
    """Return a reference tiktoken encode function that uses the same vocabulary as ``tokenizer``."""
    ranks = read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
