"""Locate and load public tokenizer files. Executors receive the contents by broadcast instead of reading the paths."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20

# File names the built-in jobs expect in the tokenizer directory.
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to a file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def read_vocabulary(path: Path | str) -> bytes:
    """Read a vocabulary file, raising ValueError if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes.")
    return Path(path).read_bytes()


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Parse a BPE rank file with one base64-encoded token and its rank per line."""
    entries = (line.split() for line in read_vocabulary(path).splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}
