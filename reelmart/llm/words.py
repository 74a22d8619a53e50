"""Vectorised, case-insensitive word splitting and hashing for text in any script."""

import sys
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import regex

from reelmart.llm.arrays import run_offsets, concat_ranges, mix_hash64

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"

# Scripts that can be detected. Japanese kana are grouped under Han because the two are mixed in text.
_SINGLE_SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Telugu Thai Georgian Armenian Hangul"
SCRIPTS = {name: rf"\p{{{name}}}" for name in _SINGLE_SCRIPTS.split()} | {
    "Han": r"[\p{Han}\p{Hiragana}\p{Katakana}]"
}
OTHER_SCRIPT = "Other"

# Characters of scripts written without spaces between words, plus the shared kana length and voicing marks.
_UNSPACED_SCRIPTS = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet"
_UNSPACED = (
    "["
    + "".join(rf"\p{{{name}}}" for name in _UNSPACED_SCRIPTS.split())
    + "\u30fc\uff70\uff9e\uff9f]"
)

CODE_POINT_BITS = np.uint64(21)
STRETCH_CHARS = 1 << 20

_SEPARATOR = ord(" ")
_REST_OF_WORD = regex.compile(f"{LETTERS_AND_DIGITS}*")
_UNSPACED_CHARACTER = regex.compile(rf"({_UNSPACED}\p{{M}}*)")


class Words:
    """The words in a batch of texts, where a word is a maximal run of characters matching ``char_class``.

    ``chars`` holds the concatenated, lowercased texts, with all other characters replaced by spaces and a space
    around each text. Word i is ``chars[starts[i]:ends[i]]``. Text t starts at ``text_starts[t]`` and has
    ``counts[t]`` words.
    """

    def __init__(self, texts: list[str], char_class: str):
        self.chars = _build_case_fold_table(char_class).take(
            _code_points("\n".join(["", *texts, ""]))
        )
        self.text_starts = run_offsets([len(text) + 1 for text in texts]) + 1
        boundaries = np.flatnonzero(np.diff(self.chars != _SEPARATOR)) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each word."""
        positions = concat_ranges(np.zeros_like(self.lengths), self.lengths).view(
            np.uint64
        )
        char_hashes = mix_hash64(
            positions << CODE_POINT_BITS | self.chars[self.chars != _SEPARATOR]
        )
        char_hashes ^= char_hashes >> np.uint64(29)
        return np.add.reduceat(char_hashes, run_offsets(self.lengths)[:-1])

    def of_text(self, index: int) -> list[str]:
        """Return the words of the text at ``index``."""
        return (
            self.chars[self.text_starts[index] : self.text_starts[index + 1]]
            .tobytes()
            .decode("utf-32-le")
            .split()
        )


def iter_text_chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Yield (offset, texts) chunks. A single long text is split at word boundaries; other batches are yielded whole."""
    if len(texts) > 1 or len(texts[0]) <= STRETCH_CHARS:
        yield 0, texts
        return
    (text,), start = texts, 0
    while start < len(text):
        end = _REST_OF_WORD.match(text, min(start + STRETCH_CHARS, len(text))).end()
        yield start, [text[start:end]]
        start = end


def spaced_out(text: str) -> str:
    """Insert spaces around each character of a script written without them, keeping combining marks attached."""
    if text.isascii() or not _build_unspaced_mask().take(_code_points(text)).any():
        return text
    return " ".join(filter(None, _UNSPACED_CHARACTER.split(text)))


def detect_dominant_scripts(texts: list[str]) -> list[str]:
    """Return each text's most frequent script. Ties and texts without letters resolve to the first in ``SCRIPTS``."""
    names = [*SCRIPTS, OTHER_SCRIPT]
    histograms = (
        np.bincount(
            _build_script_lookup().take(_code_points(text)), minlength=len(names) + 1
        )
        for text in texts
    )
    return [names[counts[:-1].argmax()] for counts in histograms]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _all_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@cache
def _build_script_lookup() -> np.ndarray:
    """Map each code point to its index in ``SCRIPTS``.

    Letters of other scripts map to ``len(SCRIPTS)``, and all remaining code points to ``len(SCRIPTS) + 1``.
    """
    characters = _all_characters()
    table = np.full(len(characters), len(SCRIPTS) + 1, np.uint8)
    for script_index, char_class in reversed(
        list(enumerate([*SCRIPTS.values(), r"\p{L}"]))
    ):
        for match in regex.finditer(f"{char_class}+", characters):
            table[match.start() : match.end()] = script_index
    return table


@cache
def _build_unspaced_mask() -> np.ndarray:
    """Build a boolean mask of the code points whose script is written without spaces."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(f"{_UNSPACED}+", _all_characters()):
        mask[match.start() : match.end()] = True
    return mask


@cache
def _build_case_fold_table(char_class: str) -> np.ndarray:
    """Map each code point to its lowercase form if it matches ``char_class``, or to a space otherwise."""
    table = np.full(sys.maxunicode + 1, _SEPARATOR, "<u4")
    for match in regex.finditer(f"{char_class}+", _all_characters()):
        table[match.start() : match.end()] = [
            ord(char.lower()[0]) for char in match.group()
        ]
    return table
