"""Transducers that reverse common obfuscations of identifiers while tracking character offsets in the source text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import accumulate
from urllib.parse import unquote

import regex

from reelmart.llm.edits import Edit, apply_edits

Transducer = Callable[[str], Iterator[Edit]]

# Maps Cyrillic and Greek letters and some punctuation to their ASCII lookalikes.
HOMOGLYPH_MAP = {
    **dict(zip("аеорсухѕіјһԁԛԝ", "aeopcyxsijhdqw")),
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("‐‒–−。", "----.")),
}

# Letters that look like digits when used inside a number.
DIGIT_HOMOGLYPH_MAP = {"O": "0", "o": "0", "I": "1", "l": "1"}

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

# Spoken English number forms: an alternative word for 0, and words that repeat the next digit.
SPOKEN_ZERO = "oh"
REPEATERS = {"double": 2, "triple": 3}

# Words for the symbols "@", "." and "+" in the same four languages.
AT_NAMES = "at|ät|arobase|arroba"
DOT_NAMES = "dot|punkt|point|punto"
PLUS_NAMES = "plus|más"

# Spelled-out digits are converted only in numbers with at least this many digits, the minimum for any identifier.
MIN_DIGITS = 4

# Maximum lengths of the mailbox (local part) and domain of an email address (RFC 5321).
MAX_MAILBOX_CHARS = 64
MAX_DOMAIN_CHARS = 255

_DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {SPOKEN_ZERO: "0"}
_NUMBER_WORDS = (
    _DIGITS
    | dict.fromkeys(DOT_NAMES.split("|"), ".")
    | dict.fromkeys(PLUS_NAMES.split("|"), "+")
)


def _bracketed_pattern(names: str) -> str:
    return rf"\s{{0,3}}[\[({{<] ?(?i:{names}) ?[\])}}>]\s{{0,3}}"


_MARKED_DOT = _bracketed_pattern(rf"\.|{DOT_NAMES}") + rf"|_(?i:{DOT_NAMES})_"
_MARKED_AT = _bracketed_pattern(f"@|{AT_NAMES}") + rf"|_(?i:{AT_NAMES})_| (?:@|AT) "
# Except for "dot", the words for "." are too common in prose to match without brackets or underscores.
_UNAMBIGUOUS_DOT = rf"{_MARKED_DOT}| (?i:dot) "
_DOT_IN_NUMBER = rf"{_MARKED_DOT}| (?:{DOT_NAMES}) "
_LABEL = "[A-Za-z0-9-]+"

_ASCII = re.compile(r"[\x00-\x7f]+")
_NON_ASCII = re.compile(r"[^\x00-\x7f]")
_FORMAT_OR_COMBINING_CHAR = regex.compile(r"[\p{Cf}\p{Script=Inherited}]")
_ESCAPE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});|%(?:40|2[BEbe])"
)
_DIGIT_HOMOGLYPH = f"[{''.join(DIGIT_HOMOGLYPH_MAP)}]"
_DIGIT_HOMOGLYPH_HINT = re.compile(
    rf"[0-9](?:{_DIGIT_HOMOGLYPH}|(?<={_DIGIT_HOMOGLYPH}.))"
)
_DIGIT_GROUP = re.compile(
    rf"\b{_DIGIT_HOMOGLYPH}*+[0-9](?:[0-9]|{_DIGIT_HOMOGLYPH})*+\b"
)
_AT_SIGN = re.compile("@")
_MAILBOX_BACKWARDS = regex.compile(
    rf"(?r)[\p{{Latin}}0-9._%+-]{{0,{MAX_MAILBOX_CHARS}}}"
)
_DOMAIN = regex.compile(rf"[\p{{Latin}}0-9.-]{{0,{MAX_DOMAIN_CHARS}}}")
_REPEATER = "|".join(REPEATERS)
_DIGIT_NAME = rf"(?:{'|'.join(_DIGITS)})\b"
_DIGIT = rf"(?:[0-9]|{_DIGIT_NAME}|(?:{_REPEATER}) {_DIGIT_NAME})"
_NUMBER = re.compile(
    rf"(?<!\w)(?:(?:{PLUS_NAMES}) )?{_DIGIT}(?:(?:{_DOT_IN_NUMBER}|[ ,.()-]{{0,3}}){_DIGIT}){{{MIN_DIGITS - 1},}}+"
)
_WORD_IN_NUMBER = re.compile(
    rf"[ ,-]*(?:(?P<repeater>{_REPEATER}) )?(?P<name>[^\W\d_]+)(?:[ ,-]+(?=[0-9]))?"
)
_SYMBOL_HINT = re.compile(r"[\[({<_]| (?:[@.]|AT|(?i:dot)) |-(?i:dot)-")
_OBFUSCATED_SYMBOL = re.compile(
    rf"(?<=[^\W_])(?=[\W_])(?:(?P<dot>{_UNAMBIGUOUS_DOT}|-(?i:dot)-| \. (?=[a-z0-9]))|{_MARKED_AT}"
    rf"|-(?i:at)-(?=[A-Za-z0-9]++-(?i:dot)-)"
    rf"| (?i:{AT_NAMES}) (?={_LABEL}(?:\.{_LABEL})*(?:{_UNAMBIGUOUS_DOT})[A-Za-z0-9]))(?=[A-Za-z0-9])"
)


def escapes(text: str) -> Iterator[Edit]:
    """Decode HTML character references such as "&#64;", and percent-encoded "@", "." and "+"."""
    if "&" in text or "%" in text:
        for match in _ESCAPE.finditer(text):
            if (unescaped := html.unescape(unquote(match.group()))) != match.group():
                yield Edit(*match.span(), unescaped)


def homoglyphs(text: str) -> Iterator[Edit]:
    """Fold full-width and styled characters, homoglyphs and digits in any script to ASCII.

    Invisible characters and script-independent combining marks, such as strikethrough, are removed.
    """
    foldable_chars = {
        char for char in set(_ASCII.sub("", text)) if _fold_to_ascii(char) != char
    }
    if foldable_chars:
        for match in _NON_ASCII.finditer(text):
            if match.group() in foldable_chars:
                yield Edit(*match.span(), _fold_to_ascii(match.group()))


def lettered_digits(text: str) -> Iterator[Edit]:
    """Convert "O1O" to "010". The word must contain only digits and digit homoglyphs, with at least one real digit."""
    if _DIGIT_HOMOGLYPH_HINT.search(text):
        for match in _DIGIT_GROUP.finditer(text):
            for position, char in enumerate(match.group(), match.start()):
                if char in DIGIT_HOMOGLYPH_MAP:
                    yield Edit(position, position + 1, DIGIT_HOMOGLYPH_MAP[char])


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert "plus four nine, one two" to "+4912". An isolated digit word is ordinary prose and is left unchanged."""
    # The dotted capital I is the only letter that gets longer when lowercased, which would shift the offsets.
    lowercased = text.replace("İ", "I").lower()
    for number in _NUMBER.finditer(lowercased):
        for word in _WORD_IN_NUMBER.finditer(lowercased, *number.span()):
            if word["name"] in _NUMBER_WORDS:
                yield Edit(
                    *word.span(),
                    _NUMBER_WORDS[word["name"]] * REPEATERS.get(word["repeater"], 1),
                )


def spelled_signs(text: str) -> Iterator[Edit]:
    """Convert "[at]", "(dot)", " dot " and similar forms to symbols.

    A bare " at " is common in prose, so it is converted only before a domain with an unambiguously obfuscated dot.
    """
    if _SYMBOL_HINT.search(text):
        for match in _OBFUSCATED_SYMBOL.finditer(text):
            yield Edit(*match.span(), "." if match["dot"] else "@")


def accented_addresses(text: str) -> Iterator[Edit]:
    """Strip accents from Latin letters on both sides of an "@". A letter with no ASCII base form becomes "x"."""
    end = 0
    for at_sign in _AT_SIGN.finditer(text):
        start = _MAILBOX_BACKWARDS.match(text, end, at_sign.start()).start()
        end = _DOMAIN.match(text, at_sign.end()).end()
        for letter in _NON_ASCII.finditer(text, start, end):
            base = unicodedata.normalize("NFD", letter.group())[0]
            yield Edit(*letter.span(), base if base.isascii() else "x")


TRANSDUCERS = (
    escapes,
    homoglyphs,
    lettered_digits,
    spelled_digits,
    spelled_signs,
    accented_addresses,
)


class NormalisedText:
    """The ``text`` produced by applying the transducers in order, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS):
        self.text = source
        self._alignments: list[_Alignment] = []
        for transducer in transducers:
            if edits := list(transducer(self.text)):
                self.text = apply_edits(self.text, edits)
                self._alignments.append(_Alignment(edits))

    def source_range(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty range of ``text`` to the corresponding range in the source."""
        for alignment in reversed(self._alignments):
            start = alignment.source_of(start)[0]
            end = alignment.source_of(end - 1)[1]
        return start, end


class _Alignment:
    """Maps a transducer's output offsets to input offsets. Memory scales with the number of edits, not text length."""

    def __init__(self, edits: list[Edit]):
        shifts = accumulate(
            (len(edit.replacement) - (edit.end - edit.start) for edit in edits),
            initial=0,
        )
        self._edits = edits
        self._output_starts = [edit.start + shift for edit, shift in zip(edits, shifts)]

    def source_of(self, position: int) -> tuple[int, int]:
        index = bisect_right(self._output_starts, position) - 1
        if index < 0:
            return position, position + 1
        edit = self._edits[index]
        offset = position - self._output_starts[index] - len(edit.replacement)
        return (
            (edit.start, edit.end)
            if offset < 0
            else (edit.end + offset, edit.end + offset + 1)
        )


@cache
def _fold_to_ascii(char: str) -> str:
    if _FORMAT_OR_COMBINING_CHAR.match(char):
        return ""
    if char.isdecimal():
        return str(int(char))
    normalised = unicodedata.normalize("NFKC", char)
    return normalised if normalised.isascii() else HOMOGLYPH_MAP.get(normalised, char)
