"""Normalise obfuscated text while tracking the source offset of every character."""

import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import regex

# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = "|".join(_DIGIT_BY_NAME)
_UNAMBIGUOUS_DIGIT_NAME_PATTERN = "|".join(
    name for name in _DIGIT_BY_NAME if name != "un"
)

# Maps Cyrillic and Greek letters, Unicode dashes and full stops to their ASCII lookalikes.
_HOMOGLYPHS = dict(
    zip(
        "аеорсухіјѕАВЕКМНОРСТХ" "οιανΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–−。",
        "aeopcyxijsABEKMHOPCTX" "oiavABEZHIKMNOPTYX" "-----.",
        strict=True,
    )
)
_NON_LATIN_PATTERN = r"[^\x00-\x9F\xC0-ɏ]"


def _bracketed_pattern(word: str) -> str:
    return rf" ?[\[({{<] ?(?:{word}) ?[\])}}>] ?"


_AT_PATTERN = _bracketed_pattern("at|@")
_DOT_PATTERN = "(?:" + _bracketed_pattern(r"dot|\.") + "| dot )"

# Prefilter: a text with no match is not obfuscated. RE2-compatible, so it can scan whole batches.
OBFUSCATION_HINT_PATTERN = rf"{_NON_LATIN_PATTERN}|(?i:{_AT_PATTERN}|{_DOT_PATTERN}|(?:{_DIGIT_NAME_PATTERN})[ ().-]+(?:{_DIGIT_NAME_PATTERN}))"


class Edit(NamedTuple):
    """Maps the output span [`start`, `end`) to the input span [`source_start`, `source_end`)."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Replaces every match of a pattern and leaves all other text unchanged."""

    pattern: regex.Pattern
    replacement: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and its length-changing edits, preceded by a sentinel edit."""
        edits = [Edit(0, 0, 0, 0)]

        def replace(match: regex.Match) -> str:
            output = self.replacement(match[0])
            if len(output) != len(match[0]):
                start = edits[-1].end + match.start() - edits[-1].source_end
                edits.append(Edit(start, start + len(output), *match.span()))
            return output

        return self.pattern.sub(replace, text), edits


@cache
def _fold_to_ascii(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    folded = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return folded if folded.isascii() else character


def _name_to_digit(name: str) -> str:
    return _DIGIT_BY_NAME.get(name.rstrip(" -").lower(), name)


def _compile_transducer(pattern: str, replacement: Callable[[str], str]) -> Transducer:
    return Transducer(regex.compile(pattern), replacement)


TRANSDUCERS = (
    _compile_transducer(_NON_LATIN_PATTERN, _fold_to_ascii),
    # A bare "at" is ordinary prose, unless the domain that follows is also obfuscated.
    _compile_transducer(
        rf"(?i){_AT_PATTERN}| @ (?=[a-z0-9-]+(?:\.|{_DOT_PATTERN})[a-z])"
        rf"| at (?!(?:the|a|this|that) )(?=[a-z0-9-]+{_DOT_PATTERN}[a-z])",
        lambda _: "@",
    ),
    _compile_transducer(rf"(?i){_DOT_PATTERN}", lambda _: "."),
    # The French "un" is an article, unless it is adjacent to another spelled-out digit.
    _compile_transducer(
        rf"(?i)\b(?:(?:{_DIGIT_NAME_PATTERN})[ -](?=(?:{_DIGIT_NAME_PATTERN})\b)|(?:{_UNAMBIGUOUS_DIGIT_NAME_PATTERN})\b"
        rf"|un\b(?<=\b(?:{_DIGIT_NAME_PATTERN})[ -]un))",
        _name_to_digit,
    ),
    _compile_transducer(r"(?i)\bplus ?(?=[0-9])", lambda _: "+"),
)


class NormalisedText:
    """The `text` produced by applying all transducers, with a span mapping back to the source."""

    def __init__(self, source: str):
        self.text = source
        self._layers: list[list[Edit]] = []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._layers.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span [`start`, `end`) of the normalised text to its source span."""
        for edits in reversed(self._layers):
            start = _map_to_source_span(edits, start)[0]
            end = _map_to_source_span(edits, end - 1)[1]
        return start, end


def _map_to_source_span(edits: list[Edit], offset: int) -> tuple[int, int]:
    """Return the input span that produced the character at `offset` in a transducer's output."""
    edit = edits[bisect_right(edits, offset, key=lambda edit: edit.start) - 1]
    if offset < edit.end:
        return edit.source_start, edit.source_end
    source_offset = edit.source_end + offset - edit.end
    return source_offset, source_offset + 1
