"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned twice: once as is, and once after transducers have normalised homoglyphs,
spelled-out digits and "at"/"dot" obfuscation. Matches from the second pass are mapped back to
source offsets so that the entire obfuscated value is masked. No shuffle is required.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.llm.batches import ColumnBatch, apply_text_udf
from cinefold.llm.corpus import document_id
from cinefold.llm.transducers import OBFUSCATION_HINT_PATTERN, NormalisedText

_FINDINGS_SCHEMA = "spans array<struct<kind string, start int, end int, disguised boolean>>, masked string"


class Span(NamedTuple):
    """A PII match covering the code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


# Regex and validator for each PII type. If a character run fails to match at its first position,
# it fails at every later one too, so (*SKIP) jumps past it and keeps the search linear.
_DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
PII_TYPES = tuple(_DETECTORS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, PII `spans` and `text` masked with placeholders like `[EMAIL]`.

    Spans are sorted by type in `PII_TYPES` order, then by position. Rows are processed
    independently, so ids may be null or duplicated. Null text has no spans and stays null.
    """
    findings = apply_text_udf(
        docs.sparkSession, _detect_and_mask_batch, _FINDINGS_SCHEMA
    )
    findings_df = docs.select(
        document_id(), F.col("text").cast("string"), findings.alias("found")
    )
    return findings_df.select(
        "doc_id", "found.spans", F.coalesce("found.masked", "text").alias("text")
    )


def find_spans(text: str) -> list[Span]:
    """Return the spans of plain PII and of obfuscated PII that only matches after normalisation.

    An obfuscated email address may contain a plain match, which is then only a fragment of it.
    Plain numbers are already complete, so an obfuscated number that overlaps a plain match is
    not reported.
    """
    spans = list(_detect_spans(text))
    normalised = NormalisedText(text)
    if normalised.text != text:
        plain_spans = set(spans)
        covered = bytearray(len(text))
        for span in plain_spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for kind, *offsets, _ in _detect_spans(normalised.text):
            span = Span(kind, *normalised.source_span(*offsets))
            if span not in plain_spans and (
                kind == "email" or not any(covered[span.start : span.end])
            ):
                spans.append(span._replace(disguised=True))
    return sorted(
        spans, key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end)
    )


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span, or each group of overlapping spans, with a single placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _detect_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, is_valid) in _DETECTORS.items():
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _detect_and_mask_batch(texts: pa.Array) -> ColumnBatch:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    masked: list[str | None] = [None] * len(texts)
    may_contain_pii = pc.match_substring_regex(
        texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}"
    )
    for index in pc.indices_nonzero(may_contain_pii).to_pylist():
        text = texts[index].as_py()
        spans[index] = find_spans(text)
        if spans[index]:
            masked[index] = mask(text, spans[index])
    return {"spans": spans, "masked": masked}
