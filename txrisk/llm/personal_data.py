"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text and again after applying the ``deobfuscation`` transducers.
Matches from the second pass are mapped back to character offsets in the original text.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from txrisk.llm.corpus import map_texts
from txrisk.llm.deobfuscation import Transducer, standard_transducers

# One pattern per PII kind. The lookbehinds only skip start positions that cannot match, which
# keeps the search linear on long runs of letters or digits.
_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

PII_KINDS = tuple(_PATTERNS)

_RESULT_SCHEMA = """
    spans array<struct<kind: string, start: long, end: long, disguised: boolean>>, text string
"""


class Span(NamedTuple):
    """A PII match at code points ``[start, end)``; ``disguised`` if it required deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def mask_personal_data(
    documents: DataFrame,
    transducers: Sequence[Transducer] | None = None,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, detected PII ``spans`` and masked ``text``.

    Spans are sorted by kind in ``PII_KINDS`` order, then by position. Overlapping spans are replaced
    with a single mask such as ``<EMAIL>``, named after the earliest span (the longest on ties).
    IP address octets must be at most 255, card numbers need 13 to 19 digits and a valid Luhn
    checksum, and phone numbers need a plus sign and 9 to 15 digits. A match that fails validation
    is discarded entirely.

    Null text is treated as empty. Duplicate rows and rows with a null id are processed normally.
    Other columns are ignored unless listed in ``carry``.
    """
    active_transducers = standard_transducers() if transducers is None else transducers

    def find_and_mask(texts: pa.Array) -> list:
        texts = texts.to_pylist()
        spans = [find_spans(text, active_transducers) for text in texts]
        return [spans, list(map(_mask_spans, texts, spans))]

    return map_texts(documents, find_and_mask, _RESULT_SCHEMA, carry)


def find_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Return the spans of both plain and obfuscated PII in ``text``."""
    is_obfuscated = dict.fromkeys(_detect(text), False)
    rewrites = []
    for transducer in transducers:
        rewrite = transducer.rewrite(text)
        if rewrite.edits:
            rewrites.append(rewrite)
            text = rewrite.text
    for kind, start, end in _detect(text) if rewrites else ():
        for rewrite in reversed(rewrites):
            start, end = rewrite.source_span(start, end)
        is_obfuscated.setdefault((kind, start, end), True)
    spans = (
        Span(*span_key, obfuscated) for span_key, obfuscated in is_obfuscated.items()
    )
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    has_digit = any(digit in text for digit in "0123456789")
    for kind, pattern in _PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            matches = pattern.finditer(text)
            yield from (
                (kind, *match.span()) for match in matches if _is_valid(kind, match[0])
            )


def _is_valid(kind: str, matched_text: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in matched_text.split("."))
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = [int(character) for character in matched_text if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, masked_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= masked_end:
            parts += [text[masked_end : span.start], f"<{span.kind.upper()}>"]
        masked_end = max(masked_end, span.end)
    return "".join([*parts, text[masked_end:]])
