"""Transducers that deobfuscate identifiers and map character offsets back to the source text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Mapping
from typing import NamedTuple

DIGIT_NAMES = {
    "zero": "0",
    "one": "1",
    "two": "2",
    "three": "3",
    "four": "4",
    "five": "5",
    "six": "6",
    "seven": "7",
    "eight": "8",
    "nine": "9",
}

# Cyrillic letters, Greek letters and punctuation, each paired with their ASCII look-alikes.
_HOMOGLYPHS = (
    ("авекмнорстухіјѕАВЕКМНОРСТУХІЈЅ", "abekmhopctyxijsABEKMHOPCTYXIJS"),
    ("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX"),
    ("‐‑‒–−。", "-----."),
)

_DOT_PATTERN = r"(?: ?[\[({<] ?(?i:dot|\.) ?[\])}>] ?| (?i:dot) |_(?i:dot)_)"

# A bare "at" is a common word, so it only matches in uppercase or when an obfuscated dot follows.
_AT_PATTERN = (
    r" ?[\[({<] ?(?i:at|@) ?[\])}>] ?| @ | AT "
    rf"|(?: at |_(?i:at)_)(?=[A-Za-z0-9.-]{{1,253}}{_DOT_PATTERN}[A-Za-z]{{2}})"
)


class Edit(NamedTuple):
    """A span of a transducer's output and the input span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class RewriteResult(NamedTuple):
    """A transducer's output text and its ordered edits. Text between edits is unchanged."""

    text: str
    edits: list[Edit]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty output span to the smallest input span that produced it."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        next_edit_index = bisect_right(self.edits, offset, key=lambda edit: edit.start)
        edit = self.edits[next_edit_index - 1] if next_edit_index else Edit(0, 0, 0, 0)
        if offset < edit.end:
            return edit.source_start, edit.source_end
        source_offset = edit.source_end + offset - edit.end
        return source_offset, source_offset + 1


class Transducer(NamedTuple):
    """Replaces each match of a pattern, from left to right."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def rewrite(self, text: str) -> RewriteResult:
        """Apply all replacements and return the rewritten text with its edits."""
        parts = []
        edits = []
        read_offset = 0
        write_offset = 0
        for match in self.pattern.finditer(text):
            replacement = self.replace(match)
            parts += [text[read_offset : match.start()], replacement]
            start = write_offset + match.start() - read_offset
            read_offset = match.end()
            write_offset = start + len(replacement)
            edits.append(Edit(start, write_offset, *match.span()))
        return RewriteResult("".join([*parts, text[read_offset:]]), edits)


def standard_transducers(
    digit_names: Mapping[str, str] = DIGIT_NAMES,
) -> list[Transducer]:
    """Return the default transducers in the order they should be applied.

    Character normalisation runs first because digit names, "at" and "dot" may themselves contain
    obfuscated characters.
    """
    return [
        character_references(),
        homoglyphs(),
        spelled_digits(digit_names),
        spelled_separators(),
    ]


def character_references() -> Transducer:
    """Build a transducer that unescapes HTML references such as ``&#64;`` and ``&period;``."""
    pattern = re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus);")
    return Transducer(pattern, lambda match: html.unescape(match[0]))


def homoglyphs() -> Transducer:
    """Build a transducer that maps homoglyphs, compatibility forms and Unicode digits to ASCII.

    Invisible format characters are removed.
    """
    replacements = {}
    for character in map(chr, range(0x80, 0x20000)):
        category = unicodedata.category(character)
        if category == "Cf":
            replacements[character] = ""
        elif category == "Nd":
            replacements[character] = str(unicodedata.digit(character))
        elif (
            len(nfkc_form := unicodedata.normalize("NFKC", character)) == 1
            and nfkc_form.isascii()
        ):
            replacements[character] = nfkc_form
    for confusables, ascii_forms in _HOMOGLYPHS:
        replacements.update(zip(confusables, ascii_forms, strict=True))
    # Match non-BMP characters with a single range so the character class compiles to a bitmap.
    bmp_chars = "".join(character for character in replacements if character <= "￿")
    pattern = re.compile(f"[{bmp_chars}\U00010000-\U0001ffff]")
    return Transducer(pattern, lambda match: replacements.get(match[0], match[0]))


def spelled_digits(digit_names: Mapping[str, str]) -> Transducer:
    """Build a transducer that converts whole-word digit names to digits, ignoring case.

    Consecutive digit names are joined into one number, and a leading "plus" becomes ``+``.
    """
    replacements = {name.lower(): digit for name, digit in digit_names.items()}
    digit_pattern = rf"(?:{'|'.join(map(re.escape, replacements))})\b"
    separator = rf"[ -](?={digit_pattern})"
    replacements["plus"] = "+"
    pattern = re.compile(
        rf"\b({digit_pattern}|plus(?={separator}))(?:{separator})?", re.IGNORECASE
    )
    return Transducer(
        pattern, lambda match: replacements.get(match[1].lower(), match[0])
    )


def spelled_separators() -> Transducer:
    """Build a transducer that converts ``[at]``, ``(dot)``, `` dot `` etc. to ``@`` or ``.``."""
    pattern = re.compile(
        rf"(?=[ _\[({{<][ \[({{<@.aAdD])(?:(?P<at>{_AT_PATTERN})|{_DOT_PATTERN})"
    )
    return Transducer(pattern, lambda match: "@" if match["at"] else ".")
