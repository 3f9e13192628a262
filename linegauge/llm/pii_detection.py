"""Detect mentions of PII and secrets in text.

A mention's ``value`` is normalised: separators are stripped from numbers, and addresses and names are lowercased.
Mentions with the same kind and value refer to the same entity.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from linegauge.llm.person_names import (
    FEMALE_TITLES,
    INTRODUCTIONS,
    MALE_TITLES,
    NEUTRAL_TITLES,
    SCRIPTS,
)

# Street types in English, German, French and Spanish, and the particles that link them to a street name.
_ENGLISH_STREETS = "Street|Avenue|Road|Boulevard|Lane|Terrace"
STREET_ENDINGS = "straße|strasse|gasse|allee"
_FRENCH_STREETS = "rue|avenue|boulevard|impasse|quai"
_SPANISH_STREETS = "Calle|Avenida|Paseo"
_PARTICLES = "del|des|de|du|las|los|la"
STREET_WORDS = (
    f"{_ENGLISH_STREETS}|{_FRENCH_STREETS}|{_SPANISH_STREETS}|{_PARTICLES}".lower()
)


class Mention(NamedTuple):
    """An occurrence of an entity in a text, with character offsets."""

    start: int
    end: int
    kind: str
    value: str


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _normalise_alphanumeric(spelling: str) -> str:
    return "".join(filter(str.isalnum, spelling)).lower()


def _parse_iban(spelling: str) -> str | None:
    return (
        _normalise_alphanumeric(spelling)
        if iban_remainder(_normalise_alphanumeric(spelling)) == 1
        else None
    )


def _parse_card(spelling: str) -> str | None:
    """Parse a card number. Any 16 digits are accepted without a Luhn check, since a mistyped number is still PII."""
    digits = _normalise_alphanumeric(spelling)
    return (
        digits
        if len(digits) == 16 or (digits[0] in "3456" and passes_luhn(digits))
        else None
    )


def _parse_phone(spelling: str) -> str | None:
    return (
        _normalise_alphanumeric(spelling)
        if 7 <= len(_normalise_alphanumeric(spelling)) <= 14
        else None
    )


def _parse_ipv4(spelling: str) -> str | None:
    return spelling if max(map(int, spelling.split("."))) < 256 else None


def _parse_ipv6(spelling: str) -> str | None:
    try:
        ipaddress.IPv6Address(spelling)
    except ValueError:
        return None
    return spelling.lower()


def _parse_mac(spelling: str) -> str | None:
    """Parse a MAC address. Six hyphen-separated decimal numbers are rejected as a likely timestamp."""
    return (
        None
        if spelling.replace("-", "").isdigit()
        else _normalise_alphanumeric(spelling)
    )


def _parse_password(spelling: str) -> str | None:
    return spelling if any(map(str.isalnum, spelling)) else None


def _parse_secret(spelling: str) -> str | None:
    """Parse a secret. A plain word is rejected, since it is more likely prose even after ``password:``."""
    is_word = (
        spelling.isalpha()
        and len(spelling) < 16
        and (spelling.islower() or spelling.istitle())
    )
    return None if is_word else _parse_password(spelling)


def _normalise_address(spelling: str) -> str:
    """Lowercase one character at a time so the result has the same length as the input."""
    return "".join(character.lower()[0] for character in spelling)


@dataclass(frozen=True)
class _RegexDetector:
    """Detects one kind of entity. The last capture group, if any, is the sensitive part; ``value_of`` may reject it."""

    kind: str
    cue: str
    pattern: str
    value_of: Callable[[str], str | None]

    def find(self, text: str) -> Iterator[Mention]:
        """Yield the mentions in ``text``."""
        for match in re.finditer(self.pattern, text):
            if value := self.value_of(match[match.lastindex or 0]):
                yield Mention(*match.span(match.lastindex or 0), self.kind, value)


class _PersonNameDetector:
    """Detects personal names: capitalised words after an honorific, an introductory phrase or a known given name."""

    def __init__(self):
        self._given = {
            name: f"{gender}_name"
            for script in SCRIPTS.values()
            for gender, names in (("female", script.female), ("male", script.male))
            for name in names.split()
        }
        titles_by_kind = {
            "female_name": FEMALE_TITLES,
            "male_name": MALE_TITLES,
            "given_name": NEUTRAL_TITLES,
        }
        self._titles = {
            title.rstrip("."): kind
            for kind, titles in titles_by_kind.items()
            for title in titles
        }
        titles = "|".join(
            title.replace(".", r"\.?")
            for group in titles_by_kind.values()
            for title in group
        )
        given_names = "|".join(map(str.title, self._given))
        phrases = {
            kind: "|".join(group).replace("'", "['’]")
            for kind, group in INTRODUCTIONS.items()
        }
        introduction = "|".join(
            f"(?P<{kind}>(?i:{alternatives}))" for kind, alternatives in phrases.items()
        )
        word = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?\b"
        words = rf"(?P<word>{word})(?: (?:\p{{Lu}}\. )?(?P<word>{word}))?"
        self.cue = rf"(?:{titles}|{given_names}|{introduction}) \p{{Lu}}"
        self._pattern = regex.compile(
            rf"\b(?:(?P<title>{titles}) ){{1,3}}{words}"
            rf"|\b(?:{introduction}) (?!(?:{titles}|{given_names}) \p{{Lu}}){words}"
            rf"|\b(?:(?P<word>{given_names}) ){{1,2}}(?:\p{{Lu}}\. )?(?P<word>{word})"
        )

    def find(self, text: str) -> Iterator[Mention]:
        """Yield the mentions in ``text``. A name detected anywhere in the text is matched throughout it."""
        kind_by_name = {}
        for match in self._pattern.finditer(text):
            *given_names, surname = match.captures("word")
            intro_kinds = [kind for kind in INTRODUCTIONS if match[kind]]
            context_kinds = intro_kinds or [
                self._titles[title.rstrip(".")] for title in match.captures("title")
            ]
            # A single word is a given name after an introductory phrase, but a surname after an honorific.
            for word in [surname] if intro_kinds and not given_names else given_names:
                kind_by_name.setdefault(
                    word.lower(), self._given.get(word.lower()) or context_kinds[0]
                )
            kind_by_name.setdefault(
                surname.lower(), self._given.get(surname.lower(), "surname")
            )
        for match in (
            regex.finditer(r"\b(?:O['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?\b", text)
            if kind_by_name
            else ()
        ):
            if kind := kind_by_name.get(match[0].lower()):
                yield Mention(*match.span(), kind, match[0].lower())


def _standalone_number_pattern(digit_pattern: str) -> str:
    """Build a pattern that matches ASCII digits only when they aren't part of a longer number or word."""
    return rf"(?a)(?<![\w+])(?<!\d[.-])(?:{digit_pattern})(?!\w|[.-]\d)"


_SECRET_NAMES = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key"
_ASSIGNED_VALUE = r"""["']?[ \t]*[=:][ \t]*(?:["']([^\s"'\0]{6,})["']|([^\s"',;\0]{5,}[0-9A-Za-z=]))"""
_TOKEN_PREFIXES = "AKIA|gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza"
_COUNTRY_CODE = r"\+(?:[17]|\d{3}(?=[ .-])|\d\d)[ .-]?"
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----\s*+([0-9A-Za-z+/=]++(?:\s++[0-9A-Za-z+/=]++)*+)\s*+-----END"
_PLACE = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"
_PLACES = rf"(?:(?:{_PARTICLES}) ){{0,2}}{_PLACE}(?:[ -]{_PLACE}){{0,2}}"
_HOUSE_NUMBER = "[0-9]{1,5}[A-Za-z]?"
_STREET = (
    rf"{_HOUSE_NUMBER} (?:{_PLACE} ){{1,3}}(?:{_ENGLISH_STREETS})|{_PLACE}(?:{STREET_ENDINGS}) {_HOUSE_NUMBER}"
    rf"|{_HOUSE_NUMBER},? (?:{_FRENCH_STREETS}) {_PLACES}|(?:{_SPANISH_STREETS}) {_PLACES},? {_HOUSE_NUMBER}"
)

# Order matters: earlier matches are masked from later detectors. ``cue`` is a cheap prefilter for the full search.
_DETECTORS = (
    _RegexDetector("secret", "PRIVATE KEY", _PRIVATE_KEY, _parse_secret),
    _RegexDetector(
        "secret",
        r"://\S+@",
        r"://[^\s/:@]{0,64}:([^\s/?#@\0]{1,128})@",
        _parse_password,
    ),
    _RegexDetector(
        "secret",
        "eyJ",
        r"(?a)(?<![\w-])eyJ([\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,})",
        _parse_secret,
    ),
    _RegexDetector(
        "secret", "Bearer ", r"(?a)\bBearer ([\w.~+/-]{19,}[\w=]=?)", _parse_secret
    ),
    _RegexDetector(
        "secret",
        _TOKEN_PREFIXES,
        rf"\b(?:{_TOKEN_PREFIXES})([0-9A-Za-z_-]{{16,}})",
        _parse_secret,
    ),
    _RegexDetector(
        "secret",
        f"(?i){_SECRET_NAMES}",
        f"(?i)(?:{_SECRET_NAMES}){_ASSIGNED_VALUE}",
        _parse_secret,
    ),
    _RegexDetector(
        "email",
        "@",
        r"\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}",
        _normalise_address,
    ),
    _RegexDetector(
        "iban",
        r"[A-Z]{2}\d\d",
        r"(?a)\b[A-Z]{2}\d\d(?: ?[\dA-Z]{4}){3,7}(?: ?[\dA-Z]{1,3})?\b",
        _parse_iban,
    ),
    _RegexDetector(
        "ipv4",
        r"\d\.\d+\.\d",
        r"(?a)(?<!\w)(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
        _parse_ipv4,
    ),
    _RegexDetector(
        "ipv6",
        r"\w{4}:\w*:",
        r"(?ai)(?<![\w:])[\da-f]{4}(?::[\da-f]{0,4}){2,7}\b",
        _parse_ipv6,
    ),
    _RegexDetector(
        "mac",
        r"(?:\w\w[:-]){5}",
        r"(?ai)(?<![\w-])(?:[\da-f]{2}[:-]){5}[\da-f]{2}(?![:-]?\w)",
        _parse_mac,
    ),
    _RegexDetector(
        "ssn",
        r"\d-\d\d-\d",
        _standalone_number_pattern(r"\d{3}-\d\d-\d{4}"),
        _normalise_alphanumeric,
    ),
    _RegexDetector(
        "card", r"\d{13}", _standalone_number_pattern(r"\d{13,19}"), _parse_card
    ),
    _RegexDetector(
        "card",
        r"\d{4}[ -]\d{4}",
        _standalone_number_pattern(r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
        _parse_card,
    ),
    _RegexDetector(
        "phone",
        r"\d{3}[ .-]\d{4}",
        r"(?a)(?:\(\d{3}\) ?|\b\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)",
        _parse_phone,
    ),
    _RegexDetector(
        "phone",
        r"\+\d",
        rf"(?a){_COUNTRY_CODE}((?:\(\d{{1,4}}\) ?)?\d(?:[ .-]?\d){{5,11}})(?!\d)",
        _parse_phone,
    ),
    _RegexDetector(
        "phone",
        r"0\d+[ ./-]\d\d",
        _standalone_number_pattern(r"0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}"),
        _parse_phone,
    ),
    _RegexDetector("street", _STREET, rf"\b(?:{_STREET})\b", _normalise_address),
    _PersonNameDetector(),
)


def _mask_mentions(text: str, mentions: list[Mention]) -> str:
    """Overwrite the mentions with NUL characters so later detectors don't match them."""
    return replace_mentions(
        text, mentions, ["\0" * (mention.end - mention.start) for mention in mentions]
    )


def replace_mentions(
    text: str, mentions: Sequence[Mention], replacements: Sequence[str]
) -> str:
    """Substitute each mention in ``text`` with its replacement. Mentions must be sorted and non-overlapping."""
    parts, offset = [], 0
    for mention, replacement in zip(mentions, replacements, strict=True):
        parts += text[offset : mention.start], replacement
        offset = mention.end
    return "".join([*parts, text[offset:]])


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return the sorted, non-overlapping mentions in each text."""
    mentions = [[] for _ in range(len(texts))]
    for detector in _DETECTORS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.cue)
        ).to_pylist():
            mentions[row] = sorted(
                [
                    *mentions[row],
                    *detector.find(_mask_mentions(texts[row].as_py(), mentions[row])),
                ]
            )
    return mentions
