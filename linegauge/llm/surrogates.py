"""Generate realistic surrogates for PII values from a keyed hash of each value."""

import hmac
import re
import string
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

from linegauge.llm.person_names import SCRIPTS, Script
from linegauge.llm.pii_detection import (
    STREET_ENDINGS,
    STREET_WORDS,
    iban_remainder,
    passes_luhn,
)

# After this many collisions, assume the format's value space is saturated and generate longer surrogates.
ATTEMPTS_PER_LENGTH = 8


class _KeyedRandom:
    """Deterministic HMAC-based random generator, seeded by ``key`` and ``parts`` and unpredictable without the key."""

    def __init__(self, key: bytes, *parts: object):
        self._numbers = self._stream(key, "\0".join(map(str, parts)).encode())

    @staticmethod
    def _stream(key: bytes, message: bytes) -> Iterator[int]:
        seed = hmac.digest(key, message, "sha256")
        for counter in count():
            digest = hmac.digest(seed, counter.to_bytes(8), "sha256")
            yield from (
                int.from_bytes(digest[start : start + 4])
                for start in range(0, len(digest), 4)
            )

    def choice(self, options: Sequence):
        """Return a pseudorandom element of ``options``."""
        return options[next(self._numbers) % len(options)]

    def shuffled(self, items: Iterable) -> list:
        """Return the items in pseudorandom order."""
        return sorted(items, key=lambda _: next(self._numbers))


def _script_name(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _replacement_alphabet(character: str) -> str:
    """Return the valid replacements: digits for a digit, the same script and vowel/consonant class for a letter."""
    if not character.isalnum():
        return character
    if character in string.digits:
        return string.digits
    if script := SCRIPTS.get(_script_name(character)):
        is_vowel = unicodedata.normalize("NFD", character.lower())[0] in script.vowels
        letters = script.vowels if is_vowel else script.consonants
        return letters.upper() if character.isupper() else letters
    block = (chr(ord(character) & ~127 | low_bits) for low_bits in range(128))
    same_script = (
        candidate
        for candidate in block
        if _script_name(candidate) == _script_name(character)
    )
    return "".join(
        candidate
        for candidate in same_script
        if unicodedata.category(candidate) == unicodedata.category(character)
    )


def _randomise_characters(value: str, rng: _KeyedRandom) -> str:
    return "".join(rng.choice(_replacement_alphabet(character)) for character in value)


def _random_syllables(script: Script, n_syllables: int, rng: _KeyedRandom) -> str:
    return "".join(
        rng.choice(script.consonants) + rng.choice(script.vowels)
        for _ in range(n_syllables)
    )


def _generate_name(kind: str, value: str, attempt: int, rng: _KeyedRandom) -> str:
    """Pick a name from the name lists. After repeated collisions, use random syllables plus its gendered ending."""
    script = SCRIPTS.get(_script_name(value[0]))
    if script is None:
        return _randomise_characters(
            value + value[-1] * (attempt // ATTEMPTS_PER_LENGTH), rng
        )
    names_by_kind = {
        "female_name": script.female,
        "male_name": script.male,
        "surname": script.surname_stems,
    }
    name = rng.choice(names_by_kind.get(kind, script.names_like(value)).split())
    if attempt >= ATTEMPTS_PER_LENGTH // 2:
        name = (
            _random_syllables(script, 2 + attempt // ATTEMPTS_PER_LENGTH, rng)
            + name[-3:]
        )
    endings = script.surname_endings.split() if kind == "surname" else []
    return name + next(filter(value.endswith, endings), "")


def _generate_email(value: str, padding: str, rng: _KeyedRandom, key: bytes) -> str:
    """Generate an email address, mapping each domain to a consistent surrogate with the same top-level domain."""
    mailbox, _, domain = value.rpartition("@")
    host, _, tld = domain.rpartition(".")
    return f"{_randomise_characters(mailbox + padding, rng)}@{_randomise_characters(host, _KeyedRandom(key, 'domain', domain))}.{tld}"


def _generate_card(value: str, rng: _KeyedRandom) -> str:
    """Generate a card number with the same first (network) digit and the same Luhn validity as the original."""
    body = value[0] + _randomise_characters(value[1:-1], rng)
    return rng.choice(
        [
            body + check_digit
            for check_digit in string.digits
            if passes_luhn(body + check_digit) == passes_luhn(value)
        ]
    )


def _generate_iban(value: str, rng: _KeyedRandom) -> str:
    country = value[:2]
    account = _randomise_characters(value[4:], rng)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"


def _generate_ipv4(value: str, use_full_range: bool, rng: _KeyedRandom) -> str:
    ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
    octets = [
        rng.choice(range(1, 256) if use_full_range else ranges_by_length[len(octet)])
        for octet in value.split(".")
    ]
    return ".".join(map(str, octets))


def _generate_secret(value: str, rng: _KeyedRandom) -> str:
    """Generate a surrogate secret. Hexadecimal values stay hexadecimal.

    The positions of digits, uppercase letters and vowels are not preserved, as they would help to guess the secret.
    """
    for alphabet in ("0123456789", "0123456789abcdef", "0123456789ABCDEF"):
        if re.fullmatch(f"[{alphabet}:-]+", value):
            return "".join(
                rng.choice(alphabet) if character in alphabet else character
                for character in value
            )
    shuffled_characters = iter(rng.shuffled(filter(str.isalnum, value)))
    return _randomise_characters(
        "".join(
            next(shuffled_characters) if character.isalnum() else character
            for character in value
        ),
        rng,
    )


def _generate_street(value: str, padding: str, rng: _KeyedRandom) -> str:
    """Randomise the house number and street name, preserving the street type and particles."""

    def replace_token(match: re.Match) -> str:
        if match["house"]:
            return rng.choice("123456789") + _randomise_characters(
                padding + match["house"][1:], rng
            )
        return (
            match["kept"]
            or _random_syllables(SCRIPTS["LATIN"], len(match[0]), rng)[: len(match[0])]
        )

    preserved_pattern = rf"\b(?:{STREET_WORDS})\b|(?:{STREET_ENDINGS})\b"
    return re.sub(
        rf"(?P<kept>{preserved_pattern})|(?P<house>\d\w*)|\w+?(?=(?:{STREET_ENDINGS})?\b)",
        replace_token,
        value,
    )


def make_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Return a surrogate of the same kind, gender, script and format. Each ``attempt`` is an independent candidate."""
    rng = _KeyedRandom(key, kind, value, attempt)
    padding = "0" * (attempt // ATTEMPTS_PER_LENGTH)
    match kind:
        case "email":
            return _generate_email(value, padding, rng, key)
        case "card":
            return _generate_card(value, rng)
        case "iban":
            return _generate_iban(value, rng)
        case "ipv4":
            return _generate_ipv4(value, bool(padding), rng)
        case "ipv6":
            return _generate_secret(":".join(["ffff"] * 8) if padding else value, rng)
        case "mac":
            return _generate_secret("f" * len(value), rng)
        case "street":
            return _generate_street(value, padding, rng)
        case "secret":
            return _generate_secret(value + padding, rng)
        case "phone" | "ssn":
            return rng.choice(
                "0" if value[0] == "0" else "2345678"
            ) + _randomise_characters(value[1:] + padding, rng)
        case _:
            return _generate_name(kind, value, attempt, rng)


def _match_case(original: str, surrogate: str) -> str:
    return "".join(
        character.upper() if original[i : i + 1].isupper() else character
        for i, character in enumerate(surrogate)
    )


def match_format(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the separators and letter case of the mention it replaces."""
    if kind == "secret":
        return surrogate
    if kind in ("card", "iban", "mac", "phone", "ssn"):
        replacements = iter(surrogate if original.islower() else surrogate.upper())
        return "".join(
            [
                *(
                    next(replacements) if character.isalnum() else character
                    for character in original
                ),
                *replacements,
            ]
        )
    if original.isupper():
        return surrogate.upper()
    if kind.endswith("name"):
        return surrogate.capitalize()
    return " ".join(map(_match_case, original.split(" "), surrogate.split(" ")))
