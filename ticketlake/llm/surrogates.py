"""Generate keyed surrogates for PII entities and format them to match the original mentions."""

import hmac
import random
import string
import unicodedata
from typing import NamedTuple

from ticketlake.llm.entities import (
    GIVEN_NAMES,
    GROUPED_KINDS,
    iban_remainder,
    luhn_remainder,
)

# Number of length-preserving attempts. Later retries grow so a small value space is never exhausted.
_FORMAT_PRESERVING_ATTEMPTS = 8


class _Script(NamedTuple):
    """A script's letters and its given and family name suffixes by gender, for generating names."""

    consonants: str
    vowels: str
    given: dict[str, tuple[str, ...]]
    family: dict[str, tuple[str, ...]]


_SCRIPTS = {
    "LATIN": _Script(
        "bcdfghjklmnprstvz",
        "aeiou",
        given={
            "female": ("na", "lia", "ra", "bella", "tte"),
            "male": ("n", "rio", "mund", "s"),
        },
        family={
            "female": (),
            "male": ("son", "ton", "ndez", "berg", "lli", "rd", "wick"),
        },
    ),
    "CYRILLIC": _Script(
        "бвгдзклмнпрст",
        "аеиоу",
        given={"female": ("на", "лия", "слава"), "male": ("слав", "мир", "н")},
        family={
            "female": ("ова", "ева", "ина", "ская"),
            "male": ("ров", "нев", "лин", "вский"),
        },
    ),
    "GREEK": _Script(
        "βγδθκλμνπρστ",
        "αειο",
        given={"female": ("νία", "λίνα", "νίκη"), "male": ("κλής", "λάος", "νίδας")},
        family={"female": ("ου", "η", "ά"), "male": ("πουλος", "δάκης", "νίδης")},
    ),
}


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a value of the same kind, script and format. Nothing else leaks without the key."""
    rng = _make_keyed_rng(key, kind, value, attempt)
    extra_length = max(attempt - _FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    if kind.endswith("_name"):
        return _name(rng, kind.removesuffix("_name"), value, attempt)
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        # Seed the domain separately so addresses on the same domain share a surrogate domain.
        host = _randomize_characters(_make_keyed_rng(key, "domain", domain, 0), host)
        return f"{_randomize_characters(rng, local_part + '0' * extra_length)}@{host}.{tld}"
    if kind == "ipv4":
        octets = [_random_octet(rng, len(octet)) for octet in value.split(".")]
        return ".".join(octets) + _randomize_characters(rng, "0" * extra_length)
    value += "0" * extra_length
    if kind == "card":
        payload = value[0] + _randomize_characters(rng, value[1:-1])
        return payload + str(
            (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
        )
    if kind == "iban":
        country = value[:2]
        account = _randomize_characters(rng, value[4:])
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
    if kind in ("phone", "ssn"):
        return rng.choice("2345678") + _randomize_characters(rng, value[1:])
    if set(value) <= set(string.hexdigits + ":-"):
        digits = string.digits + (
            "ABCDEF" if value.isupper() else "abcdef" * value.islower()
        )
        return "".join(rng.choice(digits) if char.isalnum() else char for char in value)
    return _randomize_characters(rng, value)


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format a surrogate to match the case and separators of the original mention."""
    if kind in GROUPED_KINDS:
        chars = iter(surrogate.upper())
        grouped = [next(chars) if char.isalnum() else char for char in mention]
        return "".join([*grouped, *chars])
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind.endswith("_name"):
        return surrogate.title()
    cased = (
        new.upper() if old.isupper() else new for new, old in zip(surrogate, mention)
    )
    return "".join(cased) + surrogate[len(mention) :]


def _make_keyed_rng(key: bytes, kind: str, value: str, attempt: int) -> random.Random:
    return random.Random(
        hmac.digest(key, f"{kind} {attempt} {value}".encode(), "sha256")
    )


def _name(rng: random.Random, role: str, name: str, attempt: int) -> str:
    """Generate a name from syllables, or sample ``GIVEN_NAMES`` on a known name's first attempt."""
    script = _get_script(name[0])
    if script not in _SCRIPTS:
        return _randomize_characters(rng, name + name[-1] * (attempt // 2))
    known_names = GIVEN_NAMES.get((script, role), [])
    if name in known_names and attempt == 0:
        return rng.choice(known_names)
    consonants, vowels, given, family = _SCRIPTS[script]
    if role == "family":
        suffixes = family["female" if name.endswith(family["female"]) else "male"]
    else:
        suffixes = given.get(role, given["female"] + given["male"])
    syllables = [
        rng.choice(consonants) + rng.choice(vowels) for _ in range(2 + attempt // 2)
    ]
    suffix = rng.choice(suffixes)
    linking_consonant = "" if suffix[0] in consonants else rng.choice(consonants)
    return "".join(syllables) + linking_consonant + suffix


def _random_octet(rng: random.Random, n_digits: int) -> str:
    return str(rng.randrange(10 ** (n_digits - 1), min(10**n_digits, 255)))


def _randomize_characters(rng: random.Random, text: str) -> str:
    return "".join(rng.choice(_get_replacement_alphabet(char)) for char in text)


def _get_replacement_alphabet(char: str) -> str:
    """Return candidate replacements: digits for a digit, letters of the same class for a letter."""
    if char in string.digits:
        return string.digits
    if not char.isalnum():
        return char
    script = _get_script(char)
    if script in _SCRIPTS:
        letters = _SCRIPTS[script]
        is_vowel = unicodedata.normalize("NFD", char.lower())[0] in letters.vowels
        alphabet = letters.vowels if is_vowel else letters.consonants
        return alphabet.upper() if char.isupper() else alphabet
    block_chars = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    char_class = (script, unicodedata.category(char))
    return "".join(
        c
        for c in block_chars
        if (_get_script(c), unicodedata.category(c)) == char_class
    )


def _get_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]
