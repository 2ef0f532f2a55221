"""Detect PII and secrets in text, with a vectorised prefilter to skip texts that have none."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """
        alice amelia anna barbara camille carmen charlotte claire elena elizabeth emily emma fatima
        hannah isabel jane jennifer jessica julia laura linda lucia margaret maria marie mary monika
        olivia patricia petra priya sabine sarah sofia sophie susan ursula""".split(),
    (
        "LATIN",
        "male",
    ): """
        ahmed andreas antonio carlos charles daniel david diego françois george hans henry jacques
        james javier john josé joseph juan klaus luis matthew michael miguel nicolas pablo paul
        pedro peter pierre richard robert stefan thomas william wolfgang""".split(),
    (
        "CYRILLIC",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана".split(),
    (
        "CYRILLIC",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил сергей".split(),
    (
        "GREEK",
        "female",
    ): "αικατερίνη βασιλική γεωργία δήμητρα ελένη ειρήνη μαρία σοφία".split(),
    (
        "GREEK",
        "male",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας μιχάλης νίκος χρήστος".split(),
}
_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
# Honorifics and the gender that each implies.
_GENDER_BY_TITLE = {
    **dict.fromkeys("mr herr herrn monsieur señor sr господин κύριος".split(), "male"),
    **dict.fromkeys(
        "mrs ms miss frau madame mme mlle señora sra госпожа κυρία".split(), "female"
    ),
    **dict.fromkeys("dr prof".split(), "given"),
}

_NAME_PATTERN = r"\p{Lu}[\p{L}\p{M}]+(?:[-'’]\p{Lu}[\p{L}\p{M}]+)?"
_NAME_WORD_PATTERN = regex.compile(rf"(?<!\w)(?:\p{{Lu}}['’])?{_NAME_PATTERN}(?!\w)")
# Matches the space between two capitalised words. Starting with a literal keeps the search fast.
_SECOND_NAME_PATTERN = regex.compile(
    r" (?=\p{Lu})(?<=(?<!\w)(\p{Lu}\p{L}{1,12})(\.?) )"
)
_NAME_SEPARATOR_PATTERN = regex.compile(r" (?:\p{Lu}\. )?")

_EMAIL_LOCAL_PATTERN = re.compile(r"\w[\w.%+-]*\Z")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@(?:[^\W_][\w-]{0,62}\.){1,8}[^\W\d_]{2,24}")
_ASSIGNED_VALUE_PATTERN = re.compile(r"[=:] ?[\"']?([A-Za-z0-9][\w+/-]{7,})", re.ASCII)
_SECRET_KEYWORDS = "token|secret|password|passwd|pwd"
_SECRET_NAME_PATTERN = re.compile(
    rf"(?:{_SECRET_KEYWORDS}|(?:api|access|private|secret)[ _-]?key)\W{{0,6}}\Z",
    re.IGNORECASE,
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"


class Mention(NamedTuple):
    """An entity's span in a text. Mentions of the same entity share ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    doubled = (
        int(digit) << (position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(number, 10)) for number in doubled) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97


def _is_card(digits: str) -> bool:
    """Check for a card number. Any 16 digits pass, so mistyped numbers are still detected."""
    return len(digits) == 16 or (digits[0] in "3456" and luhn_remainder(digits) == 0)


def _is_iban(symbols: str) -> bool:
    return iban_remainder(symbols) == 1


def _is_ipv6(address: str) -> bool:
    try:
        return ipaddress.IPv6Address(address) is not None and len(address) >= 9
    except ValueError:
        return False


class _EntityPattern(NamedTuple):
    """A regex that captures an entity of this ``kind`` in group 1, validated by ``is_valid``."""

    kind: str
    expression: str
    is_valid: Callable[[str], bool] = bool


# Patterns are keyed by a cheap trigger regex and only run on texts that match it.
# Phone numbers are captured without the country code or leading zero, so that national and
# international formats resolve to the same entity.
_ENTITY_PATTERNS = {
    "AKIA": [_EntityPattern("secret", r"\bAKIA([0-9A-Z]{16})\b")],
    "gh._": [_EntityPattern("secret", r"\bgh[oprsu]_([0-9A-Za-z]{30,})")],
    "sk[-_]": [_EntityPattern("secret", r"\bsk[-_](?:live_|test_)?([0-9A-Za-z]{20,})")],
    ":[0-9A-Fa-f]{0,4}:": [
        _EntityPattern(
            "ipv6",
            r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])",
            _is_ipv6,
        )
    ],
    r"[0-9][ .-]?[0-9]": [
        _EntityPattern(
            "ipv4",
            rf"(?<![\w.])((?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN})(?!\w|\.\d)",
        ),
        _EntityPattern(
            "iban", r"\b([A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?\d{1,3})?)\b", _is_iban
        ),
        _EntityPattern("card", r"(?<![\w+])(?<!\d\.)(\d{13,19})\b", _is_card),
        _EntityPattern(
            "card", r"\b(\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5}))\b", _is_card
        ),
        _EntityPattern("ssn", r"(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])"),
        _EntityPattern(
            "phone",
            r"(?<![\w.])(?:\+?1[ .-]?)?\(?(\d{3}(?:\) ?|[.-])\d{3}[ .-]\d{4})\b",
        ),
        _EntityPattern("phone", r"\+[17][ .-]?(\d(?:[ .-]?\d){9})\b"),
        _EntityPattern(
            "phone",
            r"\+(?:7|[2-689]\d\d??)[ .-]?(?:\(0\) ?)?\(?(\d(?:\)?[ .-]?\d){6,10})\b",
        ),
        _EntityPattern(
            "phone",
            r"(?<![\w.])0([1-9](?:[ .]\d\d){4}|[1-9]\d{1,3}[ /]\d{3,4} ?\d{4})\b",
        ),
    ],
}
# Entity kinds whose values are normalised by stripping non-alphanumeric separators.
GROUPED_KINDS = frozenset({"phone", "card", "ssn", "iban"})


def _to_re2_pattern(expression: str) -> str:
    """Make a pattern RE2-compatible: drop lookarounds and replace separator backreferences."""
    return re.sub(r"\(\?<?![^()]*\)", "", expression).replace(r"\2", ".")


# Every text with a mention matches one of these RE2 patterns. Texts that match none are skipped,
# so any detector added to ``find_mentions`` must be covered here too.
_PREFILTER_PATTERNS = [
    r"\S@\S+\.\S",
    *(
        _to_re2_pattern(pattern.expression)
        for pattern in chain.from_iterable(_ENTITY_PATTERNS.values())
    ),
    rf"(?i:{_SECRET_KEYWORDS}|key)\W{{0,6}}{_ASSIGNED_VALUE_PATTERN.pattern}",
    rf"(?:^|\W)(?i:{'|'.join([*_GENDER_BY_TITLE, *_GENDER_BY_NAME])})\.? [A-Z[:^ascii:]]",
]


def may_have_mentions(texts: pa.Array) -> pa.Array:
    """Cheaply flag texts that may have mentions, with false positives but no false negatives."""
    return pc.match_substring_regex(
        texts, "|".join(f"(?:{pattern})" for pattern in _PREFILTER_PATTERNS)
    )


def find_mentions(text: str) -> list[Mention]:
    """Return a text's mentions in order, resolving overlaps to the leftmost-longest match."""
    candidates = [
        *_find_emails(text),
        *_find_pattern_mentions(text),
        *_find_assigned_secrets(text),
        *_find_person_names(text),
    ]
    mentions: list[Mention] = []
    for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def _find_emails(text: str) -> Iterator[Mention]:
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        if local := _EMAIL_LOCAL_PATTERN.search(
            text, max(domain.start() - 64, 0), domain.start()
        ):
            yield Mention(
                local.start(), domain.end(), "email", (local[0] + domain[0]).lower()
            )


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    triggered_patterns = (
        patterns
        for trigger, patterns in _ENTITY_PATTERNS.items()
        if re.search(trigger, text)
    )
    for kind, expression, is_valid in chain.from_iterable(triggered_patterns):
        for match in re.finditer(expression, text, re.ASCII):
            value = match[1] if kind == "secret" else match[1].lower()
            if kind in GROUPED_KINDS:
                value = "".join(filter(str.isalnum, value))
            if is_valid(value):
                yield Mention(*match.span(1), kind, value)


def _find_assigned_secrets(text: str) -> Iterator[Mention]:
    """Yield values assigned to a key such as ``token``, if they are quoted or contain a digit."""
    for match in (
        _ASSIGNED_VALUE_PATTERN.finditer(text) if "=" in text or ":" in text else ()
    ):
        is_literal = text[match.start(1) - 1] in "\"'" or any(
            map(str.isdigit, match[1])
        )
        if is_literal and _SECRET_NAME_PATTERN.search(
            text, max(match.start() - 20, 0), match.start()
        ):
            yield Mention(*match.span(1), "secret", match[1])


def _find_person_names(text: str) -> Iterator[Mention]:
    """Yield all occurrences of words identified as part of a person's name anywhere in the text."""
    kind_by_word: dict[str, str] = {}
    for match in _SECOND_NAME_PATTERN.finditer(text):
        first_word = match[1].lower()
        if first_word in _GENDER_BY_TITLE:
            gender = _GENDER_BY_TITLE[first_word]
            parts = _extract_name_parts(text, match.start(), most=2)
        elif first_word in _GENDER_BY_NAME and not match[2]:
            gender = _GENDER_BY_NAME[first_word]
            parts = [first_word, *_extract_name_parts(text, match.start(), most=1)]
            parts = parts if len(set(parts)) > 1 else []
        else:
            continue
        for part in parts:
            default_kind = "family" if part == parts[-1] else gender
            kind_by_word.setdefault(
                part, f"{_GENDER_BY_NAME.get(part, default_kind)}_name"
            )
    for word in _NAME_WORD_PATTERN.finditer(text) if kind_by_word else ():
        if kind := kind_by_word.get(word[0].lower()):
            yield Mention(*word.span(), kind, word[0].lower())


def _extract_name_parts(text: str, offset: int, most: int) -> list[str]:
    """Read up to ``most`` name parts from ``offset``, skipping initials and stopping at a title."""
    parts: list[str] = []
    while len(parts) < most and (
        separator := _NAME_SEPARATOR_PATTERN.match(text, offset)
    ):
        word = _NAME_WORD_PATTERN.match(text, separator.end())
        if not word or word[0].lower() in _GENDER_BY_TITLE:
            break
        parts.append(word[0].lower())
        offset = word.end()
    return parts
