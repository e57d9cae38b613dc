"""Find PII in a single text: rule-based matches and candidate identifier tokens.

Every regex here runs in linear time, even on very long or adversarial input.
"""

import re
import string
from collections.abc import Callable, Collection, Iterator
from itertools import compress, count

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Matches digit groups such as (030) 555-0100, or any token containing a digit or an @.
_CANDIDATE = re.compile(
    r"(?<![\w@.%+-])(?:"
    r"[(+]?[0-9]++(?:[ ().-]{1,2}[0-9]++(?![\w@]))*+(?![.%+-]?[\w@])"
    r"|[\w.%+-]*?[0-9@](?:[\w.@%+-]*\w)?"
    r")"
)
_MIN_CANDIDATE_CHARS = 6

_TOKEN = re.compile(r"@?\w(?:[\w.@%+'’-]*\w)?")
_WORD_BOUNDARY = re.compile(r"(?<!\w)|(?!\w)")

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 3
_CONTEXT_WORD = re.compile(r"[^\W\d]+|\d+")


def find_rule_matches(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, kind)`` for every email address, IP address, card and phone number.

    Each kind is scanned independently, left to right. Matches that fail validation are discarded
    entirely.
    """
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    matches = [(start, end, "email") for start, end in _find_emails(text)]
    for kind, pattern, is_valid in rules:
        matches += [
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return matches


def find_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` span of every substring that looks like an identifier."""
    spans = (match.span() for match in _CANDIDATE.finditer(text))
    return ((start, end) for start, end in spans if end - start >= _MIN_CANDIDATE_CHARS)


def tokens(text: str) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` span of every word, number or handle, regardless of format."""
    return [match.span() for match in _TOKEN.finditer(text)]


def find_adjacent_tokens(
    text: str, predicate: Callable[[str], bool]
) -> list[tuple[int, int]]:
    """Return the spans of the tokens immediately before and after those matching ``predicate``."""
    match_indices = list(compress(count(), map(predicate, _TOKEN.findall(text))))
    spans = tokens(text) if match_indices else []
    adjacent_indices = {index + offset for index in match_indices for offset in (-1, 1)}
    return [
        spans[index] for index in sorted(adjacent_indices) if 0 <= index < len(spans)
    ]


def stretches(text: str, lengths: Collection[int]) -> Iterator[tuple[int, int]]:
    """Return every ``(start, end)`` span of the given ``lengths`` that does not split a word."""
    boundaries = {match.start() for match in _WORD_BOUNDARY.finditer(text)}
    return (
        (start, start + size)
        for start in boundaries
        for size in lengths
        if start + size in boundaries
    )


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line context patterns, e.g. ``reach me at _`` or ``_ is my number``."""
    before = extract_context_words(
        text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    )
    after = extract_context_words(text[end : end + _CONTEXT_CHARS].partition("\n")[0])
    sizes = range(1, _CONTEXT_WORDS + 1)
    return [
        *(" ".join([*before[-size:], "_"]) for size in sizes if size <= len(before)),
        *(" ".join(["_", *after[:size]]) for size in sizes if size <= len(after)),
    ]


def extract_context_words(text: str) -> list[str]:
    """Split ``text`` into lowercase words for context patterns, normalizing numbers to ``0``."""
    return [
        "0" if word.isdigit() else word for word in _CONTEXT_WORD.findall(text.lower())
    ]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain, then scanning backwards for the local part."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]
