"""Pattern-based detection of personal identifiers (PII) and candidate identifier tokens."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

BASE_KINDS = ("email", "ip", "card", "phone")

# Every match from this module contains a digit or an at sign.
IDENTIFIER_HINT_PATTERN = "[0-9@]"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_QUOTED_KEY = re.compile(r"[\"']([A-Za-z0-9_-]{32,})[\"']")
_TOKEN_REST = re.compile(r"[0-9@][\w@./+-]*")
_TOKEN_START = re.compile(r"\w[\w./+-]*\Z")

_SHORTEST_TOKEN, _LONGEST_TOKEN = 6, 256


def find_seed_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each identifier detectable by its format alone.

    Matches of each kind are leftmost and non-overlapping; those that fail validation are dropped.
    A ``secret`` is a long quoted key with a digit and at least 16 distinct characters.
    """
    yield from (("email", *span) for span in _find_emails(text))
    for kind, pattern, group, is_valid in (
        ("ip", _IP, 0, _has_valid_octets),
        ("card", _CARD, 0, _is_card_number),
        ("phone", _PHONE, 0, lambda value: 8 <= len(_extract_digits(value)) <= 15),
        (
            "secret",
            _QUOTED_KEY,
            1,
            lambda value: _extract_digits(value) and len(set(value)) >= 16,
        ),
    ):
        for match in pattern.finditer(text):
            if is_valid(match[group]):
                yield kind, *match.span(group)


def find_candidate_identifiers(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of tokens of 6 to 256 characters that contain a digit or an at sign."""
    last_end = 0
    for match in _TOKEN_REST.finditer(text):
        search_start = max(last_end, match.start() - _LONGEST_TOKEN)
        search_start = max(search_start, text.rfind(" ", search_start, match.start()))
        prefix_match = _TOKEN_START.search(text, search_start, match.start())
        start = (prefix_match or match).start()
        last_end = match.end()
        length = len(text[start:last_end].rstrip("@./+-"))
        if (
            _SHORTEST_TOKEN <= length <= _LONGEST_TOKEN
            and start + length > match.start()
        ):
            yield start, start + length


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching the domain and scanning backward for the local part.

    Unlike a single regex, this runs in linear time on any input.
    """
    search_start = 0
    for match in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        search_start = match.start()
        if start < match.start():
            search_start = match.end()
            yield start, match.end()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _has_valid_octets(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card_number(text: str) -> bool:
    """Return whether ``text`` has 16 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(text)
    if not 16 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
