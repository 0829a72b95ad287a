"""Scan a single text for PII in known formats and for candidate identifiers."""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

import regex

KINDS = ("email", "ip", "card", "phone")
IDENTIFIER = "identifier"
# Patterns for card and phone numbers that their own regex missed because of adjacent digits.
CARD_FORM, PHONE_FORM = "<card>", "<phone>"
# The pattern assigned to every span that `SeedMatcher` finds.
SEED_FORM = "<seed>"

# (*SKIP) skips a whole run that cannot start a match. It does not affect the results, and keeps the
# search linear on very long runs.
_EMAIL = regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PHONE_DIGITS = range(9, 16)

# A card number formatted in groups of 4-4-4-4 or 4-6-5, at the start or end of a run of digits.
_CARD_DIGIT_GROUPS = r"[3-6][0-9]{3}(?:(?: [0-9]{4}){3}| [0-9]{6} [0-9]{5})"
_FORMATTED_CARD = re.compile(rf"^{_CARD_DIGIT_GROUPS}\b|\b{_CARD_DIGIT_GROUPS}$")

_TOKEN = re.compile(r"[A-Za-z0-9_]++(?:[-./+][A-Za-z0-9_]++)*+")
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s\"']")
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARACTERS = 60

# A field value is either quoted or ends at whitespace, a closing quote or the next field.
_ASSIGNMENT = r"""[\s"']*+[=:](?:[=>]++(?=[\s"']))?\s*+"""
_QUOTED_VALUE = re.compile(r"""("{3}|'{3}|["'])((?:\\.|(?!\1)[^\\\n])*+)\1""")
_BARE_VALUE = re.compile(r"""["']?((?:(?!["'](?!\w)|[&,;]["']?\w++["']?[=:])\S)*+)""")
_TRAILING_PUNCTUATION = ".,;:)]}>"
_WORD_BOUNDARY = r"(?!(?<=[A-Za-z0-9_])[A-Za-z0-9_])"

# Any text with a mention contains an "@", a long run of digits and separators, a digit in a long
# token, or a match for one of `SeedMatcher.signs`.
MENTION_PREFILTER = (
    r"[0-9@](?:(?<=@)|[0-9 ().-]{8}"
    rf"|[\w./+-]{{0,{_MIN_IDENTIFIER_LENGTH - 1}}}(?<=[\w./+-]{{{_MIN_IDENTIFIER_LENGTH}}}))"
)

Span = tuple[str, int, int]


class SeedMatcher:
    """Matcher for literal `entities`, the values of named `fields` and regex `formats`.

    Seeds may have any length and contain any characters. `signs` holds prefilter regexes for Spark:
    any text that contains a seed matches at least one of them.
    """

    def __init__(
        self,
        entities: Iterable[str] = (),
        fields: Iterable[str] = (),
        formats: Iterable[str] = (),
    ) -> None:
        entity_regex = "|".join(map(re.escape, sorted(entities, key=len, reverse=True)))
        field_regex = "|".join(map(re.escape, fields))
        self.signs = list(formats)
        self._searches = [
            regex.compile(f"{_WORD_BOUNDARY}(?:{pattern}){_WORD_BOUNDARY}", regex.ASCII)
            for pattern in self.signs
        ]
        self._entities = self._fields = None
        if entity_regex:
            self._entities = regex.compile(
                f"{_WORD_BOUNDARY}(?:{entity_regex}){_WORD_BOUNDARY}"
            )
            self.signs.append(entity_regex)
        if field_regex:
            self._fields = re.compile(rf"(?<!\w)(?i:{field_regex}){_ASSIGNMENT}")
            self.signs.append(rf"(?iu:{field_regex})[^\w=:]*+[=:]")

    def spans(self, text: str) -> set[Span]:
        """Return (kind, start, end) for each seed in `text`."""
        offsets = [
            match.span()
            for pattern in self._searches
            for match in pattern.finditer(text)
        ]
        if self._entities:
            offsets += (
                match.span() for match in self._entities.finditer(text, overlapped=True)
            )
        if self._fields and ("=" in text or ":" in text):
            offsets += self._values(text)
        return {(IDENTIFIER, start, end) for start, end in offsets if start < end}

    def _values(self, text: str) -> Iterator[tuple[int, int]]:
        cursor = 0
        for field in self._fields.finditer(text):
            if quoted := _QUOTED_VALUE.match(text, field.end()):
                yield quoted.span(2)
            elif field.end() >= cursor:
                start, cursor = _BARE_VALUE.match(text, field.end()).span(1)
                yield start, start + len(
                    text[start:cursor].rstrip(_TRAILING_PUNCTUATION)
                )


def find_known_spans(text: str) -> list[Span]:
    """Return (kind, start, end) for each email address, IPv4 address, card and phone number.

    Each kind is scanned independently, left to right. Matches that fail validation are dropped.
    """
    detectors = (
        ("email", _EMAIL.finditer(text) if "@" in text else (), bool),
        ("ip", _IP.finditer(text), _is_ipv4_address),
        ("card", _CARD.finditer(text), _is_card),
        ("phone", _PHONE.finditer(text), _is_phone),
    )
    return [
        (kind, *match.span())
        for kind, matches, is_valid in detectors
        for match in matches
        if is_valid(match[0])
    ]


def extract_mentions(text: str, seeds: SeedMatcher = SeedMatcher()) -> list[tuple]:
    """Return (kind, start, end, instance, patterns) for known spans, seeds and candidates."""
    seed_spans = seeds.spans(text)
    if not seed_spans and not any(map(text.__contains__, "0123456789@")):
        return []
    known_spans = find_known_spans(text)
    known_spans += _find_adjacent_numbers(text, set(known_spans))
    spans = [
        *known_spans,
        *_exclude_contained_spans(
            known_spans, sorted(seed_spans.union(_find_candidate_identifiers(text)))
        ),
    ]
    return [
        (
            kind,
            start,
            end,
            text[start:end],
            _extract_patterns(text, start, end)
            + [SEED_FORM] * ((kind, start, end) in seed_spans),
        )
        for kind, start, end in spans
    ]


def _find_adjacent_numbers(text: str, known_spans: set[Span]) -> Iterator[Span]:
    """Yield spans of card and phone numbers adjacent to another number, such as an expiry date."""
    for match in _CARD.finditer(text):
        if ("card", *match.span()) not in known_spans:
            for card in _FORMATTED_CARD.finditer(match[0]):
                if _is_card(card[0]):
                    yield IDENTIFIER, match.start() + card.start(), match.start() + card.end()
    for match in _PHONE.finditer(text):
        if ("phone", *match.span()) not in known_spans and (
            length := _phone_prefix_length(match[0])
        ):
            yield IDENTIFIER, match.start(), match.start() + length


def _phone_prefix_length(candidate: str) -> int:
    """Return the length of the longest prefix that is a phone number followed by a space, or 0."""
    digit_ends = islice(
        (end for end, char in enumerate(candidate, 1) if char.isdigit()),
        max(_PHONE_DIGITS),
    )
    prefixes = (candidate[:end] for end in digit_ends if candidate.startswith(" ", end))
    return max(map(len, filter(_is_phone, prefixes)), default=0)


def _find_candidate_identifiers(text: str) -> Iterator[Span]:
    """Yield spans of tokens that contain a digit and meet the minimum identifier length."""
    for token in _TOKEN.finditer(text):
        value = token[0]
        if (
            len(value) >= _MIN_IDENTIFIER_LENGTH
            and not value.isalpha()
            and _extract_digits(value)
        ):
            yield IDENTIFIER, *token.span()


def _exclude_contained_spans(
    known_spans: list[Span], spans: list[Span]
) -> Iterator[Span]:
    """Yield the `spans` that are not fully contained in any of `known_spans`."""
    known_spans = sorted(known_spans, key=lambda span: span[1])
    starts = [start for _, start, _ in known_spans]
    max_ends = [0, *accumulate((end for _, _, end in known_spans), max)]
    for kind, start, end in spans:
        if max_ends[bisect_left(starts, start + 1)] < end:
            yield kind, start, end


def _extract_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's lexical patterns, based on its surrounding tokens and its own shape.

    Context patterns use two tokens, since a single common word would match every number after it.
    For the same reason, generic shape patterns apply only to tokens that start with letters.
    """
    left_tokens = _CONTEXT_TOKEN.findall(
        text[max(0, start - _CONTEXT_CHARACTERS) : start].lower()
    )
    right_tokens = _CONTEXT_TOKEN.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    patterns = [
        " ".join(
            [
                *left_tokens[len(left_tokens) - num_left :],
                "<>",
                *right_tokens[: 2 - num_left],
            ]
        )
        for num_left in range(3)
        if len(left_tokens) >= num_left and len(right_tokens) >= 2 - num_left
    ]
    value = text[start:end]
    if value[:2].isalpha():
        punctuation = "".join(sorted({char for char in value if not char.isalnum()}))
        patterns.append(f"<{value[:2]}{punctuation} {len(value)}>")
    elif _CARD.fullmatch(value) and _is_card(value):
        patterns.append(CARD_FORM)
    elif _PHONE.fullmatch(value) and _is_phone(value):
        patterns.append(PHONE_FORM)
    return patterns


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ipv4_address(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone(found: str) -> bool:
    return len(_extract_digits(found)) in _PHONE_DIGITS


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
