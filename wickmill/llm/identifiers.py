"""Detect PII in known formats, and find candidate strings that may be other identifiers."""

import hashlib
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

SEED_KINDS = ("email", "ip", "card", "phone")
SECRET_KIND = "secret"
DISCOVERED_KIND = "identifier"

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Anchoring at the first digit of a number finds the same addresses without rescanning long numbers.
_IPV4_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_RE = re.compile(r"[^0-9]")
# A value assigned to a credential-like name, or a token with a well-known provider prefix.
_SECRET_RE = re.compile(
    r"(?i:key|secret|token|passw(?:or)?d)[\"']? ?[:=] ?[\"']?([A-Za-z0-9_/+-]{8,}+=*)"
    r"|\b((?:AKIA|gh[pousr]_|sk[-_]|xox[abp]-)[A-Za-z0-9_-]{16,}+)"
)

# Digit groups, or a single alphanumeric token with optional internal punctuation.
_CANDIDATE_RE = re.compile(
    r"\(?\d{2,}\)?(?:[ -]\d{2,})+(?![\w./-]\w|\w)|@?\w+(?:[.@/+-]\w+)*"
)
_IDENTIFIER_HINT_RE = re.compile(r"[\d@_]")
# Dates, years, counts, amounts and measurements, which are not PII.
_NON_IDENTIFIER_RE = re.compile(
    r"\d{4}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{1,4}|[12]\d{3}[ /-][12]\d{3}"
    r"|\d{1,5}|\d+\.\d+|\d{1,4}-?[^\W\d_]+"
)
_CONTEXT_TOKEN_RE = re.compile(r"[^\W\d_]+|\d+|[^\w\s]")
_CONTEXT_CHARS = 80
# Number of tokens (before, after) a mention to include in each context pattern.
_PATTERN_SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))


class Span(NamedTuple):
    """A range of code points, end exclusive."""

    start: int
    end: int
    kind: str


def find_seed_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. Those that fail validation are dropped.
    """
    spans = list(_find_email_spans(text))
    for kind, pattern, is_valid in (
        ("ip", _IPV4_RE, _is_ipv4_address),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        spans += [
            Span(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_secret_spans(text: str) -> list[Span]:
    """Find keys, tokens and passwords by prefix or assigned name. Values must contain a digit."""
    value_spans = (match.span(match.lastindex) for match in _SECRET_RE.finditer(text))
    return [
        Span(*span, SECRET_KIND)
        for span in value_spans
        if _NON_DIGIT_RE.sub("", text[slice(*span)])
    ]


def instance_key(value: str) -> str:
    """Return the lowercased value, or its SHA-256 digest if the value is longer than the digest."""
    digest = hashlib.sha256(value.lower().encode()).hexdigest()
    return value.lower() if len(value) <= len(digest) else f"#{digest}"


def find_candidate_spans(text: str, seed_spans: list[Span]) -> Iterator[Span]:
    """Yield spans of any length that contain a digit, ``@`` or ``_`` and do not overlap a seed."""
    seed_mask = bytearray(len(text))
    for start, end, _ in seed_spans:
        seed_mask[start:end] = b"\1" * (end - start)
    position = 0
    while hint_match := _IDENTIFIER_HINT_RE.search(text, position):
        position = max(text.rfind(" ", position, hint_match.start()) + 1, position)
        for match in _CANDIDATE_RE.finditer(text, position):
            if match.end() > hint_match.start():
                break
        else:
            return
        position, value = match.end(), match[0]
        if value.strip("_") and _IDENTIFIER_HINT_RE.search(value):
            if (
                not _NON_IDENTIFIER_RE.fullmatch(value)
                and seed_mask.find(1, *match.span()) < 0
            ):
                yield Span(*match.span(), DISCOVERED_KIND)


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return the lexical patterns around a span, e.g. ``call me on _``, that contain a word."""
    left_tokens = _tokenize_context(
        text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    )
    right_tokens = _tokenize_context(text[span.end : span.end + _CONTEXT_CHARS])
    patterns = (
        [*left_tokens[len(left_tokens) - n_left :], "_", *right_tokens[:n_right]]
        for n_left, n_right in _PATTERN_SHAPES
        if n_left <= len(left_tokens) and n_right <= len(right_tokens)
    )
    return [" ".join(tokens) for tokens in patterns if any(map(str.isalpha, tokens))]


def _tokenize_context(context: str) -> list[str]:
    return [
        "0" if token.isdigit() else token
        for token in _CONTEXT_TOKEN_RE.findall(context.lower())
    ]


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails in linear time by matching the domain, then scanning back over the local part."""
    min_start = 0
    for match in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < match.start():
            yield Span(start, match.end(), "email")
            min_start = match.end()
        else:
            min_start = match.start()


def _is_ipv4_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _NON_DIGIT_RE.sub("", value)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_NON_DIGIT_RE.sub("", value)) <= 15
