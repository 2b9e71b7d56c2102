"""Detect rule-based PII matches and other candidate identifiers in a single text."""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from skyledger.llm.stop_words import STOP_WORDS

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = f"{string.ascii_letters}{string.digits}._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind prevents the search from restarting at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATE_PREFILTER = re.compile(r"[0-9@_\[(]")
_OBFUSCATED_DOTS = (" dot ", " DOT ")
# All quantifiers are bounded to keep matching linear-time on any input.
_OBFUSCATED_DOMAIN = (
    r" ?[\[(]at[\])] ?[\w-]{1,64}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,64}){1,8}"
)
_OBFUSCATED_EMAIL = rf"[\w.+-]{{1,64}}(?i:{_OBFUSCATED_DOMAIN}| at [\w-]{{1,64}}(?: dot [\w-]{{1,64}}){{1,8}})"
_ACCOUNT_CODE = r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?\b"
_DIGIT_GROUPS = (
    r"[+(]?[0-9]{1,12}(?:(?:\)?[ .-]\(?|\))[0-9]{1,12}){1,8}(?![\w@]|[.:/-]\w)"
)
# Treat a label such as "Tel:" as context, even when no space follows it.
_NOT_LABEL_LOOKAHEAD = r"(?![A-Fa-f]{0,20}[G-Zg-z][A-Za-z]{0,20}:[^/])"
# Match the whole token, then check it for ``_IDENTIFIER_CHAR``. A search can only restart inside a token after a
# colon, so the lookahead that skips plain words stops there, which keeps matching linear-time.
_TOKEN = rf"(?=[\w.%+/-]*?[0-9@_:]){_NOT_LABEL_LOOKAHEAD}(?P<token>[\w@+][\w.%+@:/-]*)"
_IDENTIFIER_CHAR = re.compile(r"[0-9@_]")
_CANDIDATE = re.compile(
    rf"(?<![\w.%+@/-])(?:{_OBFUSCATED_EMAIL}|{_ACCOUNT_CODE}|{_DIGIT_GROUPS}|{_TOKEN})"
)
# Heuristic pattern for each entry in ``PII_KINDS``.
_KIND_PATTERNS = tuple(
    map(
        re.compile,
        (
            r"(?i)@|\bat\b",
            r":.*:|^[0-9]+(\.[0-9]+){3}$",
            r"([0-9] ?-?){13}",
            r"^[\W0-9]+$",
        ),
    )
)
_DATE = re.compile(
    r"[0-9]{4}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{4}"
)
_MIN_CANDIDATE_LENGTH = 6

_CONTEXT_CHARS = 60
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]+")
_DIGITS = re.compile(r"[0-9]+")


def find_seed_spans(text: str) -> list[tuple[int, int, int]]:
    """Return (start, index into ``PII_KINDS``, end) for the leftmost, non-overlapping rule-based matches of each kind.

    An IP address needs four octets up to 255, a card number 14 to 19 digits that pass the Luhn check, and a phone
    number a plus sign and 10 to 15 digits. A match that fails validation is dropped without retrying its substrings.
    """
    spans_by_kind = (
        _find_email_spans(text),
        (
            match.span()
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        (
            match.span()
            for match in _CARD.finditer(text)
            if _passes_luhn_check(_extract_digits(match[0]))
        ),
        (
            match.span()
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    return sorted(
        (start, kind, end)
        for kind, spans in enumerate(spans_by_kind)
        for start, end in spans
    )


def find_mentions(text: str | None) -> list[tuple[int, int | None, int]]:
    """Return the seed spans, then the candidate identifiers (kind ``None``) that overlap no seed and are not dates."""
    if not text or not (
        _CANDIDATE_PREFILTER.search(text)
        or any(dot in text for dot in _OBFUSCATED_DOTS)
    ):
        return []
    seeds = find_seed_spans(text)
    starts = [start for start, _, _ in seeds]
    max_ends = [0, *accumulate((end for _, _, end in seeds), max)]
    candidates = (
        (start, end)
        for start, end in _find_candidate_spans(text)
        if end - start >= _MIN_CANDIDATE_LENGTH
    )
    non_overlapping = (
        (start, end)
        for start, end in candidates
        if max_ends[bisect_left(starts, end)] <= start
    )
    return seeds + [
        (start, None, end)
        for start, end in non_overlapping
        if not _DATE.fullmatch(text, start, end)
    ]


def guess_kind(value: str) -> int | None:
    """Return the index of the first entry in ``PII_KINDS`` whose heuristic pattern matches ``value``, or ``None``."""
    return next(
        (kind for kind, pattern in enumerate(_KIND_PATTERNS) if pattern.search(value)),
        None,
    )


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a mention's context patterns, such as ``write to _`` or ``to _ for``, using tokens on the same line.

    Each pattern has two or three lowercased tokens, with numbers normalized to 0. At least one token must be a
    word that is not a stop word.
    """
    before = _tokenize_context(
        text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2]
    )
    after = _tokenize_context(text[end : end + _CONTEXT_CHARS].partition("\n")[0])
    before = ["^", *before][-3:]
    after = [*after, "$"][:2]
    patterns = (
        [*before, "_"],
        [*before[-2:], "_"],
        [before[-1], "_", after[0]],
        ["_", *after],
    )
    return sorted(
        {
            " ".join(pattern)
            for pattern in patterns
            if len(pattern) > 2 and any(map(_is_content_word, pattern))
        }
    )


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate identifier spans. A token of any length qualifies if it contains a digit, ``@`` or ``_``."""
    pos = 0
    while match := _CANDIDATE.search(text, pos):
        (start, pos), token = match.span(), match["token"]
        if token is None:
            yield start, pos
        elif _IDENTIFIER_CHAR.search(token):
            yield start, start + len(token.rstrip(".%+@:/-"))
        else:
            # An obfuscated email address may still start after the last colon.
            pos = start + token.rindex(":") + 1


def _is_content_word(token: str) -> bool:
    return token.isalpha() and token not in STOP_WORDS


def _tokenize_context(context: str) -> list[str]:
    return _CONTEXT_TOKEN.findall(_DIGITS.sub("0", context.lower()))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching the domain and scanning left, which is linear-time on long runs of letters."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _is_octet(part: str) -> bool:
    return not part[:-3].strip("0") and int(part[-3:]) <= 255


def _passes_luhn_check(digits: str) -> bool:
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
