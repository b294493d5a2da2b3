"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, URL schemes, digit pairs, and keywords such
as "account" or "password". A small parser then expands each anchor to a full span and validates it.
Parsers never backtrack past their previous match, so the scan is linear in the text length. No
shuffle is needed.

Span offsets are in code points, end exclusive. Spans of the same kind are leftmost and
non-overlapping, and a match that fails validation is discarded entirely. Null and empty texts have
no spans.
"""

import itertools
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickweir.functions.columns import ColumnOrName
from tickweir.llm.texts import map_texts

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters) | _DIGITS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_URL_CHARS = _ALPHANUMERIC | set("-._~:/?#[]@!$&()*+,;=%")
_IBAN_CHARS = frozenset(string.ascii_uppercase) | _DIGITS
_SECRET_CHARS = _ALPHANUMERIC | set("_-+/=!@#$%^&*")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")

_SCHEMES = ("http://", "https://", "ftp://", "ssh://")
_ACCOUNT_KEYWORDS = ("account", "account no", "account number", "acct", "iban")
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api key",
    "apikey",
)


class Span(NamedTuple):
    """The kind and character offsets of a PII value in a text."""

    kind: str
    start: int
    end: int


class _Match(NamedTuple):
    """A parser result. Scanning for the same kind resumes at ``end``, even if it is invalid."""

    start: int
    end: int
    is_valid: bool


def _find_run_end(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _find_run_start(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _iter_group_ends(
    text: str, pos: int, allowed: frozenset[str], separators: str
) -> Iterator[int]:
    """Yield the end offsets of ``allowed`` runs joined by single separators, from ``pos``."""
    while (end := _find_run_end(text, pos, allowed)) > pos:
        yield end
        if not text.startswith(tuple(separators), end):
            return
        pos = end + 1


def _parse_email(text: str, anchor: range, floor: int) -> _Match | None:
    start = _find_run_start(text, anchor.start, _EMAIL_LOCAL_CHARS, floor)
    label_ends = list(_iter_group_ends(text, anchor.stop, _DOMAIN_LABEL_CHARS, "."))
    return (
        _Match(start, label_ends[-1], True)
        if start < anchor.start and len(label_ends) > 1
        else None
    )


def _parse_ip(text: str, anchor: range, floor: int) -> _Match | None:
    start = _find_run_start(text, anchor.start, _DIGITS, floor)
    ends = list(itertools.islice(_iter_group_ends(text, start, _DIGITS, "."), 4))
    if len(ends) < 4:
        return None
    octets = [octet.lstrip("0") for octet in text[start : ends[-1]].split(".")]
    return _Match(
        start,
        ends[-1],
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, anchor: range, floor: int) -> _Match:
    end = max(_iter_group_ends(text, anchor.start, _DIGITS, " -"))
    digits = text[anchor.start : end].replace(" ", "").replace("-", "")
    return _Match(anchor.start, end, 13 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, anchor: range, floor: int) -> _Match:
    end = _find_run_start(
        text,
        _find_run_end(text, anchor.stop, _PHONE_CHARS),
        _PHONE_CHARS - _DIGITS,
        floor,
    )
    n_digits = sum(character in _DIGITS for character in text[anchor.start : end])
    return _Match(anchor.start, end, 9 <= n_digits <= 15)


def _parse_url(text: str, anchor: range, floor: int) -> _Match:
    """Parse a URL, which is PII only if it has user info, a ``/~`` path or query parameters."""
    rest = text[anchor.stop : _find_run_end(text, anchor.stop, _URL_CHARS)].rstrip(
        ".,;:!?)]"
    )
    is_pii = "@" in rest or "/~" in rest or "=" in rest.partition("?")[2]
    return _Match(anchor.start, anchor.stop + len(rest), is_pii)


def _parse_account(text: str, anchor: range, floor: int) -> _Match | None:
    """Parse an IBAN with a valid checksum, or an account number of 6 to 20 digits."""
    start = _find_value_start(text, anchor)
    if start is None:
        return None
    if text[start] in _DIGITS:
        end = max(_iter_group_ends(text, start, _DIGITS, " -"))
        return _Match(start, end, 6 <= sum(map(str.isdigit, text[start:end])) <= 20)
    ends = itertools.islice(_iter_group_ends(text, start, _IBAN_CHARS, " "), 9)
    valid_ends = [end for end in ends if _is_iban(text[start:end].replace(" ", ""))]
    return _Match(start, valid_ends[-1], True) if valid_ends else None


def _parse_secret(text: str, anchor: range, floor: int) -> _Match | None:
    """Parse a secret assigned with ``:`` or ``=``: at least 8 characters, not all letters."""
    start = _find_value_start(text, anchor)
    if start is None or not {":", "="} & set(text[anchor.stop : start]):
        return None
    end = max(_iter_group_ends(text, start, _SECRET_CHARS, "."), default=start)
    return _Match(start, end, end - start >= 8 and not text[start:end].isalpha())


def _find_value_start(text: str, keyword: range) -> int | None:
    """Return the offset of a keyword's value, or None if absent or the keyword is inside a word."""
    start = _find_run_end(text, keyword.stop, _KEYWORD_SEPARATORS)
    follows_alnum = keyword.start > 0 and text[keyword.start - 1].isalnum()
    return start if keyword.stop < start < len(text) and not follows_alnum else None


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) << (pos % 2) for pos, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_iban(code: str) -> bool:
    if not (15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()):
        return False
    return (
        int("".join(str(int(character, 36)) for character in code[4:] + code[:4])) % 97
        == 1
    )


def _digit_pairs(*separators: str) -> list[str]:
    return [
        "".join(pair)
        for pair in itertools.product(string.digits, separators, string.digits)
    ]


def _case_variants(keywords: tuple[str, ...]) -> list[str]:
    return [
        convert(keyword)
        for keyword in keywords
        for convert in (str.lower, str.capitalize, str.title, str.upper)
    ]


# Maps each PII kind to its anchors and parser. Anchors must be unique across kinds.
_RULES: dict[str, tuple[list[str], Callable[[str, range, int], _Match | None]]] = {
    "email": (["@"], _parse_email),
    "ip": (_digit_pairs("."), _parse_ip),
    "card": (_digit_pairs("", " ", "-"), _parse_card),
    "phone": ([f"+{digit}" for digit in string.digits], _parse_phone),
    "url": (_case_variants(_SCHEMES), _parse_url),
    "account": (_case_variants(_ACCOUNT_KEYWORDS), _parse_account),
    "secret": (_case_variants(_SECRET_KEYWORDS), _parse_secret),
}


class PiiScanner:
    """PII detector backed by an Aho-Corasick automaton over all anchors."""

    def __init__(self):
        self._automaton = ahocorasick.Automaton()
        for kind, (anchors, parser) in _RULES.items():
            for anchor in anchors:
                self._automaton.add_word(anchor, (kind, len(anchor), parser))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return spans sorted by kind (email, ip, card, phone, url, account, secret) and start."""
        spans_by_kind = {kind: [] for kind in _RULES}
        resume_pos = dict.fromkeys(_RULES, 0)
        for end_index, (kind, length, parser) in self._automaton.iter(text):
            anchor = range(end_index + 1 - length, end_index + 1)
            if anchor.start >= resume_pos[kind] and (
                match := parser(text, anchor, resume_pos[kind])
            ):
                resume_pos[kind] = match.end
                if match.is_valid:
                    spans_by_kind[kind].append(Span(kind, match.start, match.end))
        return list(itertools.chain(*spans_by_kind.values()))

    def masked(self, text: str) -> str | None:
        """Return the text with each span replaced by a placeholder, or None if it has no spans."""
        segments, cursor = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span.start, -span.end)
        ):
            if start >= cursor:
                segments += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*segments, text[cursor:]]) if segments else None


def find_pii_spans(text: ColumnOrName) -> Column:
    """Return the result of ``PiiScanner.spans`` as an array of (kind, start, end) structs."""
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )
    return map_texts(
        lambda texts: map(PiiScanner().spans, texts), pa.list_(span_type), text
    )


def redact_pii(text: ColumnOrName) -> Column:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Nulls are preserved. Only
    modified texts are serialized back from the Python workers.
    """
    redacted_text = map_texts(
        lambda texts: map(PiiScanner().masked, texts), pa.string(), text
    )
    return F.coalesce(redacted_text, text)
