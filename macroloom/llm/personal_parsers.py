"""PII anchor patterns, and the parsers that expand an anchor match to a span and validate it.

A single Aho-Corasick pass finds all anchors. Each parser takes the text, the anchor's start and
end, and a lower bound for backward scans (``floor``), and returns ``(start, end, is_valid)``.
A parser is not called again within the range it consumed, so scanning any text takes linear time.
"""

from ipaddress import IPv6Address
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

import ahocorasick

_Extent = tuple[int, int, bool]

_DIGITS = frozenset(digits)
_ALPHANUMERIC = frozenset(ascii_letters + digits)
_CAPITALS_AND_DIGITS = frozenset(ascii_uppercase + digits)
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_URL_AUTHORITY_CHARS = _ALPHANUMERIC | set("-._~%!$&*+=:@")
_SECRET_CHARS = _ALPHANUMERIC | set("-_+/=.~!@#$%^&*")
_IPV6_CHARS = frozenset(hexdigits + ":")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")
# Digit group lengths of card numbers as they are commonly printed or typed.
_CARD_LAYOUTS = {(14,), (15,), (16,), (19,), (4, 6, 4), (4, 6, 5), (4, 4, 4, 4)}


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    base: bool


def _forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, floor: int, allowed: frozenset[str]) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str,
    pos: int,
    allowed: frozenset[str],
    separators: tuple[str, ...],
    most: int | None = None,
) -> tuple[list[str], int]:
    """Return groups of allowed characters delimited by single separators, and their end offset."""
    groups, end = [], pos
    while len(groups) != most and (group_end := _forward(text, pos, allowed)) > pos:
        groups.append(text[pos:group_end])
        end = group_end
        pos = group_end + next(
            (len(sep) for sep in separators if text.startswith(sep, group_end)), 0
        )
    return groups, end


def _parse_email(
    text: str, start: int, end: int, floor: int, dots: tuple[str, ...] = (".",)
) -> _Extent:
    span_start = _scan_backward(text, start, floor, _EMAIL_LOCAL_CHARS)
    labels, span_end = _scan_groups(text, end, _DOMAIN_LABEL_CHARS, dots)
    return (
        (span_start, span_end, True)
        if span_start < start and len(labels) > 1
        else (floor, floor, False)
    )


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> _Extent:
    return _parse_email(
        text, start, end, floor, (".", " [dot] ", "[dot]", " (dot) ", "(dot)")
    )


def _parse_ipv4(text: str, start: int, _end: int, _floor: int) -> _Extent:
    octets, span_end = _scan_groups(text, start, _DIGITS, (".",), most=4)
    if len(octets) < 4:
        return start, start + len(octets[0]), False
    return (
        start,
        span_end,
        all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, _end: int, _floor: int) -> _Extent:
    groups, span_end = _scan_groups(text, start, _DIGITS, (" ", "-"))
    number = "".join(groups)
    return start, span_end, 12 <= len(number) <= 19 and _passes_luhn(number)


def _parse_adjoined_card(text: str, start: int, _end: int, _floor: int) -> _Extent:
    """Parse digit groups that are formatted as a card number and adjacent to another number."""
    groups, _ = _scan_groups(text, start, _DIGITS, (" ", "-"), most=4)
    for n_groups in range(1, len(groups) + 1):
        number = "".join(groups[:n_groups])
        layout = tuple(map(len, groups[:n_groups]))
        # A list of years can also match a card layout.
        looks_like_years = n_groups > 1 and number.startswith(("1", "20"))
        if layout in _CARD_LAYOUTS and not looks_like_years and _passes_luhn(number):
            span_end = start + len(number) + n_groups - 1
            contexts = (
                text[max(start - 2, 0) : start][::-1],
                text[span_end : span_end + 2],
            )
            return (
                start,
                span_end,
                any(ctx[1:] in _DIGITS and ctx[0] in " -" for ctx in contexts),
            )
    return start, start + len(groups[0]), False


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _scan_phone_digits(text: str, pos: int) -> tuple[int, int]:
    """Scan phone characters and return the offset after the last digit, and the digit count."""
    digit_positions = [
        i for i in range(pos, _forward(text, pos, _PHONE_CHARS)) if text[i] in _DIGITS
    ]
    return digit_positions[-1] + 1 if digit_positions else pos, len(digit_positions)


def _parse_phone(text: str, start: int, end: int, _floor: int) -> _Extent:
    span_end, n_digits = _scan_phone_digits(text, end)
    return start, span_end, 9 <= n_digits <= 15 and text[end] in _DIGITS


def _parse_adjoined_phone(text: str, start: int, end: int, _floor: int) -> _Extent:
    """Parse a phone number followed by another number, taking as many digit groups as fit."""
    scan_end, total_digits = _scan_phone_digits(text, end)
    pos, n_digits = end, 0
    for group in text[end:scan_end].split(" "):
        n_digits += sum(char in _DIGITS for char in group)
        if n_digits > 15:
            break
        pos += len(group) + 1
    length, n_digits = _scan_phone_digits(text[end:pos], 0)
    return (
        start,
        end + length,
        total_digits > 15 and n_digits >= 9 and text[end] in _DIGITS,
    )


def _parse_local_phone(text: str, _start: int, end: int, _floor: int) -> _Extent:
    span_start = _forward(text, end, _KEYWORD_SEPARATORS)
    span_end, n_digits = _scan_phone_digits(text, span_start)
    return span_start, span_end, 7 <= n_digits <= 15


def _parse_url_credentials(text: str, start: int, end: int, _floor: int) -> _Extent:
    """Parse a URL through its authority. The match is valid only if it includes user info."""
    authority = text[end : _forward(text, end, _URL_AUTHORITY_CHARS)].rstrip(".!:")
    userinfo, _, host = authority.rpartition("@")
    return start, end + len(authority), bool(userinfo and host)


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> _Extent:
    span_start = _scan_backward(text, start, floor, _IPV6_CHARS)
    span_end = _forward(text, end, _IPV6_CHARS)
    try:
        IPv6Address(text[span_start:span_end])
    except ValueError:
        return span_start, span_end, False
    return (
        span_start,
        span_end,
        sum(map(bool, text[span_start:span_end].split(":"))) >= 3,
    )


def _parse_iban(text: str, _start: int, end: int, _floor: int) -> _Extent:
    """Parse the longest sequence of groups after the keyword that passes the mod-97 checksum."""
    span_start = _forward(text, end, _KEYWORD_SEPARATORS)
    groups, span_end = _scan_groups(
        text, span_start, _CAPITALS_AND_DIGITS, (" ",), most=9
    )
    while len(iban := "".join(groups)) >= 15:
        rotated_digits = (str(int(char, 36)) for char in iban[4:] + iban[:4])
        if (
            len(iban) <= 34
            and iban[:2].isalpha()
            and int("".join(rotated_digits)) % 97 == 1
        ):
            return span_start, span_end, True
        span_end -= len(groups.pop()) + 1
    return span_start, span_start, False


def _parse_account_number(text: str, _start: int, end: int, _floor: int) -> _Extent:
    span_start = _forward(text, end, _KEYWORD_SEPARATORS)
    groups, span_end = _scan_groups(text, span_start, _DIGITS, (" ", "-"))
    return span_start, span_end, 6 <= len("".join(groups)) <= 20


def _parse_ssn(text: str, _start: int, end: int, _floor: int) -> _Extent:
    span_start = _forward(text, end, _KEYWORD_SEPARATORS)
    groups, span_end = _scan_groups(text, span_start, _DIGITS, (" ", "-"), most=3)
    return span_start, span_end, [len(group) for group in groups] in ([3, 2, 4], [9])


def _parse_assigned_secret(text: str, _start: int, end: int, _floor: int) -> _Extent:
    """Parse the value assigned to the keyword, rejecting short or purely alphabetic values."""
    span_start = _forward(text, end, _KEYWORD_SEPARATORS)
    value = text[span_start : _forward(text, span_start, _SECRET_CHARS)].rstrip(".")
    is_assigned = not {":", "="}.isdisjoint(text[end:span_start])
    return (
        span_start,
        span_start + len(value),
        is_assigned and len(value) >= 8 and not value.isalpha(),
    )


def _parse_prefixed_key(text: str, start: int, end: int, _floor: int) -> _Extent:
    span_end = _forward(text, end, _ALPHANUMERIC)
    return start, span_end, span_end - end == _KEY_LENGTHS.get(text[start:end])


# Well-known access key prefixes, mapped to the number of characters after the prefix.
_KEY_LENGTHS = {"AKIA": 16, "ghp_": 36}
_SCHEMES = (
    "http",
    "https",
    "ftp",
    "sftp",
    "ssh",
    "postgres",
    "postgresql",
    "mysql",
    "redis",
)

# Each rule is (kind, parser, anchors). Rule order breaks ties between spans with the same start.
_BASE_RULES = (
    ("email", _parse_email, ("@",)),
    ("ip", _parse_ipv4, tuple(digits)),
    ("card", _parse_card, tuple(digits)),
    ("phone", _parse_phone, ("+",)),
)
_RULES = (
    *_BASE_RULES,
    ("adjoined_card", _parse_adjoined_card, tuple(digits)),
    ("adjoined_phone", _parse_adjoined_phone, ("+",)),
    ("spelled_email", _parse_obfuscated_email, (" [at] ", "[at]", " (at) ", "(at)")),
    ("login", _parse_url_credentials, tuple(f"{scheme}://" for scheme in _SCHEMES)),
    ("ipv6", _parse_ipv6, ("::", *(f"{digit}:" for digit in digits))),
    ("local_phone", _parse_local_phone, ("tel", "phone", "telephone", "mobile", "fax")),
    ("iban", _parse_iban, ("iban",)),
    (
        "account",
        _parse_account_number,
        ("account", "account no", "account number", "acct"),
    ),
    ("ssn", _parse_ssn, ("ssn", "social security number")),
    (
        "secret",
        _parse_assigned_secret,
        ("token", "password", "passwd", "secret", "api_key", "apikey"),
    ),
    ("key", _parse_prefixed_key, tuple(_KEY_LENGTHS)),
)


class PiiScanner:
    """Detects PII spans in text."""

    def __init__(self) -> None:
        rules_by_anchor: dict[str, list[int]] = {}
        for rule_id, (_, _, anchors) in enumerate(_RULES):
            for anchor in anchors:
                for variant in {
                    anchor,
                    anchor.upper(),
                    anchor.title(),
                    anchor.capitalize(),
                }:
                    rules_by_anchor.setdefault(variant, []).append(rule_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, rule_ids in rules_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), anchor[0].isalpha(), rule_ids))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return valid spans sorted by start, then rule order. Keywords must start a word."""
        matches, floors = [], [0] * len(_RULES)
        for last_index, (length, is_keyword, rule_ids) in self._anchors.iter(text):
            anchor_start = last_index + 1 - length
            if is_keyword and text[anchor_start - 1 : anchor_start].isalnum():
                continue
            for rule_id in rule_ids:
                if anchor_start >= floors[rule_id]:
                    start, end, is_valid = _RULES[rule_id][1](
                        text, anchor_start, last_index + 1, floors[rule_id]
                    )
                    if end > start:
                        floors[rule_id] = end
                    if is_valid:
                        matches.append((start, rule_id, end))
        return [
            Span(_RULES[rule_id][0], start, end, rule_id < len(_BASE_RULES))
            for start, rule_id, end in sorted(matches)
        ]
