"""Detection patterns, validation and format-preserving permutations for each PII type.

A rewrite function returns None if the match fails validation. Separators and letter case are normalized before
permuting and restored afterwards, so variants of a value share a pseudonym while keeping their own formatting.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from claimwing.llm.pii.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

# Month names in English, German, French and Spanish.
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_GERMAN_MONTHS = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()

# English ordinal suffixes by day of month. All other days use "th".
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

# Valid values for each part of a US social security number: area, group and serial.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# Valid IPv4 octet values by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# International calling codes: one- and two-digit codes are listed explicitly; the rest have three digits.
_CALLING_CODE = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d"

_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_ORDINAL_DAY = rf"{_DAY}(?P<ordinal>st|nd|rd|th)?"

# IBANs written in groups of four. Try every length, longest first, so a trailing uppercase word cannot cause a miss.
_IBAN_GROUPS = [
    rf"(?: [A-Z\d]{{4}}){{{n}}}{tail}"
    for n in range(7, 1, -1)
    for tail in (r" [A-Z\d]{1,3}", "")
]

# The digits of an IPv6 group without its leading zeros.
_SIGNIFICANT_HEX_PATTERN = re.compile(r"[1-9a-f][0-9a-f]*", re.IGNORECASE)


class PiiFormat(NamedTuple):
    """The detection pattern and rewrite function for one format of a PII type."""

    kind: str
    pattern: re.Pattern[str]
    rewrite: Callable[[re.Match[str], FeistelCipher], str | None]


def _permute_card_number(match: re.Match[str], cipher: FeistelCipher) -> str | None:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""
    digits = _extract_digits(match[0])
    if _compute_luhn_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_alphanumeric(
        digits[1:-1], cipher, f"card {digits[0]}"
    )
    return _apply_template(match[0], payload + _compute_luhn_digit(payload))


def _permute_iban(match: re.Match[str], cipher: FeistelCipher) -> str | None:
    iban = match[0].replace(" ", "")
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if (
        not 11 <= len(account) <= 30
        or _compute_iban_check_digits(country, account) != check_digits
    ):
        return None
    account = _permute_alphanumeric(account, cipher, f"iban {country}")
    return _apply_template(
        match[0], country + _compute_iban_check_digits(country, account) + account
    )


def _permute_ssn(match: re.Match[str], cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if not all(
        part in valid_values
        for part, valid_values in zip(parts, _SSN_PARTS, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.permute_symbols(parts, _SSN_PARTS, "ssn"))


def _permute_ipv4_address(match: re.Match[str], cipher: FeistelCipher) -> str | None:
    octets, ranges = zip(
        *((int(octet), _OCTET_RANGES[len(octet)]) for octet in match[0].split(".")),
        strict=True,
    )
    if not all(
        octet in valid_values
        for octet, valid_values in zip(octets, ranges, strict=True)
    ):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, ranges, "ip")))


def _permute_ipv6_address(match: re.Match[str], cipher: FeistelCipher) -> str | None:
    """Permute an IPv6 address, preserving optional zeros. Reject matches with under three nonzero groups, like slices."""
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return None
    if len(
        groups := _SIGNIFICANT_HEX_PATTERN.findall(match[0].lower())
    ) < 3 or not _extract_digits(match[0]):
        return None
    indexed_chars = [
        (index, char) for group in groups for index, char in enumerate(group)
    ]
    alphabets = [
        "abcdef" if char.isalpha() else string.digits[0 if index else 1 :]
        for index, char in indexed_chars
    ]
    permuted = iter(cipher.permute_symbols("".join(groups), alphabets, "ipv6"))
    address = _SIGNIFICANT_HEX_PATTERN.sub(
        lambda group: _apply_template(group[0], permuted), match[0]
    )
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(match[0], address, strict=True)
    )


def _permute_phone_number(match: re.Match[str], cipher: FeistelCipher) -> str:
    """Permute only the national number, so it gets the same pseudonym with or without a calling code."""
    return match[0].removesuffix(match["number"]) + _permute_alphanumeric(
        match["number"], cipher, "phone"
    )


def _permute_email(match: re.Match[str], cipher: FeistelCipher) -> str:
    return f"{_permute_alphanumeric(match['mailbox'], cipher, 'email ' + match['host'].lower())}@{match['host']}"


def _permute_date(
    match: re.Match[str], cipher: FeistelCipher, calendars: Sequence[list[str]] = ()
) -> str | None:
    month_names = next((names for names in calendars if match["month"] in names), None)
    month = (
        month_names.index(match["month"]) + 1 if month_names else int(match["month"])
    )
    try:
        elapsed = date(int(match["year"]), month, int(match["day"])) - FIRST_DAY
    except ValueError:
        return None
    new_date = FIRST_DAY + timedelta(
        cipher.permute(elapsed.days, (LAST_DAY - FIRST_DAY).days + 1, "date")
    )
    replacements = {
        part: str(getattr(new_date, part)).zfill(len(match[part]))
        for part in ("year", "month", "day")
    }
    if month_names:
        replacements["month"] = month_names[new_date.month - 1]
    if match.groupdict().get("ordinal"):
        replacements |= {
            "day": str(new_date.day),
            "ordinal": _ORDINAL_SUFFIXES.get(new_date.day, "th"),
        }
    formatted = match[0]
    for part in sorted(replacements, key=match.start, reverse=True):
        start, end = (offset - match.start() for offset in match.span(part))
        formatted = formatted[:start] + replacements[part] + formatted[end:]
    return formatted


def _compile_number_pattern(
    pattern: str, joiners: str = ".-", may_follow: str = "(?!)"
) -> re.Pattern[str]:
    """Compile `pattern` to match ASCII digits only, never inside a word or a longer number delimited by `joiners`."""
    return re.compile(
        rf"(?<![^\W_])(?<!\d[{joiners}])(?a:{pattern})(?:(?={may_follow})|(?![^\W_]|[{joiners}]\d))"
    )


def _build_month_name_format(
    before_month: str, after_month: str, *calendars: list[str]
) -> PiiFormat:
    """Build a date format that matches any month name in `calendars`."""
    month_pattern = "|".join(name for names in calendars for name in names)
    pattern = _compile_number_pattern(
        f"{before_month}(?P<month>{month_pattern}){after_month}"
    )
    return PiiFormat("date", pattern, partial(_permute_date, calendars=calendars))


FORMATS = (
    PiiFormat(
        "email",
        re.compile(
            r"(?P<mailbox>\w[\w.%+'-]{0,63})@(?P<host>(?:[\w-]{1,63}\.)+[^\W\d_]{2,})"
        ),
        _permute_email,
    ),
    *(
        PiiFormat(
            "iban", _compile_number_pattern(rf"[A-Z]{{2}}\d\d{account}"), _permute_iban
        )
        for account in (r"[A-Z\d]{11,30}", *_IBAN_GROUPS)
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            rf"\+(?:{_CALLING_CODE})(?P<number>(?:[ .()-]{{0,2}}\d){{10}})"
        ),
        _permute_phone_number,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            rf"\+(?:{_CALLING_CODE})(?P<number>(?:[ .()-]{{0,2}}\d){{7,12}})"
        ),
        _permute_phone_number,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            r"(?:1[.-])?(?P<number>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4})"
        ),
        _permute_phone_number,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(r"(?P<number>\(\d{3}\) ?\d{3} \d{4})"),
        _permute_phone_number,
    ),
    PiiFormat(
        "card",
        _compile_number_pattern(r"[2-6]\d{12,18}|[2-6]\d{3}([ -])\d{6}\1\d{4,5}"),
        _permute_card_number,
    ),
    PiiFormat(
        "card",
        _compile_number_pattern(r"[2-9]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}"),
        _permute_card_number,
    ),
    PiiFormat("ssn", _compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    PiiFormat(
        "ip",
        _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}", joiners="."),
        _permute_ipv4_address,
    ),
    PiiFormat(
        "ip",
        _compile_number_pattern(
            r"(?i:[\da-f]{1,4}(?:::?[\da-f]{1,4}){2,7}(?:::)?)", joiners=".:"
        ),
        _permute_ipv6_address,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(rf"{_YEAR}-{_MONTH}-{_DAY}", may_follow=r"T\d"),
        _permute_date,
    ),
    PiiFormat(
        "date", _compile_number_pattern(rf"{_DAY}-{_MONTH}-{_YEAR}"), _permute_date
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(
            rf"{_YEAR}([/.]){_MONTH}\2{_DAY}", joiners=".", may_follow=r"T\d"
        ),
        _permute_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(rf"{_MONTH}/{_DAY}/{_YEAR}", joiners="."),
        _permute_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(rf"{_DAY}([/.]){_MONTH}\2{_YEAR}", joiners="."),
        _permute_date,
    ),
    _build_month_name_format(
        rf"{_ORDINAL_DAY} (?:of )?", rf"\.?,? {_YEAR}", _MONTHS, _SHORT_MONTHS
    ),
    _build_month_name_format(
        "", rf"\.? {_ORDINAL_DAY},? {_YEAR}", _MONTHS, _SHORT_MONTHS
    ),
    _build_month_name_format(f"{_DAY}-", f"-{_YEAR}", _SHORT_MONTHS),
    _build_month_name_format(rf"{_DAY}\. ", f" {_YEAR}", _GERMAN_MONTHS),
    _build_month_name_format(f"{_DAY} ", f" {_YEAR}", _FRENCH_MONTHS),
    _build_month_name_format(f"{_DAY} de ", f" del? {_YEAR}", _SPANISH_MONTHS),
)


def _permute_alphanumeric(text: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute the letters and digits of `text` as one sequence, preserving each character's script and case."""
    symbols = [char for char in text if char.isalnum()]
    folded = [_fold_case(char) for char in symbols]
    permuted = cipher.permute_symbols(
        folded, [_get_alphabet(char) for char in folded], tweak
    )
    recased = (
        new if old == folded_char else new.upper()
        for old, folded_char, new in zip(symbols, folded, permuted, strict=True)
    )
    return _apply_template(text, recased)


def _fold_case(char: str) -> str:
    return char.lower() if char.lower().upper() == char else char


def _get_alphabet(char: str) -> str:
    """Return the replacement alphabet for `char`: characters of the same class in its block of 128 code points."""
    if char.isascii():
        return string.digits if char.isdigit() else string.ascii_lowercase
    block_start = ord(char) // 128 * 128
    return "".join(
        other
        for other in map(chr, range(block_start, block_start + 128))
        if _classify_char(other) == _classify_char(char)
    )


def _classify_char(char: str) -> tuple[bool, ...]:
    has_uppercase = char.upper() != char and char.upper().lower() == char
    return char.isalnum(), char.isalpha(), _fold_case(char) == char, has_uppercase


def _apply_template(template: str, symbols: Iterable[str]) -> str:
    remaining = iter(symbols)
    return "".join(next(remaining) if char.isalnum() else char for char in template)


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _compute_luhn_digit(payload: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def _compute_iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02}"
