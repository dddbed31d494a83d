"""PII formats and their detection, validation, parsing and formatting rules.

A value is parsed into a mixed-radix numeral: an array of ``symbols``, each less than its entry in ``radices``. Every
such array represents a valid value with the same layout, so any permutation of the set of arrays preserves the format.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# The number of days in the supported date range, factored into two radices.
_DAY_RADICES = 17, 4297
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_ABBREVIATED_MONTHS = ["Sept", *_SHORT_MONTHS]
_MONTH_NAME_PATTERN = (
    rf"(?i:{'|'.join(_MONTHS)}|(?:{'|'.join(_ABBREVIATED_MONTHS)})\.?)"
)
_MONTH_NUMBER_PATTERN = r"(?:0?\d|1[0-2])"
_DAY_PATTERN = r"\d\d?(?i:st|nd|rd|th)?"
_YEAR_PATTERN = r"(?:19|20)\d\d"
_DATE_FIELD_PATTERN = r"\b(?!(?i:of) )[A-Za-z0-9]+"

_DIGIT_PATTERN = "[0-9]"
_NUMBER_PATTERN = "[0-9]+"
# Only cased letters count, because uncased scripts may not put spaces around a value.
ALPHANUMERIC = r"\p{LC}0-9"
_EMAIL_PATTERN = rf"[{ALPHANUMERIC}][{ALPHANUMERIC}._%+-]{{0,63}}+@(?:[{ALPHANUMERIC}-]{{1,63}}\.){{1,8}}\p{{LC}}{{2,24}}"
# Inclusive bounds of contiguous code point ranges: digits, then Latin, Greek, Cyrillic, Armenian and Georgian letters.
_ALPHABET_RANGES = "09 az AZ àö ÀÖ øþ ØÞ αρ ΑΡ σω ΣΩ ая АЯ ѐџ ЀЏ աֆ ԱՖ აჰ".split()
# Matches any character in those ranges, except in an email address's top-level domain.
_EMAIL_SYMBOL_PATTERN = rf"[{''.join(map('-'.join, _ALPHABET_RANGES))}](?=.*\.)"
_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEX_DIGIT_PATTERN = "[0-9A-Fa-f]"
_HEXTET_PATTERN = f"(?::{_HEX_DIGIT_PATTERN}{{1,4}})"
# Public IPv6 addresses start with 2 and have eight groups, or fewer when compressed with "::".
_IPV6_PATTERN = f"2{_HEX_DIGIT_PATTERN}{{3}}(?:{_HEXTET_PATTERN}{{7}}|{_HEXTET_PATTERN}{{0,5}}:{_HEXTET_PATTERN}{{1,6}})"
_UNASSIGNED_SSN_AREA = 666

# Country codes by IBAN length. Length is the only way to tell where an IBAN ends and the next number starts.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
)

_GROUPED_CARD_PATTERN = r"\d{4}(?:[ -]\d{4}){3}"
_GROUP_CHARS, _GROUPED_CARD_CHARS = 5, 19
# Card network (IIN) prefixes.
_CARD_NETWORK_PATTERN = "^(?:2[2-7]|[3-6])"
# A run of four-digit groups longer than a card number, excluding any group that starts a date or an address.
DIGIT_GROUPS_PATTERN = (
    rf"\d{{4}}(?:[ -]\d{{4}}(?![{ALPHANUMERIC}@]|[./]\d|-\d\d-)){{4,}}+"
)


@dataclass(frozen=True)
class PiiFormat:
    """A PII format: ``read`` parses a value to a (symbols, radices) struct, null if invalid; ``write`` formats symbols."""

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace successive matches of ``pattern`` in ``text`` with the elements of ``replacements``."""
    return F.concat_ws(
        "",
        F.zip_with(
            F.split(text, pattern),
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
    )


def _mixed_radix_numeral(symbols: Column, radices: Column) -> Column:
    return F.struct(
        symbols.cast("array<int>").alias("symbols"), radices.alias("radices")
    )


def _decimal_numeral(digits: Column) -> Column:
    return _mixed_radix_numeral(digits, F.array_repeat(F.lit(10), F.size(digits)))


def _extract_ints(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _trim_array(values: Column, n_leading: Column | int, n_trailing: int = 0) -> Column:
    return F.slice(values, n_leading + 1, F.size(values) - n_leading - n_trailing)


def _luhn_check_digit(payload: Column) -> Column:
    weighted = F.transform(
        F.reverse(payload),
        lambda digit, index: F.when(
            (index % 2 == 0) & (digit < 9), 2 * digit % 9
        ).otherwise(digit),
    )
    return F.pmod(
        -F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit), 10
    )


def _parse_card(value: Column) -> Column:
    """Parse a Luhn-valid card number, excluding the network digit (preserved) and the check digit (recomputed)."""
    return let(
        _extract_ints(value, _DIGIT_PATTERN),
        lambda digits: F.when(
            _luhn_check_digit(_trim_array(digits, 0, 1)) == F.element_at(digits, -1),
            _decimal_numeral(_trim_array(digits, 1, 1)),
        ),
    )


def _format_card(value: Column, symbols: Column) -> Column:
    payload = F.array_prepend(symbols, value.substr(1, 1).cast("int"))
    return replace_matches(
        value, _DIGIT_PATTERN, F.array_append(payload, _luhn_check_digit(payload))
    )


def split_around_cards(digit_groups: Column) -> Column:
    """Split a ``DIGIT_GROUPS_PATTERN`` match so that each card number, scanning left to right, is a separate part.

    Otherwise, a year or order number before a card would be parsed as its first group and fail the Luhn check.
    """

    def get_card_offset(window: Column, index: Column) -> Column:
        return F.when(
            window.rlike(_CARD_NETWORK_PATTERN) & _parse_card(window).isNotNull(),
            index * _GROUP_CHARS,
        )

    def append_card_bounds(bounds: Column, start: Column) -> Column:
        is_disjoint = start >= F.element_at(bounds, -1)
        return F.when(
            is_disjoint, F.concat(bounds, F.array(start, start + _GROUPED_CARD_CHARS))
        ).otherwise(bounds)

    def split_at_bounds(bounds: Column) -> Column:
        ends = F.array_append(_trim_array(bounds, 1), F.length(digit_groups))
        return F.zip_with(
            bounds,
            ends,
            lambda start, end: F.substr(digit_groups, start + 1, end - start),
        )

    windows = F.regexp_extract_all(
        digit_groups, F.lit(rf"(?=({_GROUPED_CARD_PATTERN}))\d{{4}}"), 1
    )
    return F.aggregate(
        F.transform(windows, get_card_offset),
        F.lit([0]).cast("array<int>"),
        append_card_bounds,
        split_at_bounds,
    )


def _iban_remainder(value: Column) -> Column:
    rotated = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), value.substr(1, 4)), F.lit("[A-Z0-9]"), 0
    )
    numbers = F.transform(
        rotated, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )


def _parse_iban(value: Column) -> Column:
    """Parse an IBAN that passes the mod-97 check, excluding letters (preserved) and check digits (recomputed)."""
    return F.when(
        _iban_remainder(value) == 1,
        _decimal_numeral(_trim_array(_extract_ints(value, _DIGIT_PATTERN), 2)),
    )


def _format_iban(value: Column, symbols: Column) -> Column:
    return let(
        replace_matches(value, _DIGIT_PATTERN, F.concat(F.lit([0, 0]), symbols)),
        lambda iban: F.overlay(
            iban, F.format_string("%02d", 98 - _iban_remainder(iban)), 3
        ),
    )


def _parse_ssn(value: Column) -> Column:
    area, group, serial = (
        F.split_part(value, F.lit("-"), F.lit(part)).cast("int") for part in (1, 2, 3)
    )
    is_valid = (
        area.between(1, 899)
        & (area != _UNASSIGNED_SSN_AREA)
        & (group > 0)
        & (serial > 0)
    )
    symbols = F.array(
        area - 1 - (area > _UNASSIGNED_SSN_AREA).cast("int"), group - 1, serial - 1
    )
    return F.when(is_valid, _mixed_radix_numeral(symbols, F.lit([898, 99, 9999])))


def _format_ssn(_: Column, symbols: Column) -> Column:
    area = symbols[0] + 1 + (symbols[0] + 1 >= _UNASSIGNED_SSN_AREA).cast("int")
    return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


def _phone_prefix_length(value: Column) -> Column:
    """Return the number of leading digits to leave unchanged to preserve the country code."""
    return F.when(value.startswith("+1"), 1).when(value.startswith("+"), 3).otherwise(0)


def _parse_phone(value: Column) -> Column:
    digits = _extract_ints(value, _DIGIT_PATTERN)
    return F.when(
        F.size(digits).between(9, 15),
        _decimal_numeral(_trim_array(digits, _phone_prefix_length(value))),
    )


def _format_phone(value: Column, symbols: Column) -> Column:
    return replace_matches(
        value,
        _DIGIT_PATTERN,
        F.concat(
            F.slice(
                _extract_ints(value, _DIGIT_PATTERN), 1, _phone_prefix_length(value)
            ),
            symbols,
        ),
    )


def _select_by_digit_count(
    octet: Column, one_digit: int, two_digits: int, three_digits: int
) -> Column:
    return (
        F.when(octet < 10, one_digit)
        .when(octet < 100, two_digits)
        .otherwise(three_digits)
    )


def _parse_ipv4(value: Column) -> Column:
    """Parse an IPv4 address, using radices that preserve each octet's digit count."""
    octets = _extract_ints(value, _NUMBER_PATTERN)
    symbols = F.transform(
        octets, lambda octet: octet - _select_by_digit_count(octet, 0, 10, 100)
    )
    return _mixed_radix_numeral(
        symbols,
        F.transform(octets, lambda octet: _select_by_digit_count(octet, 10, 90, 156)),
    )


def _format_ipv4(value: Column, symbols: Column) -> Column:
    octets = F.zip_with(
        _extract_ints(value, _NUMBER_PATTERN),
        symbols,
        lambda octet, symbol: symbol + _select_by_digit_count(octet, 0, 10, 100),
    )
    return replace_matches(value, _NUMBER_PATTERN, octets)


def _parse_ipv6(value: Column) -> Column:
    """Parse an IPv6 address, excluding the first digit so it remains public. Omitted zeros are not expanded."""
    digits = _trim_array(F.regexp_extract_all(value, F.lit(_HEX_DIGIT_PATTERN), 0), 1)
    numeral = _mixed_radix_numeral(
        F.transform(digits, lambda digit: F.conv(digit, 16, 10)),
        F.array_repeat(F.lit(16), F.size(digits)),
    )
    return F.when(F.regexp_count(value, F.lit(":")) <= 7, numeral)


def _format_ipv6(value: Column, symbols: Column) -> Column:
    formatted = replace_matches(
        value,
        _HEX_DIGIT_PATTERN,
        F.array_prepend(F.transform(symbols, lambda symbol: F.hex(symbol)), "2"),
    )
    return F.when(value.rlike("[A-F]"), formatted).otherwise(F.lower(formatted))


def _map_alphabet_range(character: Column, func: Callable[[int, int], int]) -> Column:
    """Apply ``func`` to the first and last code points of the alphabet range containing ``character``."""
    return F.coalesce(
        *(
            F.when(character.between(*bounds), func(*map(ord, bounds)))
            for bounds in _ALPHABET_RANGES
        )
    )


def _parse_email(value: Column) -> Column:
    """Parse an email address into case-insensitive alphabet offsets. Letters outside the known ranges are preserved."""
    characters = F.regexp_extract_all(value, F.lit(_EMAIL_SYMBOL_PATTERN), 0)
    radices = F.transform(
        characters,
        lambda character: _map_alphabet_range(
            character, lambda first, last: last - first + 1
        ),
    )
    symbols = F.transform(
        characters,
        lambda character: F.ascii(character) - _map_alphabet_range(character, min),
    )
    return _mixed_radix_numeral(symbols, radices)


def _format_email(value: Column, symbols: Column) -> Column:
    characters = F.regexp_extract_all(value, F.lit(_EMAIL_SYMBOL_PATTERN), 0)
    replacements = F.zip_with(
        characters,
        symbols,
        lambda character, symbol: F.format_string(
            "%c", _map_alphabet_range(character, min) + symbol
        ),
    )
    return replace_matches(value, _EMAIL_SYMBOL_PATTERN, replacements)


def _format_month(new_date: Column, original: Column, value: Column) -> Column:
    """Format the month of ``new_date`` in the style of the ``original`` month field."""
    is_abbreviated = F.initcap(original).isin(_ABBREVIATED_MONTHS) & (
        (F.initcap(original) != "May") | value.rlike("[.-]")
    )
    name = F.when(is_abbreviated, F.monthname(new_date)).otherwise(
        F.element_at(F.lit(_MONTHS), F.month(new_date))
    )
    return F.when(
        original.rlike(_DIGIT_PATTERN), _match_zero_padding(F.month(new_date), value)
    ).otherwise(_match_case(name, original))


def _format_day(new_date: Column, original: Column, value: Column) -> Column:
    """Format the day of month of ``new_date`` in the style of the ``original`` day field."""
    number = F.day(new_date)
    suffix = F.when(
        ~number.between(11, 13), F.get(F.lit(["st", "nd", "rd"]), number % 10 - 1)
    )
    ordinal = F.concat(number.cast("string"), F.coalesce(suffix, F.lit("th")))
    return F.when(original.rlike("[A-Za-z]"), _match_case(ordinal, original)).otherwise(
        _match_zero_padding(number, value)
    )


def _match_case(word: Column, original: Column) -> Column:
    return (
        F.when(~original.rlike("[a-z]"), F.upper(word))
        .when(~original.rlike("[A-Z]"), F.lower(word))
        .otherwise(word)
    )


def _match_zero_padding(number: Column, value: Column) -> Column:
    """Zero-pad to two digits if the original date has a leading zero, or has no single-digit field or month name."""
    is_padded = value.rlike(r"\b0") | ~value.rlike(r"\b\d\b|[A-Za-z]")
    return F.when(is_padded, F.format_string("%02d", number)).otherwise(
        number.cast("string")
    )


def _build_date_format(field_order: str, pattern: str) -> PiiFormat:
    """Build a date format for a ``field_order`` such as "ymd". A date maps to the same new date in every format."""

    def extract_fields(value: Column) -> list[Column]:
        return [
            F.regexp_extract_all(value, F.lit(_DATE_FIELD_PATTERN), 0)[
                field_order.index(field)
            ]
            for field in "ymd"
        ]

    def parse_date(value: Column) -> Column:
        year, month, day = extract_fields(value)
        month_from_name = F.array_position(
            F.lit(_SHORT_MONTHS), F.initcap(month.substr(1, 3))
        )
        month = F.coalesce(month.try_cast("long"), month_from_name)
        date_string = F.concat_ws(
            "-", year, month, F.regexp_extract(day, _NUMBER_PATTERN, 0)
        )
        return let(
            F.datediff(date_string.try_cast("date"), F.lit(FIRST_DAY)), _day_numeral
        )

    def format_date(value: Column, symbols: Column) -> Column:
        _, month, day = extract_fields(value)
        new_date = F.date_add(
            F.lit(FIRST_DAY), symbols[0] * _DAY_RADICES[1] + symbols[1]
        )
        fields = {
            "y": F.year(new_date),
            "m": _format_month(new_date, month, value),
            "d": _format_day(new_date, day, value),
        }
        return replace_matches(
            value,
            _DATE_FIELD_PATTERN,
            F.array(*(fields[field].cast("string") for field in field_order)),
        )

    return PiiFormat("date", pattern, parse_date, format_date)


def _day_numeral(number: Column) -> Column:
    symbols = F.array(F.floor(number / _DAY_RADICES[1]), number % _DAY_RADICES[1])
    return F.when(
        number.between(0, (LAST_DAY - FIRST_DAY).days),
        _mixed_radix_numeral(symbols, F.lit(list(_DAY_RADICES))),
    )


# If multiple patterns match the same text, the first takes precedence.
PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _parse_email, _format_email),
    PiiFormat(
        "iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_PATTERN})", _parse_iban, _format_iban
    ),
    PiiFormat(
        "card",
        _GROUPED_CARD_PATTERN + r"|\d{14,19}|4\d{12}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _parse_card,
        _format_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _parse_ssn, _format_ssn),
    PiiFormat(
        "ip", rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _parse_ipv4, _format_ipv4
    ),
    PiiFormat("ip", _IPV6_PATTERN, _parse_ipv6, _format_ipv6),
    _build_date_format(
        "ymd", rf"{_YEAR_PATTERN}(?:-\d\d-\d\d|/\d\d?/\d\d?|\.\d\d\.\d\d)"
    ),
    _build_date_format(
        "mdy",
        rf"(?:{_MONTH_NUMBER_PATTERN}(?:/\d\d?/|-\d\d?-)|{_MONTH_NAME_PATTERN} {_DAY_PATTERN},? ){_YEAR_PATTERN}",
    ),
    _build_date_format(
        "dmy",
        rf"(?:\d\d?\.\d\d?\.|\d\d(?:/\d\d?/|-\d\d?-)|{_DAY_PATTERN}(?i: of |[ -]){_MONTH_NAME_PATTERN},?[ -]){_YEAR_PATTERN}",
    ),
    PiiFormat(
        "phone",
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|\(\d{3}\) ?\d{3}[ .-]?\d{4}"
        r"|\d{3}(?:[.-]\d{3}[.-]| \d{3}-)\d{4}|\+[2-9](?:[ ()-]{0,2}\d){8,14}",
        _parse_phone,
        _format_phone,
    ),
)
