"""Keyed, format-preserving pseudonymization of personal identifiers, dates and addresses using only built-in functions.

A pseudonym depends only on the key and the value, so equal values stay linkable across documents without a
lookup table or shuffle. Distinct values never collide, and anyone with the key can restore the originals.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    find_in_set,
    flatten,
    floor,
    format_string,
    get,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    split_part,
    struct,
    substr,
    transform,
    try_make_timestamp_ntz,
    when,
    zip_with,
)

from backshop.llm.feistel import bounded, let_bind, permute
from backshop.llm.tasks import add_fields

# Dates are permuted within 1900-2099, a range of 73,049 = 17 * 4,297 days.
_FIRST_DAY = date(1900, 1, 1)
_ERAS = 17
_ERA_DAYS = 4297

# European IBAN lengths, mapped to the country codes that use them (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}


class Format(NamedTuple):
    """A PII format: its regex, its validator, and functions to parse a value into numbers and write new ones back."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _extract_numbers(value: Column, unit: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(unit), 0).cast("array<bigint>")


def _replace_matches(value: Column, parts: Column, unit: str = r"\d") -> Column:
    """Replace successive matches of the `unit` regex in `value` with the elements of `parts`."""
    segments = zip_with(
        split(value, unit),
        parts.cast("array<string>"),
        lambda prefix, part: concat_ws("", prefix, part),
    )
    return array_join(segments, "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return when((index % 2 == 0) | (digit == 9), digit).otherwise(digit * 2 % 9)

    return aggregate(
        transform(reverse(digits), weight_digit),
        lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )


def _read_digits(digits: Column, kept: Column | int) -> Column:
    return transform(
        digits,
        lambda d, index: when(index < kept, bounded(d, d, 1)).otherwise(
            bounded(d, 0, 10)
        ),
    )


def _read_card(value: Column) -> Column:
    """Parse all digits except the check digit, preserving the first (industry identifier) and, if it is 2, the second."""
    return _read_digits(
        _extract_numbers(value, r"\d(?!$)"), kept=1 + value.startswith("2").cast("int")
    )


def _write_card(value: Column, digits: Column) -> Column:
    check_digit = pmod(-_luhn_sum(concat(digits, array(lit(0)))), lit(10))
    return _replace_matches(value, concat(digits, array(check_digit)))


# Matches an IBAN digit after the country code and check digits.
_ACCOUNT_DIGIT = r"(?<=.{4})\d"


def _iban_pattern() -> str:
    """Build the IBAN regex. Lengths are fixed per country, so a trailing word or number never matches as a last group."""
    patterns = (
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(patterns)})(?![A-Za-z])"


def _with_iban_check_digits(value: Column) -> Column:
    """Return the IBAN with check digits recomputed from its country code and account (ISO 7064, modulo 97)."""
    country = value.substr(1, 2)
    account = substr(value, lit(5))
    symbols = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    numbers = transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


# Matches a digit of a North American phone number, excluding the country code.
_NATIONAL_DIGIT = r"(?<!\+)\d"


def _read_american_phone(value: Column) -> Column:
    """Parse a North American phone number. Valid area codes and exchanges start with 2-9, as do their pseudonyms."""

    def encode_digit(digit: Column, index: Column) -> Column:
        leading_digit = when(digit >= 2, bounded(digit, 2, 8)).otherwise(
            bounded(digit, 0, 2)
        )
        return when(index.isin(0, 3), leading_digit).otherwise(bounded(digit, 0, 10))

    return transform(_extract_numbers(value, _NATIONAL_DIGIT), encode_digit)


def _read_ip(value: Column) -> Column:
    """Parse an IPv4 address, bounding each octet to preserve its digit count."""
    return transform(
        _extract_numbers(value, r"\d+"),
        lambda n: when(n < 10, bounded(n, 0, 10))
        .when(n < 100, bounded(n, 10, 90))
        .otherwise(bounded(n, 100, 156)),
    )


def _read_ssn(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value, r"\d+")[index] for index in range(3))
    bounded_area = when(area < 666, bounded(area, 1, 665)).otherwise(
        bounded(area, 667, 233)
    )
    return array(bounded_area, bounded(group, 1, 99), bounded(serial, 1, 9999))


def date_format(pattern: str, layout: str) -> Format:
    """Build a format for dates in 1900-2099 that match the `pattern` regex, with a `layout` of yyyy, MM and dd."""
    field_indices = [sorted("yMd", key=layout.index).index(field) for field in "yMd"]

    def to_day_offset(value: Column) -> Column:
        fields = [
            _extract_numbers(value, r"\d+")[index].cast("int")
            for index in field_indices
        ]
        return datediff(
            try_make_timestamp_ntz(*fields, lit(0), lit(0), lit(0)), lit(_FIRST_DAY)
        )

    def split_day_offset(offset: Column) -> Column:
        return array(
            bounded(floor(offset / _ERA_DAYS), 0, _ERAS),
            bounded(offset % _ERA_DAYS, 0, _ERA_DAYS),
        )

    return Format(
        "date",
        pattern,
        lambda value: to_day_offset(value).between(0, _ERAS * _ERA_DAYS - 1),
        lambda value: let_bind(to_day_offset(value), split_day_offset),
        lambda _, n: F.date_format(
            date_add(lit(_FIRST_DAY), (n[0] * _ERA_DAYS + n[1]).cast("int")), layout
        ),
    )


def _late_day_format() -> Format:
    """Build a format for dd/MM/yyyy dates with a day greater than 12.

    Pseudonyms also have a day greater than 12, so they are never parsed as month-first. They are linkable only
    within this layout. 29 February maps to 29 February of a leap year.
    """
    common_year_dates = (_FIRST_DAY + timedelta(offset) for offset in range(365))
    day_prefixes = [f"{day:%d/%m/}" for day in common_year_dates if day.day > 12]
    leap_day = "29/02/"

    def get_year(value: Column) -> Column:
        return value.substr(7, 4).cast("int")

    def get_day_index(value: Column) -> Column:
        return find_in_set(value.substr(1, 6), lit(",".join(day_prefixes)))

    def is_valid(value: Column) -> Column:
        is_leap_day = (
            value.startswith(leap_day)
            & (get_year(value) % 4 == 0)
            & (get_year(value) != 1900)
        )
        return get_year(value).between(1900, 2099) & (
            (get_day_index(value) > 0) | is_leap_day
        )

    def read(value: Column) -> Column:
        leap_fields = array(
            bounded(lit(0), 0, 1), bounded(get_year(value) / 4, 1904 // 4, 49)
        )
        regular_fields = array(
            bounded(get_day_index(value), 1, len(day_prefixes)),
            bounded(get_year(value), 1900, 200),
        )
        return when(value.startswith(leap_day), leap_fields).otherwise(regular_fields)

    def write(_: Column, numbers: Column) -> Column:
        day_prefix = split_part(
            lit(",".join([leap_day, *day_prefixes])),
            lit(","),
            numbers[0].cast("int") + 1,
        )
        return concat(
            day_prefix,
            (numbers[1] * when(numbers[0] == 0, 4).otherwise(1)).cast("string"),
        )

    return Format("date", r"\d{2}/\d{2}/\d{4}", is_valid, read, write)


def _unpadded_date_format(padded_format: Format, separator: str) -> Format:
    """Adapt a zero-padded date format to a single-digit day or month. Pseudonyms are unpadded, so lengths vary."""

    def zero_pad(value: Column) -> Column:
        return regexp_replace(value, r"\b\d\b", "0$0")

    return Format(
        "date",
        rf"(?:\d{separator}\d\d?|\d\d{separator}\d){separator}\d{{4}}",
        lambda value: let_bind(zero_pad(value), padded_format.is_valid),
        lambda value: let_bind(zero_pad(value), padded_format.read),
        lambda value, numbers: regexp_replace(
            padded_format.write(value, numbers), r"\b0", ""
        ),
    )


# Email characters are permuted within these groups: digits; uppercase and lowercase letters for each of
# ASCII, Latin-1 and Cyrillic; and Latin Extended-A.
_EMAIL_CHARACTER_GROUPS = [
    string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
] + [
    "".join(filter(str.isalpha, map(chr, range(start, end))))
    for start, end in [
        (0xC0, 0xDF),
        (0xDF, 0x100),
        (0x400, 0x430),
        (0x430, 0x460),
        (0x100, 0x180),
    ]
]
_ADDRESS_ALPHABET = "".join(_EMAIL_CHARACTER_GROUPS)
_ADDRESS_RANGES = "0-9A-Za-zÀ-ÖØ-öø-ſЀ-џ"
# Matches a letter or digit of an email address, excluding the top-level domain.
_EMAIL_CHARACTER = rf"[{_ADDRESS_RANGES}](?=.*\.)"


def _read_email(value: Column) -> Column:
    """Encode each character as its position in the alphabet, bounded by its character group."""
    starts = accumulate(map(len, _EMAIL_CHARACTER_GROUPS), initial=1)
    group_ranges = lit(
        [[start, len(group)] for start, group in zip(starts, _EMAIL_CHARACTER_GROUPS)]
    )

    def encode_position(position: Column) -> Column:
        group = element_at(
            F.filter(group_ranges, lambda group: group[0] <= position), -1
        )
        return bounded(position, group[0], group[1])

    characters = regexp_extract_all(value, lit(_EMAIL_CHARACTER), 0)
    return transform(
        characters,
        lambda character: let_bind(
            F.position(character, lit(_ADDRESS_ALPHABET)), encode_position
        ),
    )


def _write_email(value: Column, places: Column) -> Column:
    characters = transform(
        places,
        lambda position: substr(lit(_ADDRESS_ALPHABET), position.cast("int"), lit(1)),
    )
    return _replace_matches(value, characters, _EMAIL_CHARACTER)


# Card prefixes never look like a year. In a run of more than four 4-digit groups, a card may start at any group.
_CARD_START = r"(?:2[2-7]|[3-6]\d)\d\d"
_GROUP_RUN = rf"{_CARD_START}(?:[ -]\d{{4}}(?![\dA-Za-z]|\.\d|[-/]\d\d\b)){{4,}}+"


def _split_cards(group_run: Column) -> Column:
    """Split a run of digit groups into valid card numbers, matched greedily from the left, and the surrounding text."""

    def split_tokens(tokens: Column) -> Column:
        def join_tokens(start: Column, end: Column) -> Column:
            return array_join(F.slice(tokens, start + 1, end - start), "")

        def is_card(start: Column) -> Column:
            return tokens[start].rlike(_CARD_START) & (
                _luhn_sum(_extract_numbers(join_tokens(start, start + 7))) % 10 == 0
            )

        def add_boundaries(acc: Column, start: Column) -> Column:
            return when(
                start >= element_at(acc, -1), concat(acc, array(start, start + 7))
            ).otherwise(acc)

        def build_segments(boundaries: Column) -> Column:
            return transform(
                boundaries,
                lambda start, i: join_tokens(
                    start, coalesce(get(boundaries, i + 1), size(tokens))
                ),
            )

        card_starts = F.filter(sequence(lit(0), size(tokens) - 7, lit(2)), is_card)
        return let_bind(
            aggregate(card_starts, array(lit(0)), add_boundaries), build_segments
        )

    # Digit groups and separators alternate, so a card number spans seven tokens.
    return let_bind(regexp_extract_all(group_run, lit(r"\d+|."), 0), split_tokens)


_DOTTED_DATE = date_format(r"\d{2}\.\d{2}\.\d{4}", "dd.MM.yyyy")
_SLASHED_DATES = date_format(r"\d{2}/\d{2}/\d{4}", "MM/dd/yyyy"), _late_day_format()

FORMATS = (
    Format(
        "email",
        rf"[{_ADDRESS_RANGES}][{_ADDRESS_RANGES}._%+-]{{0,63}}+@"
        rf"(?:[{_ADDRESS_RANGES}-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,63}}",
        lambda value: lit(True),
        _read_email,
        _write_email,
    ),
    Format(
        "card",
        _CARD_START + r"(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?![A-Za-z])",
        lambda value: _luhn_sum(_extract_numbers(value)) % 10 == 0,
        _read_card,
        _write_card,
    ),
    Format(
        "iban",
        _iban_pattern(),
        lambda value: value == _with_iban_check_digits(value),
        lambda value: _read_digits(_extract_numbers(value, _ACCOUNT_DIGIT), kept=0),
        lambda value, digits: let_bind(
            _replace_matches(value, digits, _ACCOUNT_DIGIT), _with_iban_check_digits
        ),
    ),
    Format(
        "phone",
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        lambda value: value.rlike(r"^(?:\+1|\(?[2-9]\d\d\D+[2-9])"),
        _read_american_phone,
        partial(_replace_matches, unit=_NATIONAL_DIGIT),
    ),
    Format(
        "phone",
        r"\+[2-9](?:[ -]?\d){7,14}",
        lambda value: lit(True),
        lambda value: _read_digits(_extract_numbers(value), kept=2),
        _replace_matches,
    ),
    Format(
        "ip",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        lambda value: array_max(_extract_numbers(value, r"\d+")).between(0, 255)
        & ~value.rlike(r"\b0\d"),
        _read_ip,
        partial(_replace_matches, unit=r"\d+"),
    ),
    Format(
        "ssn",
        r"\d{3}-\d{2}-\d{4}",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        _read_ssn,
        lambda _, n: format_string("%03d-%02d-%04d", n[0], n[1], n[2]),
    ),
    date_format(r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    date_format(r"\d{4}/\d{2}/\d{2}", "yyyy/MM/dd"),
    _DOTTED_DATE,
    *_SLASHED_DATES,
    _unpadded_date_format(_DOTTED_DATE, r"\."),
    *(_unpadded_date_format(fmt, "/") for fmt in _SLASHED_DATES),
)


def pseudonymize(
    documents: DataFrame,
    key: str,
    formats: Sequence[Format] = FORMATS,
    text: str = "text",
) -> DataFrame:
    """Replace each valid value in the text with its pseudonym, and add a `pseudonyms` column of their kinds and values.

    A pseudonym preserves the original layout and punctuation and passes the same validation, including check
    digits. Invalid candidates, such as 30 February, are left unchanged. Null texts stay null, and null or empty
    texts have no pseudonyms. Texts are never truncated. All rows are preserved, including duplicates, an existing
    `pseudonyms` column is overwritten, and empty input produces empty output.

    The query plan contains a digest of the key, so treat plans and event logs as being as sensitive as the key.
    """
    return _rewrite_text(documents, key, formats, text, inverse=False)


def restore(
    documents: DataFrame,
    key: str,
    formats: Sequence[Format] = FORMATS,
    text: str = "text",
) -> DataFrame:
    """Reverse `pseudonymize`, given the same key and formats."""
    return _rewrite_text(documents, key, formats, text, inverse=True).drop("pseudonyms")


def _rewrite_text(
    documents: DataFrame, key: str, formats: Sequence[Format], text: str, inverse: bool
) -> DataFrame:
    if not key or not formats:
        raise ValueError("Give a key and at least one format")
    digest = hashlib.sha256(key.encode()).hexdigest()
    # Don't match inside a longer word, number or dotted sequence of numbers.
    pattern = rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{_GROUP_RUN}|{'|'.join(f.pattern for f in formats)})(?!\.?\d)"

    def dispatch_by_format(
        format_index: Column, build_expr: Callable[[Format], Column]
    ) -> Column:
        return reduce(
            lambda acc, i: acc.when(format_index == i, build_expr(formats[i])),
            range(len(formats)),
            F,
        )

    def replace_value(value: Column, format_index: Column) -> Column:
        kind = dispatch_by_format(format_index, lambda f: lit(f.kind))
        permuted = permute(
            dispatch_by_format(format_index, lambda f: f.read(value)),
            concat(lit(digest), kind),
            inverse,
        )
        replacement = let_bind(
            permuted,
            lambda numbers: dispatch_by_format(
                format_index, lambda f: f.write(value, numbers)
            ),
        )
        return struct(kind.alias("kind"), coalesce(replacement, value).alias("value"))

    def replace_if_valid(value: Column) -> Column:
        format_matches = (
            when(value.rlike(f"^(?:{f.pattern})$"), when(f.is_valid(value), i))
            for i, f in enumerate(formats)
        )
        return let_bind(coalesce(*format_matches), partial(replace_value, value))

    def rewrite_candidate(candidate: Column) -> Column:
        parts = when(
            candidate.rlike(f"^{_GROUP_RUN}$"), _split_cards(candidate)
        ).otherwise(array(candidate))
        return transform(parts, replace_if_valid)

    def build_result(replacements: Column) -> Column:
        values = transform(replacements, lambda parts: array_join(parts["value"], ""))
        rewritten = when(
            size(replacements) > 0, _replace_matches(source, values, pattern)
        ).otherwise(source)
        pseudonyms = F.filter(
            flatten(replacements), lambda part: part["kind"].isNotNull()
        )
        return struct(rewritten.alias(text), pseudonyms.alias("pseudonyms"))

    source = col(text).cast("string")
    candidates = when(
        source.rlike("[0-9@]"), regexp_extract_all(source, lit(pattern), 0)
    ).otherwise(array())
    return add_fields(
        documents, let_bind(transform(candidates, rewrite_candidate), build_result)
    )
