"""Format-preserving PII pseudonymisation using only built-in Spark functions.

Each value that passes its format's validation is parsed into an array of mixed-radix digits, encrypted
with a keyed Feistel network, and rendered in its original layout. Card numbers and dates therefore stay
valid, distinct values never share a pseudonym, and equal values get the same pseudonym across documents
without a lookup table or shuffle.

This is not anonymisation: anyone with the key can reverse it, and value frequencies are preserved.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    day,
    floor,
    forall,
    format_string,
    lit,
    month,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    split_part,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    year,
    zip_with,
)

from linepulse.llm.columns import find_all, let, make_struct, total, with_struct_fields

FEISTEL_ROUNDS = 10

# The 73,049 days of the years 1900 to 2099, encoded as two mixed-radix digits.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]
# Social security numbers have areas 001 to 899 (excluding 666), groups 01 to 99 and serials 0001 to 9999.
_UNUSED_AREA, _SSN_RADICES = 666, [898, 99, 9999]
_NORTH_AMERICAN_PHONE = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1(?:[ .-]?\d){10}"
)
_INTERNATIONAL_PHONE = r"\+[2-9](?:[ .-]?\d){7,14}"
_MONTHS = "January February March April May June July August September October November December".split()
# European country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one `kind` of PII. Formats of the same kind map equal values to equal pseudonyms.

    Attributes:
        pattern: Regular expression matching candidates, which must contain a digit or an @.
        read: Parses a candidate into digits, or returns null. A candidate is valid if every digit is in [0, radix).
        radices: Returns the radix of each digit, given the candidate and its digits.
        write: Renders replacement digits in the candidate's layout.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    radices: Callable[[Column, Column], Column]
    write: Callable[[Column, Column], Column]


def _extract_integers(value: Column, pattern: str = r"\d") -> Column:
    return find_all(value, pattern).cast("array<int>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` in `text` with the corresponding element of `replacements`."""
    segments = split(text, pattern)
    return array_join(
        zip_with(
            segments,
            replacements.cast("array<string>"),
            lambda a, b: concat_ws("", a, b),
        ),
        "",
    )


def _standalone_number_pattern(pattern: str, start: str = r"[\d+(]") -> str:
    """Wrap `pattern` so that it does not match inside a word or a longer number.

    A time suffix is allowed. `start` is a lookahead that quickly rejects most positions.
    """
    return rf"(?={start})(?<![A-Za-z\d])(?<!\d[.-])(?:{pattern})(?:(?=T\d)|(?![A-Za-z\d]|[.-]\d))"


def _uniform_radices(radix: int) -> Callable[[Column, Column], Column]:
    return lambda value, digits: array_repeat(lit(radix), size(digits))


def _luhn_sum(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    return total(
        transform(
            reverse(digits),
            lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
        )
    )


def _card_format() -> PiiFormat:
    """Build the card number format, which preserves the two-digit brand prefix and recomputes the Luhn check digit."""

    def read(value: Column) -> Column:
        return let(
            _extract_integers(value),
            lambda card: when(
                _luhn_sum(card) % 10 == 0, F.slice(card, 3, size(card) - 3)
            ),
        )

    def write(value: Column, digits: Column) -> Column:
        payload = concat(F.slice(_extract_integers(value), 1, 2), digits)
        check_digit = pmod(-_luhn_sum(array_append(payload, 0)), lit(10)).cast("int")
        return _replace_matches(value, r"\d", array_append(payload, check_digit))

    pattern = _standalone_number_pattern(
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
    )
    return PiiFormat("card", pattern, read, _uniform_radices(10), write)


def _iban_format() -> PiiFormat:
    """Build the IBAN format, which preserves the country code and any other letters.

    The two IBAN check digits are recomputed, but national check digits are not.
    """

    def compute_check_digits(value: Column) -> Column:
        def update_mod97(remainder: Column, number: Column) -> Column:
            return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

        chars = find_all(
            concat(substr(value, lit(5)), substring(value, 1, 2), lit("00")), r"\w"
        )
        numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
        return format_string("%02d", 98 - aggregate(numbers, lit(0), update_mod97))

    def read(value: Column) -> Column:
        return when(
            substring(value, 3, 2) == compute_check_digits(value),
            _extract_integers(substr(value, lit(5))),
        )

    def write(value: Column, digits: Column) -> Column:
        without_checksum = _replace_matches(value, r"\d", concat(lit([0, 0]), digits))
        return let(
            without_checksum, lambda iban: overlay(iban, compute_check_digits(iban), 3)
        )

    patterns = (
        rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return PiiFormat(
        "iban",
        _standalone_number_pattern("|".join(patterns), start=r"[A-Z]{2}\d"),
        read,
        _uniform_radices(10),
        write,
    )


def _phone_format(pattern: str, kept: Callable[[Column], Column]) -> PiiFormat:
    """Build a phone number format. `kept` returns how many leading digits to keep to preserve the country code."""

    def read(value: Column) -> Column:
        return let(
            _extract_integers(value),
            lambda number: F.slice(number, kept(number) + 1, size(number)),
        )

    def write(value: Column, digits: Column) -> Column:
        country_prefix = let(
            _extract_integers(value), lambda number: F.slice(number, 1, kept(number))
        )
        return _replace_matches(value, r"\d", concat(country_prefix, digits))

    return PiiFormat(
        "phone", _standalone_number_pattern(pattern), read, _uniform_radices(10), write
    )


def _ssn_format() -> PiiFormat:
    def read(value: Column) -> Column:
        area, group, serial = (
            split_part(value, lit("-"), lit(part)).cast("int") for part in (1, 2, 3)
        )
        area_index = area - 1 - (area > _UNUSED_AREA).cast("int")
        return when(area != _UNUSED_AREA, array(area_index, group - 1, serial - 1))

    def write(value: Column, digits: Column) -> Column:
        area, group, serial = (digits[part] + 1 for part in range(3))
        return format_string(
            "%03d-%02d-%04d", area + (area >= _UNUSED_AREA).cast("int"), group, serial
        )

    return PiiFormat(
        "ssn",
        _standalone_number_pattern(r"\d{3}-\d{2}-\d{4}"),
        read,
        lambda *_: lit(_SSN_RADICES),
        write,
    )


def _ip_address_format() -> PiiFormat:
    return PiiFormat(
        "ip",
        _standalone_number_pattern(r"\.".join([r"(?:0|[1-9]\d{0,2})"] * 4)),
        read=lambda value: _extract_integers(value, r"\d+"),
        radices=_uniform_radices(256),
        write=lambda value, octets: _replace_matches(value, r"\d+", octets),
    )


def _email_format() -> PiiFormat:
    """Build the email format, which rewrites only the local part and preserves the domain.

    Letters map to letters of the same case, and digits map to digits.
    """

    def get_ascii_codes(value: Column) -> Column:
        return transform(
            find_all(substring_index(value, "@", 1), "[A-Za-z0-9]"),
            lambda char: F.ascii(char),
        )

    def get_base_code(code: Column) -> Column:
        return (
            when(code >= ord("a"), ord("a"))
            .when(code >= ord("A"), ord("A"))
            .otherwise(ord("0"))
        )

    def read(value: Column) -> Column:
        return transform(
            get_ascii_codes(value), lambda code: code - get_base_code(code)
        )

    def radices(value: Column, digits: Column) -> Column:
        return transform(
            get_ascii_codes(value),
            lambda code: when(code >= ord("A"), 26).otherwise(10),
        )

    def write(value: Column, digits: Column) -> Column:
        chars = zip_with(
            get_ascii_codes(value),
            digits,
            lambda code, digit: F.char(get_base_code(code) + digit),
        )
        return _replace_matches(value, "[A-Za-z0-9](?=.*@)", chars)

    pattern = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"
    return PiiFormat("email", pattern, read, radices, write)


def _date_format(
    pattern: str,
    parse_fields: Callable[[Column], Iterable[Column]],
    render_date: Callable[[Column, Column], Column],
) -> PiiFormat:
    """Build a date format from a parser and a renderer.

    `parse_fields` extracts a candidate's year, month and day. `render_date` formats a date in the candidate's layout.
    """
    low_radix = _DAY_RADICES[1]

    def read(value: Column) -> Column:
        day_offset = date_diff(
            concat_ws("-", *parse_fields(value)).try_cast("date"), lit(_FIRST_DAY)
        )
        return array(floor(day_offset / low_radix).cast("int"), day_offset % low_radix)

    def write(value: Column, digits: Column) -> Column:
        return render_date(
            value, date_add(lit(_FIRST_DAY), digits[0] * low_radix + digits[1])
        )

    return PiiFormat("date", pattern, read, lambda *_: lit(_DAY_RADICES), write)


def date_format(layout: str) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099, given a `layout` composed of yyyy, MM and dd."""

    def parse_fields(value: Column) -> Iterable[Column]:
        return (
            substring(value, layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )

    def render_date(value: Column, new_date: Column) -> Column:
        template = (
            layout.replace("dd", "%3$02d")
            .replace("MM", "%2$02d")
            .replace("yyyy", "%1$04d")
        )
        return format_string(template, year(new_date), month(new_date), day(new_date))

    return _date_format(
        _standalone_number_pattern(re.sub("[yMd]", r"\\d", re.escape(layout))),
        parse_fields,
        render_date,
    )


def _month_name_date_format() -> PiiFormat:
    """Build the format for dates with month names, such as March 5, 1984 or 5 Mar 1984.

    The day is rendered without a leading zero, and May is treated as a full month name.
    """
    short_names = [name[:3] for name in _MONTHS]

    def parse_fields(value: Column) -> Iterable[Column]:
        numbers = find_all(value, r"\d+")
        return (
            numbers[1],
            array_position(lit(short_names), regexp_extract(value, "[A-Z]..", 0)),
            numbers[0],
        )

    def render_date(value: Column, new_date: Column) -> Column:
        is_full_name = regexp_extract(value, "[A-Za-z]+", 0).isin(_MONTHS)
        name = when(is_full_name, lit(_MONTHS)).otherwise(lit(short_names))[
            month(new_date) - 1
        ]
        return regexp_replace(
            _replace_matches(value, r"\d+", array(day(new_date), year(new_date))),
            "[A-Za-z]+",
            name,
        )

    month_pattern = f"(?:{'|'.join(_MONTHS + short_names)})"
    pattern = _standalone_number_pattern(
        rf"(?:{month_pattern} \d\d?,?|\d\d? {month_pattern}) \d{{4}}", start=r"[\dA-Z]"
    )
    return _date_format(pattern, parse_fields, render_date)


PII_FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _phone_format(_NORTH_AMERICAN_PHONE, kept=lambda number: size(number) - 10),
    _phone_format(_INTERNATIONAL_PHONE, kept=lambda number: lit(3)),
    _ssn_format(),
    _ip_address_format(),
    *map(date_format, ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy")),
    _month_name_date_format(),
)


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Pseudonymise the PII in `text` and add `pii`, an ordered array of each value's `kind` and `replacement`.

    Candidates that fail validation, such as a card number with a wrong check digit or 30 February, are left
    unchanged. As with any permutation, a value may occasionally map to itself. Null text stays null and gets
    an empty array. All rows are kept, including duplicates, and an existing `pii` column is overwritten.

    A digest of `key` appears in the query plan, so plans and event logs are as sensitive as the key itself.
    """
    return with_struct_fields(docs, _rewritten(col("text"), key, formats, direction=1))


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse `pseudonymise` on `text`, given the same key and formats.

    Dates with month names are restored to the same date, but may lose a leading zero or an abbreviation.
    """
    return docs.withColumn(
        "text", _rewritten(col("text"), key, formats, direction=-1)["text"]
    )


def feistel_permute(
    digits: Column, radices: Column, key: str, tweak: Column, direction: int = 1
) -> Column:
    """Apply a keyed permutation over digit arrays with the given radices, or its inverse if `direction` is -1.

    The Feistel halves are the even and odd positions. Each round adds per-digit offsets to one half,
    derived from a SHA-256 of the key and the other half (the alternating Feistel of Bellare, Rogaway and
    Spies, "The FFX mode of operation for format-preserving encryption", 2010).
    """
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())

    def apply_round(state: Column, round_index: Column) -> Column:
        def shift_half(round_hash: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                shifted = pmod(
                    digit + direction * pmod(xxhash64(round_hash, i), radices[i]),
                    radices[i],
                )
                return when((i + round_index) % 2 == 0, shifted.cast("int")).otherwise(
                    digit
                )

            return transform(state, shift_digit)

        round_input = concat(
            array(round_index),
            radices,
            F.filter(state, lambda _, i: (i + round_index) % 2 == 1),
        )
        return let(
            sha2(
                concat_ws(":", key_digest, tweak, round_input.cast("array<string>")),
                256,
            ),
            shift_half,
        )

    return aggregate(lit(list(range(FEISTEL_ROUNDS))[::direction]), digits, apply_round)


def _rewritten(
    text: Column, key: str, formats: Sequence[PiiFormat], direction: int
) -> Column:
    pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)

    def process_candidate(value: Column) -> Column:
        def replace_if_valid(parsed: Column) -> Column:
            def render_replacement(digits: Column) -> Column:
                format_cases = (
                    when(parsed.form == i, fmt.write(value, digits))
                    for i, fmt in enumerate(formats)
                )
                return make_struct(
                    kind=parsed.kind, replacement=coalesce(*format_cases)
                )

            in_range = zip_with(
                parsed.digits,
                parsed.radices,
                lambda digit, radix: (digit >= 0) & (digit < radix),
            )
            pseudonym = let(
                feistel_permute(
                    parsed.digits, parsed.radices, key, parsed.kind, direction
                ),
                render_replacement,
            )
            unchanged = make_struct(kind=lit(None).cast("string"), replacement=value)
            return when(
                forall(in_range, lambda is_valid: is_valid), pseudonym
            ).otherwise(unchanged)

        return let(
            coalesce(
                *(_parse_candidate(value, fmt, i) for i, fmt in enumerate(formats))
            ),
            replace_if_valid,
        )

    def build_result(candidates: Column) -> Column:
        rewritten = when(
            size(candidates) > 0,
            _replace_matches(text, pattern, candidates.replacement),
        ).otherwise(text)
        return make_struct(
            text=rewritten,
            pii=F.filter(candidates, lambda candidate: candidate.kind.isNotNull()),
        )

    return let(
        transform(
            when(text.rlike(r"[\d@]"), find_all(text, pattern)).otherwise(array()),
            process_candidate,
        ),
        build_result,
    )


def _parse_candidate(value: Column, fmt: PiiFormat, format_index: int) -> Column:
    """Parse `value` with `fmt`, or return null if it does not fully match the format's pattern."""

    def build_struct(digits: Column) -> Column:
        return make_struct(
            form=lit(format_index),
            kind=lit(fmt.kind),
            digits=digits,
            radices=fmt.radices(value, digits),
        )

    return when(
        value.rlike(rf"\A(?:{fmt.pattern})\z"), let(fmt.read(value), build_struct)
    )
