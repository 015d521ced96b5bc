"""Format-preserving pseudonymisation of personal identifiers and dates, using only Spark SQL expressions.

A value that passes its format's validation is encoded as an array of mixed-radix digits. A keyed
Feistel network encrypts the array, and the result is rendered in the original format with recomputed
check digits. The mapping is consistent across documents and collision-free, and needs no lookup table
or shuffle. It obscures values from readers, but is not a certified cipher.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    conv,
    date_add,
    datediff,
    element_at,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    log2,
    lower,
    overlay,
    pmod,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from hearthmark.llm.frames import let

_FEISTEL_ROUNDS = 10
# Dates are permuted within 1900 to 2099, which has 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# About 60% of dates fall after the 12th, so cycle walking exhausts this limit about once in 10**25 values.
_MAX_CYCLE_WALK_STEPS = 64
# Inclusive bounds of three accented Latin ranges, one Greek range and one Cyrillic range.
_LETTER_RANGES = ("àþ", "ÿž", "ḁỹ", "άώ", "аџ")

Cipher = Callable[[Column, Column], Column]


def _lowercase_letters(first: str, last: str) -> str:
    """Return the lowercase letters in an inclusive range that round-trip through uppercase."""
    chars = map(chr, range(ord(first), ord(last) + 1))
    return "".join(
        char for char in chars if char != char.upper() and char.upper().lower() == char
    )


# Each character is replaced with one from the same alphabet.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    *(_lowercase_letters(*bounds) for bounds in _LETTER_RANGES),
)


def feistel(key: str, digits: Column, radices: Column, inverse: bool = False) -> Column:
    """Apply a keyed permutation, or its inverse, over the arrays with ``0 <= digits[i] < radices[i]``.

    The two halves are the even and odd positions. Each round shifts one half by a digest of the other.
    """
    rounds = sequence(lit(1), lit(_FEISTEL_ROUNDS))

    def run_rounds(moduli: Column) -> Column:
        def apply_round(state: Column, round_num: Column) -> Column:
            fixed_half = F.filter(state, lambda _, i: i % 2 == round_num % 2).cast(
                "array<string>"
            )

            def shift_half(digest: Column) -> Column:
                def shift_digit(digit: Column, i: Column) -> Column:
                    shift = pmod(xxhash64(digest, i), moduli[i]).cast("int")
                    shifted = pmod(
                        digit - shift if inverse else digit + shift, moduli[i]
                    )
                    return when(i % 2 == round_num % 2, digit).otherwise(shifted)

                return transform(state, shift_digit)

            return let(
                sha2(concat_ws(",", lit(key), round_num, size(state), fixed_half), 256),
                shift_half,
            )

        return aggregate(
            reverse(rounds) if inverse else rounds,
            digits.cast("array<int>"),
            apply_round,
        )

    return let(radices, run_rounds)


def _int_array(*values: int) -> Column:
    return array(*map(lit, values))


def _permute_characters(
    text: Column, cipher: Cipher, alphabets: Sequence[str]
) -> Column:
    """Encrypt the characters found in ``alphabets`` as one block, preserving case and all other characters."""

    def get_alphabet(char: Column) -> Column:
        return coalesce(
            *(
                when(contains(lit(alphabet), lower(char)), alphabet)
                for alphabet in alphabets
            )
        )

    def encrypt_segments(segments: Column) -> Column:
        """Encrypt the first character of each segment; its other characters are outside the alphabets."""

        def replace_first_char(segment: Column, digit: Column) -> Column:
            old = segment.substr(1, 1)
            new = substring(get_alphabet(old), digit + 1, 1)
            return overlay(
                segment, when(old == lower(old), new).otherwise(upper(new)), 1
            )

        first_chars = transform(segments, lambda segment: lower(segment.substr(1, 1)))
        digits = transform(
            first_chars, lambda char: position(char, get_alphabet(char)) - 1
        )
        radices = transform(first_chars, lambda char: length(get_alphabet(char)))
        return array_join(
            zip_with(segments, cipher(digits, radices), replace_first_char), ""
        )

    charset = "".join(alphabet + alphabet.upper() for alphabet in alphabets)
    segments = regexp_extract_all(text, lit(f"[{charset}][^{charset}]*"), 0)
    return concat(
        regexp_extract(text, f"^[^{charset}]*", 0), let(segments, encrypt_segments)
    )


def _luhn_check_digit(payload: Column) -> Column:
    digits = reverse(regexp_extract_all(payload, lit(r"\d"), 0)).cast("array<int>")
    weighted = transform(
        digits, lambda d, i: when((i % 2 == 0) & (d < 9), 2 * d % 9).otherwise(d)
    )
    return pmod(-aggregate(weighted, lit(0), lambda total, d: total + d), 10).cast(
        "string"
    )


def _pseudonymise_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a card number, preserving the first digit (the major industry identifier)."""
    payload = left(value, length(value) - 1)
    permuted = _permute_characters(substr(payload, lit(2)), cipher, [string.digits])
    pseudonym = let(
        concat(value.substr(1, 1), permuted),
        lambda new: concat(new, _luhn_check_digit(new)),
    )
    return when(value.endswith(_luhn_check_digit(payload)), pseudonym)


def _iban_check_digits(country: Column, account: Column) -> Column:
    symbols = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    numbers = transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return format_string("%02d", 98 - remainder)


def _pseudonymise_iban(value: Column, cipher: Cipher) -> Column:
    country = value.substr(1, 2)
    account = substr(value, lit(5))
    permuted = _permute_characters(account, cipher, _ALPHABETS[:2])
    pseudonym = let(
        permuted, lambda new: concat(country, _iban_check_digits(country, new), new)
    )
    return when(value.substr(3, 2) == _iban_check_digits(country, account), pseudonym)


def _pseudonymise_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a phone number, keeping a delimited country code so results match with or without it."""
    country_pattern = r"^\+\d{1,3}(?=\D)"
    national_number = _permute_characters(
        regexp_replace(value, country_pattern, ""), cipher, [string.digits]
    )
    has_valid_length = regexp_count(value, lit(r"\d")).between(8, 15)
    return when(
        has_valid_length,
        concat(regexp_extract(value, country_pattern, 0), national_number),
    )


def _pseudonymise_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an SSN, keeping it valid: no all-zero part, and an area up to 899 other than 666."""
    area, group, serial = (
        value.substr(*span).cast("int") for span in ((1, 3), (5, 2), (8, 4))
    )
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] > 664).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(cipher(digits, _int_array(898, 99, 9999)), format_ssn))


def _pseudonymise_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")
    lower_bounds = transform(
        octets, lambda octet: element_at(_int_array(0, 10, 100), length(octet))
    )
    radices = transform(
        octets, lambda octet: element_at(_int_array(10, 90, 156), length(octet))
    )
    offsets = zip_with(
        octets.cast("array<int>"), lower_bounds, lambda octet, low: octet - low
    )
    is_valid = (array_min(offsets) >= 0) & (array_max(octets.cast("array<int>")) < 256)
    new_octets = zip_with(
        cipher(offsets, radices),
        lower_bounds,
        lambda offset, low: (offset + low).cast("string"),
    )
    return when(is_valid, array_join(new_octets, "."))


def _make_date_pseudonymiser(date_format: str) -> Callable[[Column, Cipher], Column]:
    """Build a pseudonymiser for ``date_format``. A date maps to the same replacement date in every format."""

    def pseudonymise(value: Column, cipher: Cipher) -> Column:
        parts = (
            value.substr(date_format.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        )
        start_date, (high_radix, low_radix) = lit(_FIRST_DAY).cast("date"), _DAY_RADICES
        day_offset = datediff(concat_ws("-", *parts).try_cast("date"), start_date)
        encrypted = cipher(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            _int_array(*_DAY_RADICES),
        )
        new_date = let(
            encrypted,
            lambda digits: date_add(start_date, digits[0] * low_radix + digits[1]).cast(
                "string"
            ),
        )
        template = (
            date_format.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            regexp_replace(new_date, "(.*)-(.*)-(.*)", template),
        )

    return pseudonymise


def _pseudonymise_day_first_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an unambiguous day-first date (day > 12), cycle walking until the result also has day > 12."""

    def is_unambiguous(date: Column) -> Column:
        return date.substr(1, 2) > "12"

    def cycle_walk(date: Column, step: Column) -> Column:
        return when((step > 1) & is_unambiguous(date), date).otherwise(
            _make_date_pseudonymiser("dd/MM/yyyy")(date, cipher)
        )

    return when(
        is_unambiguous(value),
        aggregate(sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)), value, cycle_walk),
    )


def _pseudonymise_email(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an email address, preserving the top-level domain."""
    tld = substring_index(value, ".", -1)
    prefix = left(value, length(value) - length(tld))
    return concat(_permute_characters(prefix, cipher, _ALPHABETS), tld)


def _pseudonymise_hex(value: Column, cipher: Cipher) -> Column:
    return _permute_characters(value, cipher, [string.digits, "abcdef"])


@dataclass(frozen=True)
class PiiFormat:
    """A PII type with its regex and pseudonym function, which returns null if validation fails."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


FORMATS = (
    PiiFormat(
        "email",
        r"[\p{LC}\d][\p{LC}\d._%+-]{0,63}+@(?:[\pL\d-]{1,63}+\.){1,8}\pL{2,24}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4})(?: \d[A-Z\d]{3}){1,6}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiFormat("hex_key", r"(?=\d{0,127}[a-fA-F])\p{XDigit}{32,128}", _pseudonymise_hex),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    PiiFormat(
        "ip_address",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _pseudonymise_ip_address,
    ),
    PiiFormat("date", r"\d{4}-\d\d-\d\d", _make_date_pseudonymiser("yyyy-MM-dd")),
    PiiFormat("date", r"\d\d\.\d\d\.\d{4}", _make_date_pseudonymiser("dd.MM.yyyy")),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", _make_date_pseudonymiser("MM/dd/yyyy")),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", _pseudonymise_day_first_date),
    PiiFormat("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _pseudonymise_phone,
    ),
    PiiFormat("phone", r"\+\d(?:[ .-]?\d){7,14}", _pseudonymise_phone),
)


def _prefix_sums(lengths: Column) -> Column:
    """Compute prefix sums by recursive doubling, since appending per element would take quadratic time."""
    strides = transform(
        sequence(lit(0), log2(size(lengths)).cast("int")),
        lambda n: F.pow(2, n).cast("int"),
    )

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(strides, lengths.cast("array<int>"), add_shifted)


@dataclass(frozen=True)
class Pseudonymiser:
    """Pseudonymises values matching ``formats`` using a secret, or restores them if ``inverse`` is set.

    Query plans expose a digest of the secret that serves as the key, so treat plans and event logs as sensitive.
    """

    secret: str
    formats: Sequence[PiiFormat] = FORMATS
    inverse: bool = False

    def __repr__(self) -> str:
        return f"Pseudonymiser({len(self.formats)} formats)"

    def rewrite(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with the ``text`` column pseudonymised. Null and empty texts are unchanged."""
        return docs.withColumn("text", self.outcome(col("text"))["text"])

    def outcome(self, text: Column) -> Column:
        """Return a struct of the pseudonymised ``text`` and its ``spans`` (empty if no PII is found).

        Each span has a ``kind``, ``start`` and exclusive ``end`` character offsets, and a ``replacement``.
        Pseudonyms preserve length, so offsets apply to both the input and the output. A match must not be
        adjacent to digits or cased letters, except for a time suffix such as ``T09:30``. It may be adjacent
        to scripts written without spaces, such as Chinese. Matches that fail validation are left unchanged.
        """
        combined_pattern = "|".join(f"(?:{fmt.pattern})" for fmt in self.formats)
        # The lookahead for a digit or @ avoids trying every format on plain words.
        left_boundary = r"(?<![\p{LC}\d])(?=[\p{LC}._%+(-]{0,127}+[\d@])"
        right_boundary = r"(?=T\d\d:|[^\p{LC}\d]|\z)"
        pattern = f"{left_boundary}(?:{combined_pattern}){right_boundary}"

        def apply_replacements(replacements: Column) -> Column:
            def build_span(value: Column, end: Column) -> Column:
                start = end - length(value.text)
                return struct(
                    value.kind.alias("kind"),
                    start.alias("start"),
                    end.alias("end"),
                    value.text.alias("replacement"),
                )

            def build_result(segments: Column) -> Column:
                end_offsets = let(
                    transform(segments, lambda segment: length(segment)), _prefix_sums
                )
                spans = F.filter(
                    zip_with(replacements, end_offsets, build_span),
                    lambda span: span.kind.isNotNull(),
                )
                return struct(
                    array_join(segments, "").alias("text"), spans.alias("spans")
                )

            gaps = split(text, pattern)
            return let(
                zip_with(
                    gaps,
                    replacements,
                    lambda gap, value: concat_ws("", gap, value.text),
                ),
                build_result,
            )

        values = transform(
            regexp_extract_all(text, lit(pattern), 0),
            lambda value: self._replace(value),
        )
        empty_spans = array().cast(
            "array<struct<kind string, start int, end int, replacement string>>"
        )
        unchanged = struct(text.alias("text"), empty_spans.alias("spans"))
        return when(text.rlike(r"[\d@]"), let(values, apply_replacements)).otherwise(
            unchanged
        )

    def _replace(self, value: Column) -> Column:
        """Return the kind and pseudonym from the first format that validates, else a null kind and the value."""

        def build_result(kind: str | None, text: Column) -> Column:
            return when(
                text.isNotNull(),
                struct(lit(kind).cast("string").alias("kind"), text.alias("text")),
            )

        def try_format(fmt: PiiFormat) -> Column:
            key = hashlib.sha256(f"{fmt.kind}:{self.secret}".encode()).hexdigest()
            pseudonym = fmt.pseudonym(
                value,
                lambda digits, radices: feistel(key, digits, radices, self.inverse),
            )
            return when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                let(pseudonym, lambda text: build_result(fmt.kind, text)),
            )

        return coalesce(*map(try_format, self.formats), build_result(None, value))
