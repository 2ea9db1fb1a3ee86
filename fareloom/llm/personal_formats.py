"""PII format definitions: how each type is matched, validated, encoded as numeric fields and rendered back to text."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.llm.columns import let
from fareloom.llm.feistel import bounded_field

DIGIT = r"\d"
NUMBER = r"\d+"
CHARACTER = "[A-Za-z0-9]"
ORDINAL = "(?:st|nd|rd|th)"
DATE_PART = rf"\d+{ORDINAL}?|[A-Z][a-z]+"
MONTHS = "January February March April May June July August September October November December".split()
SHORT_MONTHS = [month[:3] for month in MONTHS]
# Maps each IBAN length (ISO 13616) to the country codes that use it.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
# The 73,049 days from 1900 through 2099 divide evenly into 17 periods of 4,297 days.
FIRST_DAY = "1900-01-01"
PERIODS = 17
PERIOD_DAYS = 4297
# Every supported PII value contains a match for this pattern, and no value spans multiple lines.
PII_PREFILTER_PATTERN = r"[\d@_]|AKIA"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format whose values match ``pattern`` and pass ``valid``.

    ``fields`` encodes a value as numeric fields, and ``write`` replaces those fields with new numbers.
    Formats of the same ``kind`` encode equal values to the same fields, regardless of formatting.
    """

    kind: str
    pattern: str
    fields: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    valid: Callable[[Column], Column] = lambda value: F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the nth match of ``pattern`` with the nth element of ``replacements``."""
    pairs = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(pairs, "")


def _extract_digits(value: Column) -> Column:
    return matches(value, DIGIT).cast("array<int>")


def _drop_first(array: Column, count: Column | int) -> Column:
    return F.filter(array, lambda _, index: index >= count)


def _digit_fields(digits: Column, fixed: int) -> Column:
    """Encode digits as fields, preserving the first ``fixed``, which identify a card network or country, not a person."""
    return F.transform(
        digits,
        lambda digit, index: F.when(
            index < fixed, bounded_field(digit, digit, 1)
        ).otherwise(bounded_field(digit, 0, 10)),
    )


def _write_last_digits(value: Column, numbers: Column) -> Column:
    leading = F.slice(
        _extract_digits(value), 1, F.size(_extract_digits(value)) - F.size(numbers)
    )
    return replace_matches(value, DIGIT, F.concat(leading, numbers))


def _zero_pad_like(old: Column, number: Column) -> Column:
    new = number.cast("string")
    return F.lpad(new, F.greatest(F.length(old), F.length(new)), "0")


def _write_numbers(value: Column, numbers: Column) -> Column:
    return replace_matches(
        value, NUMBER, F.zip_with(matches(value, NUMBER), numbers, _zero_pad_like)
    )


def _with_context(prefix: str, inner: PiiFormat, suffix: str = "") -> PiiFormat:
    """Wrap ``inner`` in prefix and suffix patterns whose matched text is left unchanged."""

    def extract_group(value: Column, group: int) -> Column:
        return F.regexp_extract(
            value, f"^({prefix})({inner.pattern})({suffix})$", group
        )

    return PiiFormat(
        inner.kind,
        f"(?:{prefix})(?:{inner.pattern})(?:{suffix})",
        lambda value: inner.fields(extract_group(value, 2)),
        lambda value, numbers: F.concat(
            extract_group(value, 1),
            inner.write(extract_group(value, 2), numbers),
            extract_group(value, 3),
        ),
        lambda value: inner.valid(extract_group(value, 2)),
    )


def _card_format(pattern: str) -> PiiFormat:
    def luhn_check_digit(digits: Column) -> Column:
        """Compute the Luhn check digit, doubling every other digit from the right and summing the resulting digits."""
        doubled = F.lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
        terms = F.transform(
            F.reverse(digits),
            lambda digit, index: F.when(index % 2 == 0, doubled[digit]).otherwise(
                digit
            ),
        )
        return F.pmod(
            -F.aggregate(terms, F.lit(0), lambda total, term: total + term), F.lit(10)
        )

    def extract_payload(value: Column) -> Column:
        return _extract_digits(F.left(value, F.length(value) - 1))

    return PiiFormat(
        "card",
        pattern,
        lambda value: _digit_fields(extract_payload(value), fixed=1),
        lambda value, numbers: replace_matches(
            value, DIGIT, F.array_append(numbers, luhn_check_digit(numbers))
        ),
        lambda value: luhn_check_digit(extract_payload(value))
        == F.right(value, F.lit(1)).cast("int"),
    )


def _card_formats() -> list[PiiFormat]:
    """Build the card number formats.

    Given five four-digit groups, such as a year next to a card number, try the first four and then the last four.
    """
    first_group = r"[2-6]\d{3}"
    group = r"[ -]\d{4}"
    end_boundary = r"(?! \d{4}|[./-]\d)"
    grouped_format = _card_format(f"{first_group}(?:{group}){{3}}")
    return [
        _with_context("", grouped_format, group + end_boundary),
        _with_context(f"{first_group}[ -]", grouped_format, end_boundary),
        _card_format(
            rf"{first_group}(?:\d{{9,15}}|(?:{group}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}})"
        ),
    ]


def _iban_format() -> PiiFormat:
    def mod97(value: Column) -> Column:
        """Return the IBAN modulo 97, after moving its first four characters to the end and mapping letters to 10-35."""
        characters = matches(
            F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))), CHARACTER
        )
        numbers = F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("int")
        )
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
        )

    def compute_check_digits(value: Column) -> Column:
        return F.lpad(
            (98 - mod97(F.overlay(value, F.lit("00"), 3))).cast("string"), 2, "0"
        )

    def with_check_digits(value: Column) -> Column:
        return F.overlay(value, compute_check_digits(value), 3)

    # When another number follows an IBAN, only the country-specific length determines where the IBAN ends.
    known_length_pattern = "|".join(
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    fallback_pattern = r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2}(?: ?[A-Z\d]{3}\d){0,5}(?: ?\d{1,3}|[A-Z\d]{1,22})?"
    return PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{known_length_pattern}|{fallback_pattern})",
        lambda value: _digit_fields(_drop_first(_extract_digits(value), 2), fixed=0),
        lambda value, numbers: let(
            _write_last_digits(value, numbers), with_check_digits
        ),
        lambda value: compute_check_digits(value) == F.substring(value, 3, 2),
    )


def _phone_formats() -> list[PiiFormat]:
    def encode_national_digit(digit: Column, index: Column) -> Column:
        """Keep issued and unissued numbers in separate ranges: no issued area code or exchange starts with 0 or 1."""
        leading_field = F.when(digit < 2, bounded_field(digit, 0, 2)).otherwise(
            bounded_field(digit, 2, 8)
        )
        return F.when(index.isin(0, 3), leading_field).otherwise(
            bounded_field(digit, 0, 10)
        )

    def encode_north_american(value: Column) -> Column:
        return F.transform(
            F.slice(_extract_digits(value), -10, 10), encode_national_digit
        )

    code = r"[2-9]\d\d"
    national = rf"\+1(?:[ .()-]{{0,2}}\d){{10}}|(?:1[ .-]?)?(?:\(\d{{3}}\) ?\d{{3}}|{code}[ .-]{code})[ .-]\d{{4}}"
    international = r"\+[1-9](?:[ .()-]{0,2}\d){7,14}"
    return [
        PiiFormat("phone", national, encode_north_american, _write_last_digits),
        PiiFormat(
            "phone",
            international,
            lambda value: _digit_fields(_extract_digits(value), fixed=2),
            _write_last_digits,
        ),
    ]


def _ssn_format() -> PiiFormat:
    def encode_ssn(value: Column) -> Column:
        area, group, serial = (
            F.split(value, "-")[index].cast("int") for index in range(3)
        )
        area_field = F.when(area < 666, bounded_field(area, 1, 665)).otherwise(
            bounded_field(area, 667, 233)
        )
        return F.array(
            area_field, bounded_field(group, 1, 99), bounded_field(serial, 1, 9999)
        )

    return PiiFormat(
        "ssn",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        encode_ssn,
        _write_numbers,
    )


def _ipv4_format() -> PiiFormat:
    def encode_same_width(octet: Column) -> Column:
        short_field = F.when(octet < 10, bounded_field(octet, 0, 10)).when(
            octet < 100, bounded_field(octet, 10, 90)
        )
        return short_field.otherwise(bounded_field(octet, 100, 156))

    octet_pattern = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    return PiiFormat(
        "ip_address",
        rf"{octet_pattern}(?:\.{octet_pattern}){{3}}",
        lambda value: F.transform(
            matches(value, NUMBER).cast("array<int>"), encode_same_width
        ),
        _write_numbers,
    )


def _date(pattern: str, order: str) -> PiiFormat:
    """Build a date format with year, month and day in ``order``. Supports English month names and ordinal days."""

    def parse_part(part: Column) -> Column:
        month = F.array_position(F.lit(SHORT_MONTHS), F.left(part, F.lit(3)))
        return F.coalesce(F.regexp_substr(part, F.lit(NUMBER)), month.cast("string"))

    def to_day_offset(value: Column) -> Column:
        parts = F.transform(matches(value, DATE_PART), parse_part)
        date_string = let(
            parts,
            lambda bound: F.concat_ws(
                "-", *(bound[order.index(unit)] for unit in "ymd")
            ),
        )
        return F.datediff(date_string.try_cast("date"), F.lit(FIRST_DAY))

    def encode_day(day: Column) -> Column:
        return F.array(
            bounded_field(F.floor(day / PERIOD_DAYS), 0, PERIODS),
            bounded_field(day % PERIOD_DAYS, 0, PERIOD_DAYS),
        )

    def format_like(old: Column, number: Column) -> Column:
        suffix = (
            F.when(number.isin(1, 21, 31), "st")
            .when(number.isin(2, 22), "nd")
            .when(number.isin(3, 23), "rd")
        )
        return (
            F.when(old.isin(MONTHS), F.get(F.lit(MONTHS), number - 1))
            .when(old.isin(SHORT_MONTHS), F.get(F.lit(SHORT_MONTHS), number - 1))
            .when(
                old.rlike(ORDINAL),
                F.concat(number.cast("string"), suffix.otherwise("th")),
            )
            .otherwise(_zero_pad_like(old, number))
        )

    def write(value: Column, numbers: Column) -> Column:
        date = F.date_add(F.lit(FIRST_DAY), numbers[0] * PERIOD_DAYS + numbers[1])
        units = {"y": F.year(date), "m": F.month(date), "d": F.dayofmonth(date)}
        parts = F.zip_with(
            matches(value, DATE_PART),
            F.array(*(units[unit] for unit in order)),
            format_like,
        )
        return replace_matches(value, DATE_PART, parts)

    def is_valid_date(value: Column) -> Column:
        return to_day_offset(value).isNotNull()

    return PiiFormat(
        "date",
        pattern,
        lambda value: let(to_day_offset(value), encode_day),
        write,
        is_valid_date,
    )


def _date_formats(day_first: bool) -> list[PiiFormat]:
    year = r"(?:19|20)\d\d"
    month = f"(?=[A-S])(?:{'|'.join(MONTHS + SHORT_MONTHS)})"
    day = rf"\d\d?{ORDINAL}?"
    ymd = _date(rf"{year}(?:[-/.]\d\d[-/.]\d\d|-\d\d?-\d\d?|/\d\d?/\d\d?)", "ymd")
    dmy = _date(
        rf"(?:\d\d?[-/.]\d\d?[-/.]|{day}(?: of | |-){month}(?:,? |-)){year}", "dmy"
    )
    mdy = _date(rf"(?:\d\d?[-/]\d\d?[-/]|{month} {day},? ){year}", "mdy")
    return [ymd, dmy, mdy] if day_first else [ymd, mdy, dmy]


def _alphanumeric_format(
    kind: str, pattern: str, lowest_digit: str = "0", last_letter: str = "Z"
) -> PiiFormat:
    """Build a format that maps digits to digits and letters to letters, preserving case."""
    char_pattern = f"[{lowest_digit}-9A-{last_letter}a-{last_letter.lower()}]"

    def encode_char(char: Column) -> Column:
        def encode_in_range(first: str, last: str) -> Column:
            return bounded_field(
                F.ascii(F.upper(char)), ord(first), ord(last) - ord(first) + 1
            )

        return F.when(char < "A", encode_in_range(lowest_digit, "9")).otherwise(
            encode_in_range("A", last_letter)
        )

    def decode_char(old: Column, code: Column) -> Column:
        return F.when(old >= "a", F.lower(F.char(code))).otherwise(F.char(code))

    def write(value: Column, numbers: Column) -> Column:
        return replace_matches(
            value,
            char_pattern,
            F.zip_with(matches(value, char_pattern), numbers, decode_char),
        )

    return PiiFormat(
        kind,
        pattern,
        lambda value: F.transform(matches(value, char_pattern), encode_char),
        write,
    )


def _ipv6_format() -> PiiFormat:
    """Build the format for global and link-local IPv6 addresses.

    Zeros are preserved, so the compressed and expanded forms of an address encode to the same fields.
    """
    group = r":\p{XDigit}{1,4}"
    remaining_groups = f"(?:{group}){{7}}|(?:{group}){{0,5}}:(?:{group}){{1,6}}"
    return _with_context(
        r"[23]\p{XDigit}{3}|[Ff][Ee]80",
        _alphanumeric_format("ip_address", remaining_groups, "1", "F"),
    )


def build_pii_formats(day_first: bool = False) -> list[PiiFormat]:
    """Return all PII formats in priority order. Only the credential pattern is unbounded, and it never backtracks."""
    local_part = r"[\w\xC0-ɏ][\w\xC0-ɏ.%+-]{0,63}+"
    domain = r"@(?:[A-Za-z\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
    assignment = r"""(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?"""
    return [
        _with_context("", _alphanumeric_format("email", local_part), domain),
        _with_context(
            assignment,
            _alphanumeric_format("secret", r"""(?=[^\s"'\d]*+\d)[^\s"']{6,}+"""),
        ),
        # Documented prefixes of AWS access keys and GitHub tokens.
        _with_context("AKIA", _alphanumeric_format("secret", r"[A-Z\d]{16}")),
        _with_context("gh[opsu]_", _alphanumeric_format("secret", r"[A-Za-z\d]{36}")),
        _iban_format(),
        *_card_formats(),
        _ssn_format(),
        _ipv4_format(),
        _ipv6_format(),
        *_phone_formats(),
        *_date_formats(day_first),
    ]
