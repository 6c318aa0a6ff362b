"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each value is split into fields with a fixed integer range, such as the digits of a card number or the octets of an IP
address. A Feistel network over those ranges (Black and Rogaway 2002), keyed with SHA-256, permutes the fields. As a
result, valid values map to valid values, equal values always get the same pseudonym, and distinct values never collide.
"""

import calendar
import hmac
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Takes an array of fields and a tweak string that selects the permutation, and returns the permuted field values.
Permute = Callable[[Column, Column], Column]

_FEISTEL_ROUNDS = 10
_FIRST_YEAR, _YEARS = 1900, 200
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"

# Spark `date_format` layouts and their regexes. The first match wins, so ambiguous dates are parsed month-first.
DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "MM/dd/yyyy": r"(?:0\d|1[0-2])/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"(?:[1-9]|1[0-2])/[1-9]\d?/\d{4}",
    "d/M/yyyy": r"[1-3]\d/[1-9]/\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"(?<!\d\.)[1-9]\d?\.[1-9]\d?\.\d{4}",
    "MMMM d, yyyy": rf"{_MONTH} [1-9]\d?, \d{{4}}",
    "MMM d, yyyy": rf"{_SHORT_MONTH} [1-9]\d?, \d{{4}}",
    "d MMMM yyyy": rf"[1-9]\d? {_MONTH} \d{{4}}",
    "d MMM yyyy": rf"[1-9]\d? {_SHORT_MONTH} \d{{4}}",
}

# Days of the year, encoded as 100 * month + day and grouped so that every layout formats a group the same way: by digit
# count, by whether the day could be a month, and by whether the month has an abbreviation. Leap days get their own group.
_LEAP_DAY = 229
_DAY_GROUPS = [[_LEAP_DAY]] + [
    [
        100 * month + day
        for month in months
        for day in days
        if day <= calendar.monthrange(_FIRST_YEAR, month)[1]
    ]
    for months in ([1, 2, 3, 4, 6, 7, 8, 9], [5], [10, 11, 12])
    for days in (range(1, 10), range(10, 13), range(13, 32))
]

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}

# Character ranges within which an email's local part is permuted: digits and lowercase Latin, Greek and Cyrillic letters.
_ALPHABETS = ("09", "az", "àö", "øþ", "αρ", "σω", "ая")
_LETTER = r"\p{Alnum}À-ɏͰ-ԯ"


@dataclass(frozen=True)
class PiiFormat:
    """One textual format of a PII type. `rewrite` returns the pseudonym for a match, or null if the match is invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permute], Column]


def date_format(layouts: Mapping[str, str] = DATE_LAYOUTS) -> PiiFormat:
    """Build the PII format for dates from 1900 to 2099.

    A date maps to the same pseudonym in every layout, and the pseudonym parses with the same layout as the original.
    """

    def permute_date(date: Column, permute: Permute) -> Column:
        year = F.year(date)
        month_day = 100 * F.month(date) + F.dayofmonth(date)
        groups = F.from_json(F.lit(json.dumps(_DAY_GROUPS)), "array<array<int>>")

        def permute_within_group(group: Column) -> Column:
            # Index the 49 leap days with two base-7 digits.
            is_leap_day = month_day == _LEAP_DAY
            leap_index = F.floor((year - _FIRST_YEAR) / 4) - 1
            pos = F.array_position(group, month_day)
            regular_fields = F.array(
                _make_field(year, _FIRST_YEAR, _YEARS),
                _make_field(pos, 1, F.size(group)),
            )
            fields = F.when(
                is_leap_day,
                F.array(
                    _make_field(leap_index / 7, 0, 7), _make_field(leap_index % 7, 0, 7)
                ),
            ).otherwise(regular_fields)

            def build_date(permuted: Column) -> Column:
                new_year = F.when(
                    is_leap_day, _FIRST_YEAR + 4 * (7 * permuted[0] + permuted[1] + 1)
                ).otherwise(permuted[0])
                new_month_day = F.when(is_leap_day, _LEAP_DAY).otherwise(
                    F.get(group, permuted[1] - 1)
                )
                return F.make_date(
                    new_year, (new_month_day / 100).cast("int"), new_month_day % 100
                )

            return _let(permute(fields, group[0].cast("string")), build_date)

        day_group = F.get(
            F.filter(groups, lambda group: F.array_contains(group, month_day)), 0
        )
        return F.when(
            year.between(_FIRST_YEAR, _FIRST_YEAR + _YEARS - 1),
            _let(day_group, permute_within_group),
        )

    def rewrite(value: Column, permute: Permute) -> Column:
        def rewrite_with_layout(layout: Column) -> Column:
            new_date = _let(
                F.call_function("try_to_date", value, layout),
                lambda date: permute_date(date, permute),
            )
            return F.call_function(
                "date_format", new_date.cast("timestamp_ntz"), layout
            )

        matching_layouts = (
            F.when(value.rlike(rf"^{pattern}\z"), layout)
            for layout, pattern in layouts.items()
        )
        return _let(F.coalesce(*matching_layouts), rewrite_with_layout)

    return PiiFormat("date", "|".join(layouts.values()), rewrite)


def _rewrite_card_number(value: Column, permute: Permute) -> Column:
    """Pseudonymize a card number that passes the Luhn check, preserving the first digit, which identifies the network.

    Each four-digit group keeps its contribution to the checksum. An overlapping number, such as a year followed by three
    of the card's groups, therefore passes or fails the check as before, so the card is matched at the same position again.
    """

    def luhn_sum(digits: Column) -> Column:
        terms = F.transform(F.reverse(digits), lambda digit, pos: digit * (1 + pos % 2))
        return F.aggregate(
            terms,
            F.lit(0),
            lambda acc, term: acc + F.when(term < 10, term).otherwise(term - 9),
        )

    def permute_digits(digits: Column) -> Column:
        def is_group_end(pos: Column) -> Column:
            return (F.size(digits) - pos) % 4 == 1

        def to_field(digit: Column, pos: Column) -> Column:
            fixed_field = F.when(pos == 0, _make_field(digit, digit, 1)).when(
                is_group_end(pos), _make_field(F.lit(0), 0, 1)
            )
            return fixed_field.otherwise(_make_field(digit, 0, 10))

        def group_checksum(card_digits: Column, pos: Column) -> Column:
            return luhn_sum(
                F.slice(
                    card_digits,
                    F.greatest(pos - 2, F.lit(1)),
                    F.least(pos + 1, F.lit(4)),
                )
            )

        def set_check_digits(permuted: Column) -> Column:
            return F.transform(
                permuted,
                lambda digit, pos: F.when(
                    is_group_end(pos),
                    F.pmod(
                        digit
                        + group_checksum(digits, pos)
                        - group_checksum(permuted, pos),
                        F.lit(10),
                    ),
                ).otherwise(digit),
            )

        checksums = F.transform(
            digits,
            lambda _, pos: F.when(is_group_end(pos), group_checksum(digits, pos) % 10),
        )
        payload = permute(
            F.transform(digits, to_field),
            F.array_join(checksums.cast("array<string>"), ""),
        )
        return F.when(
            luhn_sum(digits) % 10 == 0,
            _replace_matches(value, r"\d", _let(payload, set_check_digits)),
        )

    return _let(_extract_digits(value), permute_digits)


def _iban_pattern() -> str:
    """Build the IBAN regex.

    A space-separated IBAN from a known country ends at that country's length, so a number that follows it is not
    consumed. All other IBANs are matched greedily.
    """

    def build_spaced_pattern(length: int, countries: str) -> str:
        n_groups, remainder = divmod(length - 4, 4)
        last_group = rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        return rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z\d]{{4}}){{{n_groups}}}{last_group}"

    fallback_pattern = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?![A-Z]{4})[A-Z\d]{4}){1,6}(?: \d{1,3})?)"
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(starmap(build_spaced_pattern, _IBAN_COUNTRIES.items()))}|{fallback_pattern})"


def _rewrite_iban(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IBAN that passes the mod-97 check, preserving its letters and recomputing the check digits."""

    def mod97(iban: Column) -> Column:
        rotated = F.regexp_extract_all(
            F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), F.lit(r"\w"), 0
        )
        numbers = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )

    def set_check_digits(iban: Column) -> Column:
        return F.overlay(iban, F.lpad((98 - mod97(iban)).cast("string"), 2, "0"), 3)

    account_digits = permute(
        _digit_fields(_extract_digits(F.substr(value, F.lit(5)))),
        F.regexp_replace(value, "[^A-Z]", ""),
    )
    is_valid = (mod97(value) == 1) & F.substring(value, 3, 2).between("02", "98")
    return F.when(
        is_valid,
        _let(
            _replace_matches(value, r"\d", F.concat(F.lit([0, 0]), account_digits)),
            set_check_digits,
        ),
    )


def _rewrite_ssn(value: Column, permute: Permute) -> Column:
    """Pseudonymize a valid SSN: area from 1 to 899 excluding 666, with non-zero group and serial numbers."""
    area, group, serial = (
        F.split_part(value, F.lit("-"), F.lit(part)).cast("int") for part in (1, 2, 3)
    )
    fields = F.array(
        _make_field(area - (area > 666).cast("int"), 1, 898),
        _make_field(group, 1, 99),
        _make_field(serial, 1, 9999),
    )
    formatted = _let(
        permute(fields, F.lit("")),
        lambda permuted: F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + (permuted[0] >= 666).cast("int"),
            permuted[1],
            permuted[2],
        ),
    )
    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), formatted
    )


def _rewrite_north_american_phone(value: Column, permute: Permute) -> Column:
    """Pseudonymize the ten national digits of a phone number, regardless of formatting.

    The area code and the exchange each start with 2-9 if and only if the original does.
    """

    def to_field(digit: Column, pos: Column) -> Column:
        leading_field = F.when(digit < 2, _make_field(digit, 0, 2)).otherwise(
            _make_field(digit, 2, 8)
        )
        return F.when(pos.isin(0, 3), leading_field).otherwise(
            _make_field(digit, 0, 10)
        )

    digits = _extract_digits(value)
    national_digits = permute(
        F.transform(F.slice(digits, -10, 10), to_field), F.lit("")
    )
    return _replace_matches(
        value, r"\d", F.concat(F.slice(digits, 1, F.size(digits) - 10), national_digits)
    )


def _rewrite_international_phone(value: Column, permute: Permute) -> Column:
    """Pseudonymize a phone number, preserving the first three digits, which contain the country code."""
    return _replace_matches(
        value,
        r"\d",
        permute(_digit_fields(_extract_digits(value), fixed=3), F.lit("+")),
    )


def _rewrite_ip_address(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def to_field(octet: Column) -> Column:
        short_field = F.when(octet < 10, _make_field(octet, 0, 10)).when(
            octet < 100, _make_field(octet, 10, 90)
        )
        return short_field.otherwise(_make_field(octet, 100, 156))

    return _replace_matches(
        value,
        r"\d+",
        permute(
            F.transform(F.split(value, r"\.").cast("array<int>"), to_field), F.lit("")
        ),
    )


def _rewrite_email(value: Column, permute: Permute) -> Column:
    """Pseudonymize the letters and digits of an email's local part. The mapping is case-insensitive and preserves case."""

    def to_field(char: Column) -> Column:
        code_point = F.ascii(F.lower(char))
        code_ranges = ((ord(first), ord(last)) for first, last in _ALPHABETS)
        return F.coalesce(
            *(
                F.when(
                    code_point <= last, _make_field(code_point, first, last - first + 1)
                )
                for first, last in code_ranges
            )
        )

    def restore_case(char: Column, code_point: Column) -> Column:
        return F.decode(
            F.unhex(
                F.lpad(
                    F.hex(code_point + F.ascii(char) - F.ascii(F.lower(char))), 4, "0"
                )
            ),
            "UTF-16BE",
        )

    char_ranges = "".join(map("-".join, _ALPHABETS))
    char_class = f"[{char_ranges}{char_ranges.upper()}]"
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    chars = F.regexp_extract_all(local_part, F.lit(char_class), 0)
    new_chars = F.zip_with(
        chars, permute(F.transform(chars, to_field), F.lower(domain)), restore_case
    )
    return F.concat_ws("@", _replace_matches(local_part, char_class, new_chars), domain)


_HOST_LABEL = f"[{_LETTER}-]{{1,63}}+"

PII_FORMATS = (
    PiiFormat(
        "email",
        rf"[{_LETTER}][{_LETTER}_.%+-]{{0,63}}+@{_HOST_LABEL}(?:\.{_HOST_LABEL}){{1,8}}",
        _rewrite_email,
    ),
    PiiFormat("iban", _iban_pattern(), _rewrite_iban),
    PiiFormat(
        "card",
        r"(?<!\d\.)[1-9]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _rewrite_card_number,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    PiiFormat(
        "phone",
        r"\+1\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _rewrite_north_american_phone,
    ),
    PiiFormat("phone", r"\+[2-9](?:[ -]?\d){7,14}", _rewrite_international_phone),
    PiiFormat(
        "ip_address",
        rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        _rewrite_ip_address,
    ),
    date_format(),
)


def pseudonymize(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace the PII in `text` and add `pseudonyms`, an array of each match's `kind` and `pseudonym` in text order.

    Anyone with `key` can reverse the replacement. The query plan contains only derived keys, but those are enough to
    reverse it too, so restrict access to query plans and event logs.

    A match that fails its format's validation is left unchanged and does not mask an overlapping valid match. If two
    valid matches overlap, the first wins. Null text stays null, and null or empty text has no pseudonyms. Each text is
    scanned in full and independently, without a shuffle, so duplicate rows get identical output and empty input gives
    empty output. An existing `pseudonyms` column is overwritten; all other columns are preserved.
    """
    rewritten = _rewrite_matches(F.col("text"), partial(_feistel, key, 1), formats)
    rewritten_df = documents.select(
        F.struct("*").alias("document"), F.inline(F.array(rewritten))
    )
    document = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("pseudonyms", F.col("pseudonyms"))
    )
    return rewritten_df.select(document.alias("document")).select("document.*")


def pseudonymize_text(
    text: Column, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Return the text that `pseudonymize` produces, as a column expression."""
    return _rewrite_matches(text, partial(_feistel, key, 1), formats)["text"]


def restore_text(
    text: Column, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Restore the original of a text that was pseudonymized with `key`.

    This can fail only where an invalid match of another format overlapped a value and the pseudonym made it valid.
    """
    return _rewrite_matches(text, partial(_feistel, key, -1), formats)["text"]


def _rewrite_matches(
    text: Column,
    cipher: Callable[[str, Column, Column], Column],
    formats: Sequence[PiiFormat],
) -> Column:
    """Split the text at the start of every match, including overlapping ones, and rewrite the segments left to right."""
    # A match must not be adjacent to a letter or digit, except that a time may follow a date.
    match_pattern = (
        rf"({'|'.join(fmt.pattern for fmt in formats)})(?:(?!\p{{Alnum}})|(?=T\d\d:))"
    )
    start_pattern = rf"(?<!\p{{Alnum}})(?={match_pattern})"

    def build_replacement(value: Column) -> Column:
        case_expr = F
        for fmt in formats:
            pseudonym = fmt.rewrite(value, partial(cipher, fmt.kind))
            replacement = F.struct(
                F.lit(fmt.kind).alias("kind"), pseudonym.alias("pseudonym")
            )
            case_expr = case_expr.when(
                value.rlike(rf"^(?:{fmt.pattern})\z"), replacement
            )
        return case_expr

    def build_candidate(value: Column, segment: Column) -> Column:
        return F.struct(
            build_replacement(value).alias("new"),
            F.length(value).alias("length"),
            segment.alias("piece"),
        )

    def is_accepted(candidate: Column, overlap: Column) -> Column:
        return (overlap == 0) & candidate["new"]["pseudonym"].isNotNull()

    def accumulate_overlap(acc: Column, candidate: Column) -> Column:
        """Track how far the last accepted match extends into the next segment. The log is a string for cheap appends."""
        match_end = F.when(
            is_accepted(candidate, acc["covered"]), candidate["length"]
        ).otherwise(acc["covered"])
        overlap = F.greatest(match_end - F.length(candidate["piece"]), F.lit(0))
        return F.struct(
            overlap.alias("covered"), F.concat_ws(",", acc["log"], overlap).alias("log")
        )

    def rewrite_segment(candidate: Column, overlap: Column) -> Column:
        replacement = F.when(is_accepted(candidate, overlap), candidate["new"])
        suffix = F.substr(candidate["piece"], candidate["length"] + 1)
        segment_text = F.coalesce(
            F.concat(replacement["pseudonym"], suffix),
            F.substr(candidate["piece"], overlap + 1),
        )
        return F.struct(replacement.alias("new"), segment_text.alias("written"))

    def resolve_overlaps(candidates: Column) -> Column:
        overlap_log = F.aggregate(
            candidates,
            F.struct(F.lit(0).alias("covered"), F.lit("0").alias("log")),
            accumulate_overlap,
        )["log"]
        return F.zip_with(
            candidates,
            F.slice(
                F.split(overlap_log, ",").cast("array<int>"), 1, F.size(candidates)
            ),
            rewrite_segment,
        )

    def assemble(matches: Column, segments: Column) -> Column:
        def build_result(rewritten_segments: Column) -> Column:
            output_text = F.concat(
                F.substr(segments[0], F.lit(2)),
                F.array_join(rewritten_segments["written"], ""),
            )
            return F.struct(
                output_text.alias("text"),
                F.array_compact(rewritten_segments["new"]).alias("pseudonyms"),
            )

        return _let(
            _let(
                F.zip_with(
                    matches, F.slice(segments, 2, F.size(matches)), build_candidate
                ),
                resolve_overlaps,
            ),
            build_result,
        )

    def split_and_rewrite(matches: Column) -> Column:
        # Prepend a space so that there is always a segment before the first match.
        padded_text = F.concat(F.lit(" "), text)
        segments = F.when(
            F.size(matches) > 0, F.split(padded_text, start_pattern)
        ).otherwise(F.array(padded_text))
        return _let(segments, lambda bound_segments: assemble(matches, bound_segments))

    return _let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(start_pattern), 1),
        split_and_rewrite,
    )


def _feistel(
    key: str, direction: int, kind: str, fields: Column, context: Column
) -> Column:
    """Permute the field values with a Feistel network, or invert the permutation if `direction` is -1.

    The two halves are the fields at even and odd positions. Each round shifts one half by a keyed hash of the other,
    modulo each field's range.
    """
    derived_key = F.lit(hmac.new(key.encode(), kind.encode(), "sha256").hexdigest())

    def run_rounds(bound_fields: Column, tweak: Column) -> Column:
        def apply_round(values: Column, round_index: Column) -> Column:
            other_half = F.filter(
                values, lambda _, pos: (pos + round_index) % 2 == 1
            ).cast("array<string>")

            def shift_value(value: Column, pos: Column) -> Column:
                message = F.concat_ws(
                    "|", derived_key, tweak, round_index, pos, other_half
                )
                shift = (
                    F.conv(F.left(F.sha2(message, 256), F.lit(14)), 16, 10).cast("long")
                    * direction
                )
                low = bound_fields[pos]["low"]
                size = bound_fields[pos]["size"]
                shifted = (low + F.pmod(value - low + shift, size)).cast("int")
                return F.when((pos + round_index) % 2 == 0, shifted).otherwise(value)

            return F.transform(values, shift_value)

        return F.aggregate(
            F.lit(list(range(_FEISTEL_ROUNDS))[::direction]),
            bound_fields["value"],
            apply_round,
        )

    return _let(
        fields,
        lambda bound_fields: _let(
            context, lambda tweak: run_rounds(bound_fields, tweak)
        ),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _make_field(value: Column, low: Column | int, size: Column | int) -> Column:
    return F.struct(
        value.cast("int").alias("value"),
        F.lit(low).alias("low"),
        F.lit(size).alias("size"),
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _digit_fields(digits: Column, fixed: int = 0) -> Column:
    return F.transform(
        digits,
        lambda d, pos: F.when(pos < fixed, _make_field(d, d, 1)).otherwise(
            _make_field(d, 0, 10)
        ),
    )


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace successive matches of `pattern` in `text` with the corresponding elements of `replacements`."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, value: F.concat_ws("", prefix, value),
    )
    return F.array_join(segments, "")
