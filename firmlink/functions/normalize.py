"""Normalize names, addresses, phone numbers and websites into match keys."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal entity suffixes, which do not help identify a company.
LEGAL_SUFFIXES = (
    "incorporated",
    "inc",
    "llc",
    "corporation",
    "corp",
    "company",
    "co",
    "ltd",
    "lp",
    "llp",
)

# US postal abbreviations of directions, street types and units.
POSTAL_ABBREVIATIONS = {
    "northwest": "nw",
    "northeast": "ne",
    "southwest": "sw",
    "southeast": "se",
    "street": "st",
    "avenue": "ave",
    "boulevard": "blvd",
    "road": "rd",
    "drive": "dr",
    "lane": "ln",
    "parkway": "pkwy",
    "highway": "hwy",
    "suite": "ste",
}

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACES = (
    " \u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u202f\u205f\u3000"
)


@dataclass(frozen=True)
class WordLists:
    """Legal suffixes to strip from names, and (word, abbreviation) pairs to apply to addresses in order."""

    suffixes: tuple[str, ...] = LEGAL_SUFFIXES
    abbreviations: tuple[tuple[str, str], ...] = tuple(POSTAL_ABBREVIATIONS.items())

    def __post_init__(self):
        for word in (
            *self.suffixes,
            *(word for pair in self.abbreviations for word in pair),
        ):
            if not re.fullmatch("[a-z0-9]+( [a-z0-9]+)*", word):
                raise ValueError(
                    f"{word!r} cannot occur in a match key, which has only a-z, 0-9 and single spaces."
                )

    def extended(
        self,
        suffixes: Iterable[str] = (),
        abbreviations: Mapping[str, str] | None = None,
    ) -> "WordLists":
        """Return a copy with the given entries appended."""
        return WordLists(
            (*self.suffixes, *suffixes),
            (*self.abbreviations, *(abbreviations or {}).items()),
        )


def trim_spaces(text: Column) -> Column:
    """Remove space separators, such as the no-break space, from both ends."""
    return F.btrim(text, F.lit(SPACES))


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive ASCII spaces into one and trim. Null becomes an empty string."""
    return trim_spaces(F.regexp_replace(F.coalesce(text, F.lit("")), " {2,}", " "))


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null so that two missing values never compare equal."""
    return F.nullif(text, F.lit(""))


def lower_case(text: Column) -> Column:
    """Lowercase each character independently. Spark's `lower` decomposes the dotted I and maps sigma by position."""
    return F.lower(
        F.replace(F.replace(text, F.lit("İ"), F.lit("i")), F.lit("Σ"), F.lit("σ"))
    )


def upper_case(text: Column) -> Column:
    """Uppercase the text, keeping the sharp s as a single character."""
    return F.upper(F.replace(text, F.lit("ß"), F.lit("ẞ")))


def normalize_words(text: Column) -> Column:
    """Lowercase the text and join its alphanumeric (a-z, 0-9) tokens with single spaces. Never returns null."""
    return F.coalesce(
        F.trim(F.regexp_replace(lower_case(text), r"\P{Alnum}+", " ")), F.lit("")
    )


def extract_digits(text: Column) -> Column:
    """Return the digits 0-9 in the text, or null if there are none."""
    return blank_to_null(F.regexp_replace(text, r"\D+", ""))


def name_key(name: Column, suffixes: Sequence[str] = LEGAL_SUFFIXES) -> Column:
    """Lowercase a company name and strip punctuation, a leading "the" and up to two trailing legal suffixes."""
    suffix_pattern = f" (?:{'|'.join(suffixes)})"
    return F.regexp_replace(
        F.regexp_replace(normalize_words(name), "^the ", ""),
        f"{suffix_pattern}(?:{suffix_pattern})?$",
        "",
    )


def abbreviate(words: Column, abbreviations: Mapping[str, str]) -> Column:
    """Abbreviate whole words. If a word appears twice in a row, only the first occurrence is replaced."""
    padded = F.concat(F.lit(" "), words, F.lit(" "))
    for word, abbreviation in abbreviations.items():
        padded = F.replace(padded, F.lit(f" {word} "), F.lit(f" {abbreviation} "))
    return F.trim(padded)


def address_key(
    address: Column, abbreviations: Mapping[str, str] = POSTAL_ABBREVIATIONS
) -> Column:
    """Lowercase a street address, strip punctuation and apply postal abbreviations. Never returns null."""
    return abbreviate(normalize_words(address), abbreviations)


def street_number_key(address_norm: Column) -> Column:
    """Return the leading digits of an address key as a string, or null for a PO box or building name."""
    return blank_to_null(F.regexp_extract(address_norm, "^[0-9]*", 0))


def city_key(city: Column) -> Column:
    """Return the trimmed, lowercased city, or null if it is blank."""
    return blank_to_null(lower_case(trim_spaces(city)))


def state_key(state: Column) -> Column:
    """Return the trimmed, uppercased state, or null if it is blank."""
    return blank_to_null(upper_case(trim_spaces(state)))


def zip_key(zip_code: Column) -> Column:
    """Return the first five digits, dropping any ZIP+4 extension. Shorter codes are not padded."""
    return F.substring(extract_digits(zip_code), 1, 5)


def phone_key(phone: Column) -> Column:
    """Return the last ten digits, dropping any country code."""
    return F.substring(extract_digits(phone), -10, 10)


def domain_key(website: Column) -> Column:
    """Extract the host from a URL and strip "www.". Other subdomains and ports are preserved."""
    host = F.regexp_extract(
        lower_case(trim_spaces(website)), r"^(?:https?://)?(?:www\.)?([^/?#]*)", 1
    )
    return blank_to_null(host)
