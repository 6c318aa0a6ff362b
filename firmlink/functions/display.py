"""Display formatting for values in the published tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlink.functions.normalize import blank_to_null, extract_digits, trim_spaces
from firmlink.schemas import LIST_SUFFIX, MASTER_SOURCE


def record_key(source_file: Column, row_num: Column) -> Column:
    """Build a list record's key, such as 'spring-007' or 'spring-1000'. Long row numbers are never truncated."""
    row_num_str = row_num.cast("string")
    return F.concat(
        source_file,
        F.lit("-"),
        F.when(row_num < 100, F.lpad(row_num_str, 3, "0")).otherwise(row_num_str),
    )


def format_phone(phone: Column) -> Column:
    """Format a phone number as '(AAA) BBB-CCCC' if it has exactly ten digits; otherwise return it unchanged."""
    digits = extract_digits(phone)
    formatted = F.concat(
        F.lit("("), F.overlay(F.overlay(digits, F.lit("-"), 7, 0), F.lit(") "), 4, 0)
    )
    return F.when(F.length(digits) == 10, formatted).otherwise(phone)


def join_address_lines(*lines: Column) -> Column:
    """Join the non-empty lines with single spaces. Returns an empty string, not null, if there are none."""
    return trim_spaces(F.concat_ws(" ", *map(blank_to_null, lines)))


def source_label(source_file: Column) -> Column:
    """Return a row's source: its list's file name, or the master label if `source_file` is null."""
    return F.coalesce(F.concat(source_file, F.lit(LIST_SUFFIX)), F.lit(MASTER_SOURCE))
