"""String helpers for names, formatted ids and substrings.

Null parts are treated as empty strings, and characters are Unicode code points.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_COLUMNS = ("first_name", "middle_name", "paternal_surname", "maternal_surname")


def concat_as_text(*columns: Column) -> Column:
    """Cast the columns to strings and concatenate them."""
    return F.concat_ws("", *(column.cast("string") for column in columns))


def full_name() -> Column:
    """Join the four name columns with spaces, keeping the separators around a missing name."""
    return F.concat_ws(" ", *(F.coalesce(name, F.lit("")) for name in NAME_COLUMNS))


def text_slice(text: Column | str, position: int, length: int) -> Column:
    """Return the substring at ``position`` (from the end if negative), or null if out of range."""
    return F.when(F.length(text) >= abs(position), F.substring(text, position, length))


def chars_at(text: Column | str, *positions: int) -> Column:
    """Concatenate the characters at ``positions``, skipping any that are out of range."""
    return concat_as_text(*(text_slice(text, position, 1) for position in positions))


def last_digits(number: Column, n_digits: int) -> Column:
    """Return the last ``n_digits`` digits of an integer, unsigned and zero-padded."""
    return F.lpad(F.abs(number % 10**n_digits).cast("string"), n_digits, "0")


def numbered_name(name: Column, number: Column) -> Column:
    """Disambiguate duplicate names with a suffix: ``name``, ``name.2``, ``name.3`` and so on."""
    return F.concat_ws(".", name, F.when(number > 1, number.cast("string")))


def blank_padded_id(separator: str = ".") -> Column:
    """A person's id as the bank prints it: ``'  12.345.678-5'``."""
    digits = _group_thousands(F.col("national_id").cast("string"), separator)
    return concat_as_text(
        _lpad_without_truncation(digits, 12, " "), F.lit("-"), F.col("check_digit")
    )


def zero_padded_id(separator: str = ".") -> Column:
    """A person's id as the clinic prints it: ``' 07.654.321-K'``."""
    digits = _group_thousands(
        _lpad_without_truncation(F.col("national_id").cast("string"), 8, "0"), separator
    )
    return concat_as_text(
        F.concat(F.lit(" "), digits), F.lit("-"), F.col("check_digit")
    )


def _group_thousands(digits: Column, separator: str) -> Column:
    return F.regexp_replace(digits, r"(?<=\d)(?=(\d{3})+$)", separator)


def _lpad_without_truncation(text: Column, width: int, pad: str) -> Column:
    """Left-pad like ``lpad``, without truncating text longer than ``width``."""
    return F.concat(F.repeat(F.lit(pad), width - F.length(text)), text)


def alphabetical_order(column: str, collation: str | None) -> Column:
    """Return an ascending, nulls-last sort expression, by code point or by a Spark collation."""
    return F.asc_nulls_last(F.collate(column, collation) if collation else column)
