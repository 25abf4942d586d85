"""Text helpers. Whitespace and case are significant in an inventory, so normalization is always explicit."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    replace,
    sha2,
    substring,
    translate,
    unhex,
    when,
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace; ``trim`` removes spaces only."""
    return btrim(text, lit(string.whitespace))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def parse_bounded_int(text: str, min_value: int = 0, max_value: int = 2**63 - 1) -> str:
    """Build SQL that casts a digit-only string to bigint, returning null for other strings or out-of-range values."""
    number = f"try_cast({text} AS bigint)"
    return f"IF({text} NOT RLIKE '[^0-9]' AND {number} >= {min_value} AND {number} <= {max_value}, {number}, NULL)"


def format_for_display(
    text: Column | str, missing: str = "-", width: int | None = None
) -> Column:
    """Replace null or empty text with ``missing``, and truncate text longer than ``width``, appending ``...``."""
    display_text = coalesce(null_if_empty(text), lit(missing))
    if width is None:
        return display_text
    return when(
        length(text) > width, concat(substring(text, 1, width), lit("..."))
    ).otherwise(display_text)


def escape_line_breaks(text: Column | str) -> Column:
    """Escape CR and LF so that the text occupies a single line of a report."""
    return replace(replace(text, lit("\r"), lit("\\r")), lit("\n"), lit("\\n"))


def fingerprint(*columns: str) -> Column:
    """Hash long text columns to a 32-byte SHA-256 digest to reduce shuffle size. Null and empty hash differently."""
    length_prefixed = [
        coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
        for text in columns
    ]
    return unhex(sha2(concat(*length_prefixed), 256))
