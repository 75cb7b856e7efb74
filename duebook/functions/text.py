"""Normalization and matching of manually entered text."""

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The notes of a replacement invoice start with the number of the invoice it replaces.
REPLACEMENT_PREFIX = "Reemplaza a "
REPLACED_INVOICE_PATTERN = rf"^{REPLACEMENT_PREFIX}([0-9]{{5}}-[0-9]{{8}})"

# Unicode blocks containing precomposed Latin, Greek and Cyrillic letters.
_ACCENTED_LETTER_RANGES = (range(0x00C0, 0x0530), range(0x1E00, 0x2000))


def _build_unaccent_map() -> dict[str, str]:
    """Map each accented uppercase letter to its unaccented base letter."""
    uppercase_letters = (
        chr(code)
        for block in _ACCENTED_LETTER_RANGES
        for code in block
        if chr(code).isupper()
    )
    decomposed = {
        letter: unicodedata.normalize("NFD", letter) for letter in uppercase_letters
    }
    return {letter: parts[0] for letter, parts in decomposed.items() if len(parts) > 1}


_UNACCENT_MAP = _build_unaccent_map()


def matches_any(text: Column | str, candidates: Iterable[str]) -> Column:
    """Check whether the text equals one of ``candidates``, ignoring only case and accents.

    Spark's accent-insensitive collations would also ignore control and zero-width characters.
    """
    return upper_unaccented(text).isin(
        *(upper_unaccented(F.lit(candidate)) for candidate in candidates)
    )


def upper_unaccented(text: Column | str) -> Column:
    """Uppercase the text and strip precomposed and combining accents. Pure ASCII text skips accent removal."""
    upper = F.upper(text)
    unaccented = F.translate(
        upper, "".join(_UNACCENT_MAP), "".join(_UNACCENT_MAP.values())
    )
    return F.when(F.octet_length(text) == F.length(text), upper).otherwise(
        F.regexp_replace(unaccented, r"\p{M}+", "")
    )


def fold(text: Column | str) -> Column:
    """Normalize text for use as a grouping key: uppercase, strip accents and trim spaces."""
    return F.trim(upper_unaccented(text))


def normalize_spaces(text: Column | str) -> Column:
    """Trim the text and collapse consecutive spaces into one."""
    return F.regexp_replace(F.trim(text), " +", " ")


def format_client_name(null_placeholder: str | None = None) -> Column:
    """Format as ``surname, first_name``. A null part becomes ``null_placeholder`` if given, else the result is null."""
    surname = F.col("surname")
    first_name = F.col("first_name")
    if null_placeholder is not None:
        surname = F.coalesce(surname, F.lit(null_placeholder))
        first_name = F.coalesce(first_name, F.lit(null_placeholder))
    return F.concat(surname, F.lit(", "), first_name)


def words(text: Column | str) -> Column:
    """Tokenize the text into an ordered array of uppercase, unaccented letter sequences."""
    return F.regexp_extract_all(upper_unaccented(text), F.lit(r"\p{L}+"), 0)
