"""Normalize company names and codes so that spelling variants match."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import NULL_MARKER

# Legal entity designators found in company names.
LEGAL_FORMS = "ag co company corp corporation gmbh inc incorporated limited llc ltd plc sa".split()
# Generic industry terms that do not identify a specific carrier.
INDUSTRY_STOP_WORDS = (
    "air airline airlines airways aviation cargo charter express fly group international lines link regional "
    "royal services sky trans transport wings"
).split()
# Placeholder values that the source uses for a missing code.
MISSING_CODE_VALUES = ("", "-", "N/A", NULL_MARKER)
_MIN_TYPO_LENGTH = 6

# Translation table from the accented letters in the Unicode Latin blocks to their base letters.
_ACCENTED_CHARS = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if not unicodedata.is_normalized("NFD", letter)
)
_UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_CHARS
)


def normalize_text(text: Column) -> Column:
    """Lowercase the text, strip accents and join its words with single spaces. Return null if no words remain."""
    lowercased = F.lower(F.nullif(text, F.lit(NULL_MARKER)))
    unaccented = F.regexp_replace(
        F.translate(lowercased, _ACCENTED_CHARS, _UNACCENTED_CHARS), r"\p{M}+", ""
    )
    return F.nullif(
        F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " ")), F.lit("")
    )


def _remove_words(text: Column, stop_words: list[str]) -> Column:
    return F.nullif(
        F.array_join(F.array_except(F.split(text, " "), F.lit(stop_words)), " "),
        F.lit(""),
    )


def company_name(name: Column) -> Column:
    """Normalize a company name, removing parenthesized text and legal forms."""
    return _remove_words(
        normalize_text(F.regexp_replace(name, r"\([^()]*\)", " ")), LEGAL_FORMS
    )


def extract_brand(company: Column) -> Column:
    """Remove industry stop words from a ``company_name``, so it still matches after a rename from Cargo to Airways."""
    return _remove_words(company, INDUSTRY_STOP_WORDS)


def typo_blocking_keys(name: Column) -> Column:
    """Return blocking keys that overlap for names differing by one substitution, deletion, insertion or transposition.

    The keys are hashes of the full name and of each single-character deletion. Short names get no keys because they
    would produce too many false matches.
    """
    positions = F.when(
        F.length(name) >= _MIN_TYPO_LENGTH, F.sequence(F.lit(1), F.length(name) + 1)
    )
    return F.array_distinct(
        F.transform(
            positions, lambda pos: F.hex(F.xxhash64(F.overlay(name, F.lit(""), pos, 1)))
        )
    )


def clean_code(code: Column) -> Column:
    """Trim and uppercase a code. Return null for placeholder values."""
    cleaned = F.upper(F.trim(code))
    return F.when(~cleaned.isin(*MISSING_CODE_VALUES), cleaned)
