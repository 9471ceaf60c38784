"""Expressions for cleaning and validating string values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source's marker for a missing value: a backslash followed by a capital N.
NULL_MARKER = "\\N"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since source headers may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return F.col(quoted(name))


def initials(name: Column) -> Column:
    """Return the first code point of each word, preserving case. Only U+0020 separates words; null stays null."""
    return F.regexp_replace(name, "([^ ])[^ ]*| +", "$1")


def decode(code: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Look up a code in ``mapping`` by exact match. Return ``default`` for null and unmapped codes."""
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup, code), F.lit(default))


def is_missing(value: Column) -> Column:
    """True if the value is null or ``NULL_MARKER``. Never returns null."""
    return value.isNull() | (value == NULL_MARKER)


def default_if_missing(value: Column, default: str) -> Column:
    """Replace null and ``NULL_MARKER`` with ``default``."""
    return F.coalesce(F.nullif(value, F.lit(NULL_MARKER)), F.lit(default))


def is_blank(value: Column) -> Column:
    """True if the string is empty or contains only spaces (U+0020)."""
    return F.trim(value) == ""


def is_hollow(value: Column) -> Column:
    """True if the string is non-null but effectively missing: either ``NULL_MARKER`` or blank."""
    return (value == NULL_MARKER) | is_blank(value)


def normalize_case_and_spaces(value: Column) -> Column:
    """Lowercase the string and remove spaces, so that case and spacing variants match."""
    return F.lower(F.replace(value, F.lit(" ")))


def matching_column_names(
    columns: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    """Return the comma-separated names of the columns that satisfy ``predicate``, or null if none do."""
    names = F.concat_ws(
        ",", *[F.when(predicate(F.col(name)), name) for name in columns]
    )
    return F.nullif(names, F.lit(""))
