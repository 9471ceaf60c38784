"""Expressions for parsing CSV lines and inferring field types without a schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

# Type widening order: every value of one type is also a valid value of the next.
TYPE_NAMES = ("int", "bigint", "double", "string")
_INT, _BIGINT, _DOUBLE, _STRING = range(len(TYPE_NAMES))

# A quote opens a quoted field only at the start of a field. Group 1 captures the content if it has no comma or escape;
# otherwise group 2 captures the closing quote. Possessive quantifiers avoid backtracking on long fields.
_QUOTED_FIELD_PATTERN = r'(?s)"(?<![^,]")(?:([^",\\]*+)"|(?:[^"\\]++|\\.)*+("))'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Matches one field and its leading comma. Quotes that do not enclose the whole field are treated as literals.
_FIELD_PATTERN = r'(?s),("(?:[^"\\]++|\\.)*+"(?![^,])|[^,]*+)'
# Variant for lines without escapes; the group captures the unquoted value.
_UNESCAPED_FIELD_PATTERN = r',(?:"(?=[^"]*+"(?![^,])))?+((?<=")[^"]*+|[^,]*+)'
# A string column is inferred as one of these types only if all its non-null values match the pattern.
_OTHER_TYPE_PATTERNS = {
    "boolean": r"(?i)\A(?:true|false)\z",
    "date": r"\A\d{4}-\d\d-\d\d\z",
    "timestamp": r"\A\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d\S*)?\z",
}
# Every numeric string sorts before this character, so most non-numeric values can skip the regex match.
_CHAR_AFTER_DIGITS = ":"


def split_fields(line: Column) -> Column:
    """Split a line into any number of raw fields. A trailing comma adds an empty field."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def parse_fields(line: Column) -> Column:
    """Like ``split_fields``, but unquote and unescape each field. Most lines have no escapes and take one pass."""

    def unquote(field: Column) -> Column:
        content = F.regexp_replace(field, r'\A"|"\z|\\(["\\])', "$1")
        return F.when(field.like('"%"'), content).otherwise(field)

    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(
            line.contains('\\"') | line.contains("\\\\"),
            F.transform(split_fields(line), unquote),
        )
        .otherwise(
            F.regexp_extract_all(
                F.concat(F.lit(","), line), F.lit(_UNESCAPED_FIELD_PATTERN), 1
            )
        )
    )


def try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, or return null. Numbers must be plain literals: nothing is trimmed or coerced."""
    if data_type == StringType():
        return text
    if isinstance(data_type, IntegralType | FractionalType):
        text = F.when(
            text.rlike(
                _INTEGER_PATTERN
                if isinstance(data_type, IntegralType)
                else _DECIMAL_PATTERN
            ),
            text,
        )
    return text.try_cast(data_type)


def bare_fields(line: Column) -> Column:
    """Split a line into unquoted fields for counting and type inference. A trailing comma adds an empty field.

    A quoted field containing a comma or an escape can only be a string, so it is replaced with one quote character.
    """
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "$1$2")
    ).otherwise(line)
    return F.split(unquoted, ",")


def type_rank(value: Column) -> Column:
    """Return the ``TYPE_NAMES`` index of the narrowest type that can hold the value, or null for null input."""
    integer_rank = (
        F.when(value.try_cast("int").isNotNull(), _INT)
        .when(value.try_cast("bigint").isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return (
        F.when(value >= _CHAR_AFTER_DIGITS, _STRING)
        .when(value.rlike(_INTEGER_PATTERN), integer_rank)
        .when(value.rlike(_DECIMAL_PATTERN), _DOUBLE)
        .when(value.isNotNull(), _STRING)
    )


def type_name_for_rank(rank: Column) -> Column:
    """Return the type name for a ``type_rank``. A null rank gives no evidence of a number, so it maps to string."""
    return F.get(F.lit(list(TYPE_NAMES)), F.coalesce(rank, F.lit(_STRING)))


def infer_type(value: Column) -> Column:
    """Aggregate function: return the name of the narrowest type that fits all non-null values of a string column."""
    non_numeric_types = [
        F.when(
            F.every(
                value.isNull() | value.rlike(pattern) & value.try_cast(name).isNotNull()
            ),
            name,
        )
        for name, pattern in _OTHER_TYPE_PATTERNS.items()
    ]
    return F.coalesce(
        F.when(F.count(value) > 0, F.coalesce(*non_numeric_types)),
        type_name_for_rank(F.max(type_rank(value))),
    )
