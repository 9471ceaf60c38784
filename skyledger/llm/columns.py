"""Column expressions shared by several operators."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Return a key for joining results back to their documents, even when ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative numbers with ``combine`` (addition by default).

    Appending to an array copies it, so a fold would be quadratic. Doubling the offset takes log2(n) passes.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(numbers, scan)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, given zero-based code point offsets ``start`` and ``end`` (exclusive).

    Slicing a fixed-width encoding avoids scanning from the start of the text. Each slice is prefixed with a space
    before decoding, because the decoder would otherwise strip a leading byte order mark.
    """
    utf32_space = F.encode(F.lit(" "), "UTF-32")

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = F.substring(
            encoded, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return F.substr(F.decode(F.concat(utf32_space, span_bytes), "UTF-32"), F.lit(2))

    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(spans, lambda span: extract_span(encoded, span)),
    )
