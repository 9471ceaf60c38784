"""Secret detection and redaction using known regex patterns and the Shannon entropy of long strings.

Everything is a column expression over a single text value, so scanning needs no shuffle or Python UDF.
"""

import math
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import extract_span_texts, let, null_to_empty, prefix_scan


class SecretPattern(NamedTuple):
    """A regex for a known secret format. A match is reported if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """The entropy threshold, in ``bits`` per character, for strings that fully match ``pattern``."""

    name: str
    pattern: str
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
ENTROPY_KIND = "entropy"

ENTROPY_WINDOW_SIZE = 20
# A candidate is assigned to the first matching class. Plain numbers and single-case words match no class.
CHARACTER_CLASSES = (
    CharacterClass("hex", r"(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+", 3.0),
    CharacterClass(
        "base36", r"(?=.*[0-9])(?=.*[A-Za-z])(?:[A-Z0-9]+|[a-z0-9]+)=*", 3.6
    ),
    CharacterClass("base64", r"(?=.*[0-9])(?=.*[A-Za-z]).+", 3.8),
    CharacterClass("letters", r"(?=.+[A-Z])(?=.*[a-z]).+", 4.0),
)
# High-entropy false positives: UUIDs, integrity hashes, placeholders, alphabets, identifiers and paths.
ALLOW_LIST = (
    r"(?i)^(?:[a-z_]+=)?[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefghij|0123456789",
    r"^(?:[A-Za-z][a-z]{2,}+|[A-Za-z]{0,2}+[0-9]{0,8}+(?:[/_=+-]|$))++$",
)

_BASE64_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string>>"


def scan_secrets(
    documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` that ``find_secrets`` detects in its ``text``.

    Rows are scanned independently, so null and duplicate ids pass through unchanged.
    """
    return documents.select(
        "doc_id", find_secrets(F.col("text"), allow_list).alias("secrets")
    )


def redact_secrets(
    documents: DataFrame, mask: str = "[SECRET]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with ``mask``. Null texts and all other data are unchanged."""
    text = F.col("text")

    def apply_mask(secrets: Column) -> Column:
        starts = F.array_prepend(prefix_scan(secrets["end"], F.greatest), 0)
        ends = F.array_append(secrets["start"], F.length(text))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )
        unmasked = F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == F.size(secrets)),
        )
        return F.when(F.size(secrets) == 0, text).otherwise(
            F.array_join(extract_span_texts(text, unmasked), mask)
        )

    return documents.withColumn("text", let(find_secrets(text, allow_list), apply_mask))


def find_secrets(
    text: Column,
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    window: int = ENTROPY_WINDOW_SIZE,
) -> Column:
    """Return an array of secret spans (``kind``, ``start``, ``end``), sorted by start and then by kind.

    Offsets are in code points, and a null text gives an empty array. Each of ``SECRET_PATTERNS`` contributes its
    leftmost non-overlapping matches. In addition, every run of at least ``window`` base64 characters is a candidate.
    The whole run is reported if any window in it reaches the entropy threshold of its character class, unless the
    run contains an allow list match. The allow list never suppresses ``SECRET_PATTERNS`` matches.
    """
    text = null_to_empty(text)

    def find_pattern_spans(rank: int, rule: SecretPattern) -> Column:
        def meets_min_length(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match, rule.pattern, rule.group))
                >= rule.min_length
            )

        return _find_match_spans(text, rule.pattern, meets_min_length, rank, rule.kind)

    def is_entropy_secret(candidate: Column) -> Column:
        allowed = (
            candidate.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
            if allow_list
            else F.lit(False)
        )
        threshold = F.coalesce(
            *(
                F.when(candidate.rlike(f"^(?:{charset.pattern})$"), charset.bits)
                for charset in classes
            )
        )
        return ~allowed & F.coalesce(
            threshold <= max_window_entropy(candidate, window), F.lit(False)
        )

    entropy_spans = _find_match_spans(
        text,
        f"[A-Za-z0-9+/_=-]{{{window},}}",
        is_entropy_secret,
        len(SECRET_PATTERNS),
        ENTROPY_KIND,
    )
    spans = F.sort_array(
        F.concat(
            *(
                find_pattern_spans(rank, rule)
                for rank, rule in enumerate(SECRET_PATTERNS)
            ),
            entropy_spans,
        )
    )
    return F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def max_window_entropy(candidate: Column, window: int = ENTROPY_WINDOW_SIZE) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of a base64 string.

    The result is null if the string is shorter than ``window``. Entropy is log2(w) - sum(n log2 n) / w over the
    window's character counts n. Each step removes one character and adds one, updating only those two terms of the sum.
    """
    # Use fixed-point integers so that rounding error does not accumulate over a long string.
    scale = 2**40
    terms = F.array(
        *(
            F.lit(round(scale * n * math.log2(n or 1))).cast("long")
            for n in range(window + 1)
        )
    )

    def update_count(state: Column, code: Column, delta: int) -> Column:
        counts = state["counts"]
        count = F.element_at(counts, code)
        updated = F.concat(
            F.slice(counts, 1, code - 1),
            F.array(count + delta),
            F.slice(counts, code + 1, len(_BASE64_ALPHABET)),
        )
        total = state["total"] + terms[count + delta] - terms[count]
        return F.struct(
            updated.alias("counts"), total.alias("total"), state["least"].alias("least")
        )

    def compute_min_total(codes: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            after_remove = F.when(
                i >= window, update_count(state, codes[i - window], -1)
            ).otherwise(state)
            after_add = let(after_remove, lambda acc: update_count(acc, codes[i], 1))
            return let(
                after_add,
                lambda acc: acc.withField(
                    "least",
                    F.when(i >= window - 1, F.least(acc["least"], acc["total"])),
                ),
            )

        empty_state = F.struct(
            F.array_repeat(F.lit(0), len(_BASE64_ALPHABET)), F.lit(0), F.lit(None)
        )
        initial_state = empty_state.cast(
            "struct<counts: array<int>, total: long, least: long>"
        )
        return F.aggregate(
            F.transform(codes, lambda _, i: i), initial_state, slide_window
        )["least"]

    codes = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, F.lit(_BASE64_ALPHABET))
    )
    return math.log2(window) - let(codes, compute_min_total) / (scale * window)


def _find_match_spans(
    text: Column,
    pattern: str,
    predicate: Callable[[Column], Column],
    rank: int,
    kind: str,
) -> Column:
    """Return the spans of matches that satisfy ``predicate``. Offsets are prefix sums of the gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )

        def build_span(match: Column, end: Column) -> Column:
            return F.when(
                predicate(match),
                F.struct(end - F.length(match), F.lit(rank), end, F.lit(kind)),
            )

        spans = F.array_compact(F.zip_with(matches, ends, build_span)).cast(
            _SPANS_SCHEMA
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
