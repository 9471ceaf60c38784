"""Formatting conversations of typed content parts as training text. Built-in functions only.

A turn is written as ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a line end. A visitor flattens its parts in
order: text stays text, and an image, audio clip or document becomes a placeholder whose reference and expanded token
count are recorded beside the text.

Every control string begins with ``<|``. In roles and texts, a backslash is put behind each ``<`` that stands before
a bar or a backslash, or at the end. So no input can forge one, not even across parts, and ``unescape`` is exact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import extract_span_texts, let, null_to_empty, prefix_scan

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
# A conversation is cut after so many turn numbers, which leaves all but exceptional ones whole.
TURNS_PER_SEGMENT = 1024


@dataclass(frozen=True)
class PartVisitor:
    """Turns a part into what is written for it, by its type. Subclass it to render a type another way.

    An attachment without a usable size counts ``unsized_tokens``. A part without a type is text, and one of an
    unknown type is recorded as an attachment rather than lost.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    unsized_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """A struct of the ``text`` to write, and the ``type``, ``uri`` and ``tokens`` of an attachment."""
        kind = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.placeholder(part, "attachment", F.lit(None)))
        )

    def visit_text(self, part: Column) -> Column:
        """The escaped text."""
        return _make_fragment(escape(null_to_empty(part["text"])))

    def visit_image(self, part: Column) -> Column:
        """One token for each patch."""
        across, down = (
            F.ceil(F.greatest(part[side], F.lit(0)) / self.patch_pixels)
            for side in ("width", "height")
        )
        return self.placeholder(part, "image", across * down)

    def visit_audio(self, part: Column) -> Column:
        """Tokens at a fixed rate."""
        finite = F.when(F.abs(part["seconds"]) < 2**31, part["seconds"])
        return self.placeholder(part, "audio", F.ceil(finite * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        """Tokens by the page."""
        return self.placeholder(
            part, "document", part["pages"].cast("long") * self.tokens_per_page
        )

    def placeholder(self, part: Column, name: str, tokens: Column) -> Column:
        """The control string ``<|name|>`` for an attachment that expands to so many tokens."""
        expanded = F.when(tokens > 0, tokens).otherwise(self.unsized_tokens)
        return _make_fragment(F.lit(f"<|{name}|>"), part["type"], part["uri"], expanded)


def text_to_parts(text: Column) -> Column:
    """A plain text as the ``parts`` of a turn."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


def escape(text: Column) -> Column:
    """The text in a form that holds no control string, and forms none with what follows it."""
    return F.regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def segment_for_turn(turn: Column, segment_turns: int | None) -> Column:
    """The segment in which a turn of this number is formatted."""
    if segment_turns is None:
        return F.lit(0).cast("long")
    if segment_turns < 1:
        raise ValueError("a segment needs at least one turn")
    return F.call_function("div", turn, F.lit(segment_turns))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int | None = TURNS_PER_SEGMENT,
) -> DataFrame:
    """One row per ``conv_id`` and ``segment`` from rows of ``turn``, ``role`` and ``parts``, an array of ``PART``.

    ``text`` is the formatted conversation. ``loss_spans`` cover the text parts of the trained role, and
    ``attachments`` the placeholders with their ``type``, ``uri`` and ``tokens``; both in order, with ``start`` and
    ``end`` in code points. ``attachment_tokens`` is what all placeholders expand to.

    A null role, text, part or list of parts is empty. Turns without a number come last, ties go by the formatted
    turn, and repeated rows are repeated turns. Rows without a ``conv_id`` form one conversation.

    Turns are formatted before the shuffle, but a segment is one string and has to fit in a task's memory. So a new
    one starts every ``segment_turns`` turn numbers, which spreads a huge conversation over many tasks. Its segments'
    texts in order, with the null segment of unnumbered turns last, make up the whole. With None, all is segment 0.
    """

    def pieces(role: Column) -> Column:
        def marked(piece: Column, trained: Column) -> Column:
            return let(
                piece,
                lambda bound: bound.withField(
                    "loss", trained & bound["tokens"].isNull()
                ),
            )

        opening = _make_fragment(
            F.concat(F.lit(TURN_START), escape(role), F.lit(ROLE_END))
        )
        parts = F.coalesce("parts", F.array())
        content = F.transform(
            parts, lambda part: marked(visitor.visit(part), role == trained_role)
        )
        closing = _make_fragment(F.lit(TURN_END))
        return F.concat(
            F.array(marked(opening, F.lit(False))),
            content,
            F.array(marked(closing, F.lit(False))),
        )

    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        pieces(null_to_empty("role")).alias("pieces"),
    )
    segment = segment_for_turn(F.col("turn"), segment_turns)
    segments = turns.select(
        "conv_id", segment.alias("segment"), turn.alias("turn")
    ).groupBy("conv_id", "segment")
    ordered = segments.agg(
        F.flatten(F.sort_array(F.collect_list("turn"))["pieces"]).alias("pieces")
    )

    def place(piece: Column, end: Column) -> Column:
        kept = (piece[name].alias(name) for name in ("type", "uri", "tokens", "loss"))
        return F.struct(
            (end - F.length(piece["text"])).alias("start"), end.alias("end"), *kept
        )

    ends = prefix_scan(F.transform("pieces", lambda piece: F.length(piece["text"])))
    placed = ordered.withColumn("places", F.zip_with("pieces", ends, place))
    trained = F.filter("places", lambda at: at["loss"] & (at["start"] < at["end"]))
    attached = F.filter("places", lambda at: at["tokens"].isNotNull())
    return placed.select(
        "conv_id",
        "segment",
        F.array_join("pieces.text", "").alias("text"),
        F.transform(
            trained, lambda at: at.dropFields("type", "uri", "tokens", "loss")
        ).alias("loss_spans"),
        F.transform(attached, lambda at: at.dropFields("loss")).alias("attachments"),
        F.aggregate(
            attached, F.lit(0).cast("long"), lambda total, at: total + at["tokens"]
        ).alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation, with placeholders left in the text."""

    def turn(written: Column) -> Column:
        role, content = (
            unescape(F.substring_index(written, ROLE_END, side)) for side in (1, -1)
        )
        return F.struct(role.alias("role"), content.alias("text"))

    return F.transform(
        F.regexp_extract_all(
            text, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"), 1
        ),
        turn,
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and with nothing between."""
    return unescape(F.array_join(extract_span_texts(text, loss_spans), ""))


def _make_fragment(
    text: Column,
    kind: Column | None = None,
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    piece = F.struct(text, F.lit(kind), F.lit(uri), F.lit(tokens))
    return piece.cast("struct<text: string, type: string, uri: string, tokens: long>")
