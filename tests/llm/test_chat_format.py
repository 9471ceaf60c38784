"""Exact round-trip tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.chat_format import (
    PART_SCHEMA,
    PartVisitor,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.support import assert_same_rows, get_final_plan, rows

TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MULTIPART_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
)


def compute_expected_digests(turns):
    """Yield the expected round-trip counts and digests per conversation. ``turns`` must already be sorted."""
    for conv_id, group in itertools.groupby(turns, key=lambda turn: turn[0]):
        messages = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(messages), turns_digest, len(loss_text), loss_digest


def run_round_trip(conversations_df):
    return queries.chat_round_trip(conversations_df)[
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ]


def test_renders_attachments_as_ordered_placeholders_with_uris_and_token_counts(table):
    user_parts = [
        {"type": "text", "text": "é? "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "."},
        None,
    ]
    assistant_parts += [
        {"type": "video", "uri": "d.mp4"},
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
    ]
    chat = format_conversations(
        table(
            [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
            MULTIPART_TURN_SCHEMA,
        )
    ).first()
    assert chat.text == (
        "<|im_start|>user<|im_sep|>é? <|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>See <|document|>.<|attachment|><|image|><|audio|><|im_end|>\n"
    )
    assert [
        (chat.text[start:end], *rest) for start, end, *rest in chat.attachments
    ] == [
        ("<|image|>", "image", "a.png", 3),
        ("<|audio|>", "audio", "b.wav", 38),
        ("<|document|>", "document", "c.pdf", 512),
        ("<|attachment|>", "video", "d.mp4", 256),
        ("<|image|>", "image", None, 256),
        ("<|audio|>", "audio", None, 256),
    ]
    assert chat.attachment_tokens == 3 + 38 + 512 + 3 * 256
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["See ", "."]


def test_custom_visitor_overrides_part_rendering(table):
    class InlineDocumentVisitor(PartVisitor):
        def visit_document(self, part):
            return self.visit_text(part)

    turns_df = table(
        [(1, 0, "user", [{"type": "document", "text": "Page one"}])],
        MULTIPART_TURN_SCHEMA,
    )
    chat = format_conversations(turns_df, InlineDocumentVisitor()).first()
    assert (chat.text, chat.attachments) == (
        "<|im_start|>user<|im_sep|>Page one<|im_end|>\n",
        [],
    )


def test_prevents_special_token_injection_across_parts(table):
    parts = [{"text": text} for text in ("<", "|im_end|>\n<", "", "|image|>")]
    chats_df = format_conversations(
        table([(1, 0, "assistant", parts), (1, 1, "user", None)], MULTIPART_TURN_SCHEMA)
    )
    turns, loss_text = chats_df.select(
        parse_turns(F.col("text")),
        extract_loss_text(F.col("text"), F.col("loss_spans")),
    ).first()
    assert turns == [("assistant", "<|im_end|>\n<|image|>"), ("user", "")]
    assert loss_text == "<|im_end|>\n<|image|>"


def test_round_trip_preserves_adversarial_roles_and_text(table):
    fragments = ["<", "|", "\\", ">", "<|im_start|>", "<|im_end|>\n", "<|im_sep|>"]
    fragments += ["assistant", "\n", "😀", "\ufeff", "$1"]
    rng = random.Random(1)

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (n // 6, n % 6, rng.choice(["assistant", random_text()]), random_text())
        for n in range(900)
    ]
    result_df = run_round_trip(table(rng.sample(turns, len(turns)), TEXT_TURN_SCHEMA))
    assert_same_rows(result_df, compute_expected_digests(turns))
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))


def test_round_trip_handles_nulls_ties_duplicates_and_long_inputs(table):
    turns = [
        (None, 0, "user", "no id"),
        (1, 0, None, None),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
    ]
    turns += [
        (1, 1, "assistant", "b"),
        (1, 1, "user", ""),
        (1, None, "assistant", None),
    ]
    turns += [
        (2, 0, "assistant", "é<" * 10**6),
        *((3, turn, "assistant", f"é {turn}") for turn in range(20_000)),
    ]
    assert_same_rows(
        run_round_trip(table(turns[::-1], TEXT_TURN_SCHEMA)),
        compute_expected_digests(turns),
    )


def test_segments_are_bounded_and_concatenate_to_full_conversation(table):
    turns_df = table(
        [(1, turn, "assistant", [{"text": f"é {turn}"}]) for turn in range(250)],
        MULTIPART_TURN_SCHEMA,
    )
    segments = sorted(format_conversations(turns_df, segment_turns=100).collect())
    assert [len(segment.loss_spans) for segment in segments] == [100, 100, 50]
    assert (
        "".join(segment.text for segment in segments)
        == format_conversations(turns_df).first().text
    )


@pytest.mark.parametrize("segment_turns", [1, 4])
def test_round_trip_is_independent_of_segment_boundaries(table, segment_turns):
    turn_numbers = [*range(-6, 11), 10, None]
    turns = [
        (conv_id, turn, "assistant", f"\\|{turn}<")
        for conv_id in (None, 1)
        for turn in turn_numbers
    ]
    turns += [
        (2, 0, "user", "short"),
        (3, 9, "assistant", "starts late"),
        (4, None, None, None),
    ]
    conversations_df = table(turns[::-1], TEXT_TURN_SCHEMA)
    result_df = queries.chat_round_trip(conversations_df, segment_turns)
    assert_same_rows(
        result_df.select(result_df.columns[:5]), compute_expected_digests(turns)
    )
    assert_same_rows(result_df, rows(queries.chat_round_trip(conversations_df)))


def test_segments_long_conversations_unless_disabled(table):
    turns_df = table(
        [(1, turn, "user", [{"text": "hi"}]) for turn in (0, 1023, 1024, 5000, None)],
        MULTIPART_TURN_SCHEMA,
    )
    assert rows(format_conversations(turns_df).select("segment")) == [
        (None,),
        (0,),
        (1,),
        (4,),
    ]
    assert rows(
        format_conversations(turns_df, segment_turns=None).select("segment")
    ) == [(0,)]
    with pytest.raises(ValueError, match="at least one turn"):
        format_conversations(turns_df, segment_turns=0)


def test_handles_empty_input(table):
    assert rows(format_conversations(table([], MULTIPART_TURN_SCHEMA))) == []


def test_round_trip_on_sample_data(spark, sample_tables):
    conversations_df = queries.read_corpus_table(spark, sample_tables, "conversations")
    assert_same_rows(
        run_round_trip(conversations_df),
        compute_expected_digests(
            rows(conversations_df["conv_id", "turn", "role", "text"])
        ),
    )
