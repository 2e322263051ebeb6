"""Tests for chat formatting and lossless round-trip parsing. All conversations are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from baudbook.llm.chat import (
    PART_SCHEMA,
    ChatTemplate,
    as_text_messages,
    digest_chats,
    format_chats,
    parse_turns,
)
from baudbook.llm.tables import SCHEMAS
from tests.builders import make_df
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.corpus import generate_text, with_conflicting_columns


def make_messages_df(spark, rows):
    return make_df(
        spark,
        f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>",
        rows,
    )


def make_text_messages_df(spark, rows):
    return as_text_messages(make_df(spark, SCHEMAS["conversations"], rows))


def get_loss_span_texts(chat):
    return [chat.formatted[span.start : span.end] for span in chat.loss_spans]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "text", "text": "😀 <|image|>?"},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "video"},
    ]
    answer = [
        {"text": "[IN"},
        {"text": "ST]"},
        {"type": "image", "uri": "d.png"},
        {"text": "ok"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question)]
    [chat] = format_chats(make_messages_df(spark, rows)).collect()
    assert chat.formatted == (
        "<s><|turn|>user<|says|><|image|>\n😀 <\\|image|>?\n<|audio|>\n<|document|>\n<|file|></s>"
        "<|turn|>assistant<|says|>[IN\nST]\n<|image|>\nok</s>"
    )
    assert [tuple(attachment)[:4] for attachment in chat.attachments] == [
        ("image", "a.png", 6, 0),
        ("audio", "b.wav", 38, 0),
        ("document", "c.pdf", 512, 0),
        ("video", None, 1, 0),
        ("image", "d.png", 1, 1),
    ]
    placeholders = re.finditer(r"<\|(image|audio|document|file)\|>", chat.formatted)
    assert [attachment.start for attachment in chat.attachments] == [
        match.start() for match in placeholders
    ]
    assert chat.attachment_tokens == 558 and get_loss_span_texts(chat) == [
        "[IN",
        "ST]",
        "ok",
    ]


def test_control_strings_are_escaped_and_round_trip(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.control_strings,
        *(c[1:] for c in template.control_strings),
        *"<<[[\\\\\n$%é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(2_000)]
    rows = [(n // 4, n % 4, texts[-n], text) for n, text in enumerate(texts)]
    chats = format_chats(make_text_messages_df(spark, rows)).orderBy("conv_id")
    chats = chats.select(
        "formatted", parse_turns(F.col("formatted")).alias("turns")
    ).collect()
    assert [tuple(turn) for chat in chats for turn in chat.turns] == [
        row[2:] for row in rows
    ]
    control_pattern = re.compile("|".join(map(re.escape, template.control_strings)))
    assert {len(control_pattern.findall(chat.formatted)) for chat in chats} == {
        1 + 3 * 4
    }


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, "z"),
    ]
    rows += [(1, 0, "assistant", None), (None, -5, "user", "")]
    chats = format_chats(with_conflicting_columns(make_text_messages_df(spark, rows)))
    parsed = chats.select("conv_id", parse_turns(F.col("formatted"))).collect()
    turns_by_conv = {conv_id: list(map(tuple, turns)) for conv_id, turns in parsed}
    expected = [
        ("", "z"),
        ("assistant", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
    ]
    assert turns_by_conv == {1: expected, None: [("user", "")]}


def test_loss_span_can_include_turn_end_and_null_parts_are_empty(spark):
    template = ChatTemplate(trains_turn_end=True)
    chats = format_chats(make_messages_df(spark, [(1, 0, "assistant", None)]), template)
    assert get_loss_span_texts(chats.first()) == ["</s>"]


def test_long_conversation_is_segmented_and_digest_covers_all_segments(
    spark, at_any_scale
):
    turns = [(("user", "assistant")[n % 2], f"<s>{n}") for n in range(250)]
    turns.append(("assistant", generate_text(200_000, "long")))
    rows = [
        (conv_id, n, *turn) for conv_id in (None, 1) for n, turn in enumerate(turns)
    ]
    chats = format_chats(make_text_messages_df(spark, rows), segment_turns=100)
    assert_rows(chats.select("segment", "n_segments"), [(0, 3), (1, 3), (2, 3)] * 2)
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    expected = [
        (conv_id, 251, sha256(transcript), len(loss_text), sha256(loss_text))
        for conv_id in (None, 1)
    ]
    assert_rows(digest_chats(chats).drop("formatted_chars"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(digest_chats(chats)))


def test_empty_input_returns_no_chats(spark):
    assert digest_chats(format_chats(make_text_messages_df(spark, []))).collect() == []
