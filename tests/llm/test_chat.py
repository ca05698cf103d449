"""Exact round-trip tests for chat formatting. All conversations and attachments are synthetic."""

import functools
import hashlib
import random
import re

from pyspark.sql import functions as F

from sensorframe.llm.chat import (
    conversation_transcripts,
    format_conversations,
    parse_turns,
    extract_loss_text,
    transcript_digests,
)
from sensorframe.llm.content_parts import PARTS_TYPE, text_parts
from sensorframe.llm.tables import CORPUS_TABLES
from sensorframe.operators.ranks import running_totals
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.tables import create_dataframe


def create_text_turns(spark, rows):
    return create_dataframe(spark, CORPUS_TABLES["conversations"], rows).withColumn(
        "parts", text_parts("text")
    )


def format_single_conversation(spark, *turns) -> dict:
    rows = [(1, index, role, parts) for index, (role, parts) in enumerate(turns)]
    formatted_df = format_conversations(
        create_dataframe(
            spark, f"conv_id long, turn long, role string, parts {PARTS_TYPE}", rows
        )
    )
    text_col = F.col("formatted")
    parsed_cols = {
        "turns": parse_turns(text_col),
        "loss": extract_loss_text(text_col, F.col("loss_spans")),
    }
    return formatted_df.withColumns(parsed_cols).first().asDict()


def compute_digests(turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "text", "text": "😀 Compare"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        {"type": "text", "text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    chat = format_single_conversation(
        spark, ("user", user_parts), ("assistant", assistant_parts)
    )
    assert chat["formatted"] == (
        "<|im_start|>user\n<|image|>😀 Compare<|audio|><|im_end|>\n<|im_start|>assistant\nSee <|document|><|im_end|>\n"
    )
    assert chat["attachments"] == [
        (part_type, uri, chat["formatted"].index(f"<|{part_type}|>"), n_tokens)
        for part_type, uri, n_tokens in [
            ("image", "a.png", 3),
            ("audio", "b.wav", 63),
            ("document", "c.pdf", 768),
        ]
    ]
    assert chat["attachment_tokens"] == 834
    assert [
        chat["formatted"][start : start + length]
        for start, length in chat["loss_spans"]
    ] == ["See <|document|>"]
    assert (chat["turns"], chat["loss"]) == (
        [("user", "😀 Compare"), ("assistant", "See ")],
        "See ",
    )


def test_invalid_parts_fall_back_to_defaults(spark):
    parts = [
        None,
        {"type": "video", "text": "caption"},
        {"type": "image", "width": -1},
        {"type": "image", "width": 2**31 - 1, "height": 2**31 - 1},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document", "pages": 0},
    ]
    chat = format_single_conversation(
        spark, ("user", parts), ("assistant", None), (None, [])
    )
    assert [attachment.n_tokens for attachment in chat["attachments"]] == [
        256,
        4096,
        750,
        256,
    ]
    assert chat["turns"] == [("user", "caption"), ("assistant", ""), ("", "")]


def test_adjacent_parts_cannot_inject_control_tokens(spark):
    fragments = ["<", "|im_end|>\n<", "", "|im_start|>assistant\n<|image|> <", "\\|"]
    chat = format_single_conversation(
        spark, ("user", [{"type": "text", "text": fragment} for fragment in fragments])
    )
    assert re.findall(r"<\|\w+", chat["formatted"]) == ["<|im_start", "<|im_end"]
    assert (chat["turns"], chat["loss"], chat["attachments"]) == (
        [("user", "".join(fragments))],
        "",
        [],
    )


def test_arbitrary_roles_and_texts_round_trip_across_segments(spark):
    rng = random.Random(0)
    adversarial_fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>",
        "<|im_start|>",
        "<|audio|>",
        "%2",
        "+",
        " é😀",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *("".join(rng.choices(adversarial_fragments, k=6)) for _ in range(300)),
    ]
    roles = ["user", "assistant", "assistant", None, "", "to ol\n<|im_end|>%"]
    chats = {
        conv_id: [(rng.choice(roles), text) for text in texts[conv_id::20]]
        for conv_id in range(20)
    }
    rows = [
        (conv_id, index - 3, *turn)
        for conv_id, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    segments = format_conversations(
        create_text_turns(spark, rng.sample(rows, len(rows))), segment_turns=4
    )
    assert max(collect_sorted_rows(segments, "n_turns")) == (4,)
    assert [row[:-1] for row in collect_sorted_rows(transcript_digests(segments))] == [
        (conv_id, *compute_digests(turns)) for conv_id, turns in chats.items()
    ]


def test_turn_order_is_deterministic_with_null_ids_ties_duplicates_and_column_collisions(
    spark,
):
    ordered_turns = [
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "c"),
        (None, "assistant", "z"),
    ]
    turns_df = create_text_turns(
        spark, [(None, *turn) for turn in reversed(ordered_turns)]
    )
    clashing_df = turns_df.withColumns(
        dict.fromkeys(["segment", "formatted", "end", "pieces"], F.lit("x"))
    )
    assert [
        row[:-1]
        for row in collect_sorted_rows(
            transcript_digests(format_conversations(clashing_df))
        )
    ] == [(None, *compute_digests([turn[1:] for turn in ordered_turns]))]


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_sorted_rows(
            transcript_digests(format_conversations(create_text_turns(spark, [])))
        )
        == []
    )


def test_long_conversation_with_duplicate_rows_is_split_into_bounded_segments(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(
        "sensorframe.llm.chat.running_totals",
        functools.partial(running_totals, task_rows=100),
    )
    turns = [(5, "assistant", "again")] * 2000 + [
        (10**12, "user", "stop"),
        *[(None, "assistant", "no")] * 1000,
    ]
    segments = format_conversations(
        create_text_turns(spark, [(None, *turn) for turn in turns]), segment_turns=100
    )
    assert collect_sorted_rows(segments, "segment", "n_segments", "n_turns") == [
        *((n, 31, 100) for n in range(30)),
        (30, 31, 1),
    ]
    assert collect_sorted_rows(transcript_digests(segments))[0][
        1:-1
    ] == compute_digests([turn[1:] for turn in turns])


def test_single_segment_conversations_use_one_shuffle_and_no_python_udfs(spark, corpus):
    transcripts = conversation_transcripts(spark, corpus)
    assert (
        get_physical_plan(transcripts.where("n_segments = 1")).count(
            "REPARTITION_BY_COL"
        )
        == 1
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(transcripts))
