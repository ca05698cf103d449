r"""Format conversations as training transcripts with a loss mask and attachment metadata.

Each turn is serialized as ``<|im_start|>role\ncontent<|im_end|>\n``. Roles are percent-encoded and text is escaped, so
message content cannot inject a turn or placeholder and transcripts can be parsed losslessly. Offsets are zero-based
and measured in code points. Only built-in Spark functions are used.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.llm.content_parts import (
    PARTS_TYPE,
    Expansion,
    Rendering,
    text_parts,
    unescape,
)
from sensorframe.llm.rows import text_or_empty
from sensorframe.llm.tables import read_corpus_table
from sensorframe.operators.lookup import broadcast_if_small
from sensorframe.operators.ranks import running_totals
from sensorframe.operators.records import union_by_name
from sensorframe.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_ORDER = ["is_unnumbered", "turn", "role", "parts"]
_SEGMENT_KEYS = ["conv_id", "segment", "n_segments"]


def _with_segments(turns: DataFrame, size: int) -> DataFrame:
    """Split conversations into segments of up to `size` turns. Only longer conversations need a distributed ranking."""
    keyed = turns.withColumn("key", F.struct("conv_id"))
    long_keys = broadcast_if_small(
        materialize(
            keyed.groupBy("key").count().filter(F.col("count") > size).select("key")
        )
    )
    counters = {"one": F.lit(1), "copy": F.monotonically_increasing_id()}
    turns_to_split = materialize(
        keyed.join(long_keys, "key", "left_semi").withColumns(counters)
    )
    segmented = running_totals(
        turns_to_split, ["key"], [*_TURN_ORDER, "copy"], ["one"]
    ).withColumns(
        {
            "segment": F.floor(F.col("one_before") / size),
            "n_segments": F.ceil(F.col("one_total") / size),
        }
    )
    unsegmented = keyed.join(long_keys, "key", "left_anti").withColumns(
        {"segment": F.lit(0), "n_segments": F.lit(1)}
    )
    return union_by_name(
        df.select(*_SEGMENT_KEYS, *_TURN_ORDER) for df in (unsegmented, segmented)
    )


def _attachments(expansion: Expansion) -> Column:
    """Return a turn's attachments in order, each with the ``start`` offset of its placeholder."""

    def build_attachment(part: Column, index: Column) -> Column:
        n_tokens = expansion.visit(part)
        start = F.col("content_start") + F.length(
            F.array_join(F.slice("pieces", 1, index), "")
        )
        fields = (
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            start.alias("start"),
            n_tokens.alias("n_tokens"),
        )
        return F.when(n_tokens.isNotNull(), F.struct(*fields))

    return F.array_compact(F.transform("parts", build_attachment))


def _collect_sorted(value: Column | str, order_by: str) -> Column:
    """Collect a group's values into an array sorted by `order_by`, which must be unique within the group."""
    return F.sort_array(
        F.collect_list(F.named_struct(F.lit("order"), order_by, F.lit("value"), value))
    )["value"]


def format_conversations(
    turns: DataFrame,
    trained_roles: tuple[str, ...] = ("assistant",),
    expansion: Expansion = Expansion(),
    segment_turns: int = 256,
) -> DataFrame:
    """Build transcripts from ``conv_id``, ``turn``, ``role`` and ``parts``. Use `text_parts` to convert plain text.

    Each conversation produces ``n_segments`` rows of up to `segment_turns` turns, so no single task or row has to hold
    a very long conversation. Concatenated in ``segment`` order (zero-based), these rows form the full transcript. Each
    has ``n_turns``, the ``formatted`` text, ``loss_spans`` (start, length) covering the content of `trained_roles`,
    ``attachments`` (type, uri, start, n_tokens) in placeholder order, and their token total ``attachment_tokens``.

    Null roles, texts and part lists are treated as empty, and text is never truncated. Rows with a null ``conv_id``
    form one conversation. Null turn numbers sort last, ties are broken by role and content, and duplicate rows are
    kept. Empty input produces empty output. Other columns are ignored, regardless of their names.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS_TYPE))
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    running_window = (
        Window.partitionBy(_SEGMENT_KEYS)
        .orderBy(_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered_turns = (
        turns.select(
            "conv_id", "turn", text_or_empty("role").alias("role"), parts.alias("parts")
        )
        .withColumn("is_unnumbered", F.isnull("turn"))
        .transform(_with_segments, segment_turns)
        .repartition(*_SEGMENT_KEYS)
        .withColumn("pieces", F.transform("parts", Rendering().visit))
        .withColumn(
            "written", F.concat(header, F.array_join("pieces", ""), F.lit(TURN_END))
        )
        .withColumn("end", F.sum(F.length("written")).over(running_window))
        .withColumn(
            "content_start", F.col("end") - F.length("written") + F.length(header)
        )
    )
    start = F.col("content_start")
    span = F.struct(
        start.alias("start"), (F.col("end") - len(TURN_END) - start).alias("length")
    )
    formatted = rendered_turns.groupBy(_SEGMENT_KEYS).agg(
        F.count("*").alias("n_turns"),
        F.array_join(_collect_sorted("written", "end"), "").alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*trained_roles), span))
        ).alias("loss_spans"),
        F.flatten(_collect_sorted(_attachments(expansion), "end")).alias("attachments"),
    )
    n_tokens = F.aggregate(
        "attachments.n_tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return formatted.withColumn("attachment_tokens", n_tokens)


def parse_turns(formatted: Column) -> Column:
    """Parse a transcript into each turn's ``role`` and original ``text``, with placeholders removed."""

    def parse_turn(turn: Column) -> Column:
        header_and_body = F.split(F.left(turn, F.length(turn) - len(TURN_END)), "\n", 2)
        return F.struct(
            F.url_decode(header_and_body[0]).alias("role"),
            _restore_text(header_and_body[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the original text covered by the loss mask, with placeholders removed."""
    span_texts = F.transform(
        loss_spans,
        lambda span: F.substring(formatted, span["start"] + 1, span["length"]),
    )
    return _restore_text(F.array_join(span_texts, ""))


def _restore_text(content: Column) -> Column:
    return unescape(F.regexp_replace(content, Rendering.PLACEHOLDER_PATTERN, ""))


def transcript_digests(segments: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of each conversation's transcript and loss text, for dataset auditing.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. Segments are parsed map-side. Only
    multi-segment conversations are shuffled, because SHA-256 has no partial aggregation and needs the full text.
    """
    is_single = F.col("n_segments") == 1
    single = _parse_segments(segments.filter(is_single))
    multi = _parse_segments(segments.filter(~is_single))
    merged = multi.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            F.array_join(_collect_sorted(name, "segment"), "").alias(name)
            for name in ("lines", "loss")
        ),
    )
    return merged.unionByName(single.drop("segment")).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_segments(segments: DataFrame) -> DataFrame:
    formatted = F.col("formatted")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return segments.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        "segment",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
        F.length(formatted).alias("formatted_chars"),
    )


def conversation_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the plain-text conversations as transcripts, with a loss mask over the assistant's messages."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(turns.withColumn("parts", text_parts("text")))
