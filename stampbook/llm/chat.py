r"""Render conversations with a chat template and a loss mask, and parse them back.

A turn is rendered as `<turn>role<text>text</turn>`. If a role or text contains one of these three
markers, it is escaped with a backslash after the `<`; an already escaped marker gets one more.
For example, `</turn>` becomes `<\/turn>`. Escaping is reversible and leaves other text unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm.chat_layouts import LAYOUTS, Layouts, normalize_turns
from stampbook.llm.corpus import sanitize_text
from stampbook.llm.expressions import offsets

OPEN, BODY, CLOSE = "<turn>", "<text>", "</turn>"
MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"
TRAINED_ROLE = "assistant"
RECORDS_PER_PART = 256


def format_chats(
    records: DataFrame,
    layouts: Layouts = LAYOUTS,
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrame:
    """Return the `formatted` text and `loss_mask` for each `conv_id` and `part`.

    Each input row has a `conv_id`, a `position` in the conversation, and a `record` of one or more
    turns in any of the `layouts`. A part covers `records_per_part` consecutive positions, so a long
    conversation is distributed across tasks; concatenate its parts in order for the full text. The
    mask lists the `start` and `end` of each assistant text, as code point offsets within the part.

    Records are sorted by position (nulls last), then by role and text. Duplicate rows yield
    duplicate turns. Null roles and texts become empty strings, and null ids form one conversation.
    Records with an unknown layout yield no turns and are counted in `n_unmapped`. Empty input
    yields no rows, and other input columns are ignored.
    """
    max_position = F.lit(2**63 - 1)
    position = F.coalesce(F.col("position").cast("long"), max_position).alias(
        "position"
    )
    normalized = normalize_turns(records.select("conv_id", position, "record"), layouts)
    part = F.call_function("div", F.col("position"), F.lit(records_per_part)).alias(
        "part"
    )
    sorted_records = F.sort_array(F.collect_list(F.struct("position", "turns")))
    parts = normalized.groupBy("conv_id", part).agg(
        F.transform(F.flatten(sorted_records["turns"]), _render_turn).alias("turns"),
        F.count_if(F.col("layout").isNull()).alias("n_unmapped"),
    )

    def build_loss_span(turn: Column, offset: Column) -> Column:
        start = offset + F.length(turn["head"])
        span = F.struct(
            start.alias("start"), (start + F.length(turn["text"])).alias("end")
        )
        return F.when(turn["trained"], span)

    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["text"], F.lit(CLOSE))
    )
    start_offsets = offsets(
        F.transform(rendered_turns, lambda rendered: F.length(rendered))
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join(rendered_turns, "").alias("formatted"),
        F.array_compact(F.zip_with("turns", start_offsets, build_loss_span)).alias(
            "loss_mask"
        ),
        "n_unmapped",
    )


def _render_turn(turn: Column) -> Column:
    return F.struct(
        F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(BODY)).alias("head"),
        escape(turn["text"]).alias("text"),
        (turn["role"] == TRAINED_ROLE).alias("trained"),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + MARKER_LOOKAHEAD, "<")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original turns."""

    def parse_turn(rendered: Column) -> Column:
        role = F.substring_index(F.substring_index(rendered, BODY, 1), OPEN, -1)
        text = F.substring_index(rendered, BODY, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def extract_trained_text(formatted: Column, loss_mask: Column) -> Column:
    """Unescape the text spans in the loss mask and concatenate them without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_mask, extract_span), "")


def to_turn_records(conversations: DataFrame) -> DataFrame:
    """Convert a table of `conv_id`, `turn`, `role` and `text` into input for `format_chats`."""
    record = F.struct(
        sanitize_text("role").alias("role"), sanitize_text().alias("text")
    ).alias("record")
    return conversations.select("conv_id", F.col("turn").alias("position"), record)


def compute_chat_digests(parts: DataFrame) -> DataFrame:
    """Parse the formatted parts and compute counts and SHA-256 digests per conversation.

    Used to verify that a template round-trips losslessly. Unlike formatting, this needs each
    conversation in a single row, since SHA-256 digests of separate parts cannot be combined.
    """
    turns = parse_turns(F.col("formatted"))
    lines = F.transform(
        "turns", lambda t: F.format_string("%s\n%s\n", t["role"], t["text"])
    )
    parsed_part = F.struct(
        "part",
        F.array_join(lines, "").alias("lines"),
        extract_trained_text(F.col("formatted"), F.col("loss_mask")).alias("trained"),
    )
    conversations = (
        parts.withColumn("turns", turns)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        )
    )
    trained_text = F.array_join("parts.trained", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        F.length(trained_text).cast("long").alias("loss_chars"),
        F.sha2(trained_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
