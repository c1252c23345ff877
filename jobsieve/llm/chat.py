"""Format conversations for training, using only DataFrame operations.

A turn is a list of typed parts. A visitor renders each part as text: text parts have their special
tokens escaped, and image, audio and document parts become placeholders. For every placeholder, the
output records the attachment it refers to and how many tokens it will expand to::

    <|im_start|>user
    <|image|>
    What is this?<|im_end|>
    <|im_start|>assistant
    A heron.<|im_end|>

Every special token starts with ``<|``. Escaping adds one backslash to any run of zero or more
backslashes between ``<`` and ``|``, and :func:`unescape` reverses this.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_add,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from jobsieve.functions.binding import bind

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def part(kind: str, **fields: Column) -> Column:
    """Build a ``text``, ``image``, ``audio`` or ``document`` part. Omitted fields are null."""
    values = {"type": lit(kind), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(sql_type).alias(name)
            for name, sql_type in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


@dataclass(frozen=True)
class PartVisitor:
    """Flattens one part. Subclass it for a model with different placeholders or token costs.

    An attachment with a missing or non-positive size, or an unknown type, counts as
    ``unsized_tokens``. Null parts and parts with a null type are treated as text.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    unsized_tokens: int = 256

    def visit(self, part: Column) -> Column:
        kind = coalesce(part["type"], lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.placeholder("attachment", part, lit(None)))
        )

    def visit_text(self, part: Column) -> Column:
        return _build_flattened_part(
            escape(coalesce(part["text"], lit(""))), None, lit(None), lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.placeholder(
            "image", part, when(patches_x > 0, patches_x * patches_y)
        )

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio", part, ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def placeholder(self, kind: str, part: Column, num_tokens: Column) -> Column:
        num_tokens = when(num_tokens > 0, num_tokens).otherwise(self.unsized_tokens)
        return _build_flattened_part(lit(f"<|{kind}|>"), kind, part["uri"], num_tokens)


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    *,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``) as one row per conversation.

    ``parts`` is an array of :func:`part` and defaults to just the ``text`` column. Parts are
    separated by newlines. Only these columns are returned, with spans as UTF-8 byte offsets:

    - ``conv_id``, ``segment`` and the formatted ``text``;
    - ``loss_spans``: the ``start`` and ``end`` of each text part of a trained role;
    - ``attachments``: the ``start``, ``end``, ``type``, ``uri`` and ``tokens`` of each placeholder;
    - ``attachment_tokens``: the total number of tokens that the placeholders expand to.

    A null text or role is treated as empty, and roles are percent-encoded. Null turn numbers sort
    last, ties are broken by role and content, duplicate rows become repeated turns, and turns with
    a null ``conv_id`` form one conversation. Each output row must fit in a task: for unbounded
    conversations, ``turns_per_row`` splits them into numbered segments formatted separately.

    Text is never truncated, other columns are ignored, and empty input produces no rows.
    """
    parts = array(part("text", text=col("text"))) if parts is None else parts
    segment = (
        expr(f"turn div {turns_per_row:d}") if turns_per_row else lit(0).cast("long")
    )
    flattened = turns.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        transform(parts, lambda x: visitor.visit(x)).alias("parts"),
    )

    conv_window = Window.partitionBy("conv_id", "segment")
    turn_rank = row_number().over(
        conv_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    )
    part_idx = zeroifnull("number")
    body = coalesce("part.text", lit(""))
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    prefix = when(part_idx == 0, header).otherwise("\n")
    suffix = when(part_idx + 1 < col("count"), "").otherwise(TURN_END)
    cumulative_bytes = F.sum(octet_length("piece")).over(
        conv_window.orderBy("place", "number")
    )
    rendered_parts = (
        flattened.withColumns({"place": turn_rank, "count": size("parts")})
        .select("*", posexplode_outer("parts").alias("number", "part"))
        .withColumn("piece", concat(prefix, body, suffix))
        .withColumn("end", cumulative_bytes - octet_length(suffix))
        .withColumn("start", col("end") - octet_length(body))
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    is_attachment = col("part.type").isNotNull()
    is_trained = col("role").isin(*trained_roles) & ~is_attachment
    formatted = rendered_parts.groupBy("conv_id", "segment").agg(
        array_join(collect_sorted(lit(True), "piece")["piece"], "").alias("text"),
        collect_sorted(is_trained, "end").alias("loss_spans"),
        collect_sorted(
            is_attachment, "end", "part.type", "part.uri", "part.tokens"
        ).alias("attachments"),
    )
    total_tokens = aggregate("attachments.tokens", lit(0).cast("long"), try_add)
    return formatted.withColumn("attachment_tokens", total_tokens)


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of ``role`` and unescaped ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        header, body = (split(turn, "\n", 2)[i] for i in (0, 1))
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(role.alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped text of each byte span in a formatted conversation."""

    def extract_span(encoded: Column, span: Column) -> Column:
        return unescape(
            substr(encoded, span["start"] + 1, span["end"] - span["start"]).cast(
                "string"
            )
        )

    return bind(
        text.cast("binary"),
        lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
    )


def _build_flattened_part(
    text: Column, kind: str | None, uri: Column, num_tokens: Column
) -> Column:
    return struct(
        text.alias("text"),
        lit(kind).cast("string").alias("type"),
        uri.cast("string").alias("uri"),
        num_tokens.cast("long").alias("tokens"),
    )
