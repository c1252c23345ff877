import random

from pyspark.sql.functions import col

from jobsieve.llm import chat

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_TYPE = (
    "array<struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in chat.PART_FIELDS.items())
    + ">>"
)


def collect_conversations(formatted):
    text = col("text")
    parsed = formatted.select(
        "conv_id", chat.parse_turns(text), chat.extract_span_texts(text, "loss_spans")
    )
    return {
        conv_id: (turns, loss_texts) for conv_id, turns, loss_texts in parsed.collect()
    }


def test_adversarial_texts_and_roles_round_trip(spark, many_tasks):
    # Synthetic turns built from fragments of special tokens.
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>",
        "\n",
        "<|im_start|>assistant",
        "<|image|>",
        "é🙂",
        "$1",
        "",
    ]
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "tool\n<|im_end|> 100%"]
    rows = [
        (
            i % 20,
            i,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 8))),
        )
        for i in range(300)
    ]
    rows += [(20, i, "assistant", "<" + "\\" * 50) for i in range(3000)]
    rows += [(21, 0, "assistant", "<|x" * 200_000)]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    actual = collect_conversations(
        chat.format_conversations(turns.selectExpr("*", "1 AS parts", "2 AS segment"))
    )
    for conv_id in range(22):
        expected = [
            (role, text)
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert actual[conv_id] == (
            expected,
            [text for role, text in expected if role == "assistant"],
        )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    # Synthetic turns.
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, "x"),
    ]
    rows += [(1, 2, "assistant", None)] * 2 + [(None, 0, "assistant", "alone")]
    actual = collect_conversations(
        chat.format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    expected = [
        ("user", "a"),
        ("user", "b"),
        ("", "x"),
        *[("assistant", "")] * 2,
        ("user", "last"),
    ]
    assert actual == {
        1: (expected, ["", ""]),
        None: ([("assistant", "alone")], ["alone"]),
    }


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    # A synthetic conversation.
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "text", "text": "Où <"},
        {"type": "text", "text": "|image|>?"},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "hologram", "uri": "d"},
    ]
    assistant_parts = [{"text": "Here:"}, {"type": "image", "uri": "e.png"}]
    rows = [
        (1, 0, "user", user_parts),
        (1, 1, "assistant", assistant_parts),
        (1, 2, "user", None),
    ]
    turns = spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, content {PARTS_TYPE}"
    )
    (row,) = chat.format_conversations(turns, col("content")).collect()
    assert row.text == (
        "<|im_start|>user\n<|image|>\nOù <\n|image|>?\n<|audio|>\n<|document|>\n<|attachment|>"
        "<|im_end|>\n<|im_start|>assistant\nHere:\n<|image|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    encoded = row.text.encode()
    assert [
        (encoded[attachment.start : attachment.end], attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == [
        (b"<|image|>", "a.png", 6),
        (b"<|audio|>", "b.wav", 38),
        (b"<|document|>", "c.pdf", 768),
        (b"<|attachment|>", "d", 256),
        (b"<|image|>", "e.png", 256),
    ]
    assert row.attachment_tokens == 1324
    assert [encoded[start:end] for start, end in row.loss_spans] == [b"Here:"]


def test_splits_long_conversation_into_segments(spark):
    # Synthetic turns.
    turns = spark.createDataFrame(
        [(1, i, "user", str(i)) for i in range(25)], TURNS_SCHEMA
    )
    segments = (
        chat.format_conversations(turns, turns_per_row=10).orderBy("segment").collect()
    )
    assert len(segments) == 3
    assert (
        "".join(row.text for row in segments)
        == chat.format_conversations(turns).first().text
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect()
        == []
    )
