"""Small synthetic text corpora for the tests."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq

ASCII_WHITESPACE = " \t\n\v\f\r"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "hash key bytes slot bucket document words rank _h _key _value _finding _verdict".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_TO_LOWER)


def prose(
    rng, n_words, syllables=("ka", "Lo", "mi", "ré", "Ün", "zo", "th", "語", "qu", "e")
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents(seed=0):
    """Generate (id, text) pairs with duplicates, overlaps, nulls, and repetitive or long texts."""
    rng = random.Random(seed)
    lines = [prose(rng, rng.randint(1, 25)) for _ in range(60)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 5))) for _ in range(40)]
    texts += [
        f"{prose(rng, 9)} {rng.choice(lines)}. {prose(rng, 9)}" for _ in range(20)
    ]
    texts += [texts[0]] * 30 + [
        f" {texts[1]}\t",
        texts[1].replace(" ", "\v"),
        texts[2].upper(),
    ]
    long_text = prose(rng, 40_000)
    texts += [
        long_text,
        long_text + " end",
        "ab" * 3000,
        "ba" * 500,
        "a\n" * 3000,
        "🙂" * 40,
    ]
    texts += [
        None,
        None,
        "",
        " \r\n",
        " ",
        "one",
        "One two",
        "\x00" * 70,
        "\x00" * 60,
        "?!",
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    return (
        rows
        + rows[:4]
        + [(rows[5][0], lines[0]), (None, texts[7]), (None, prose(rng, 30))]
    )


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    df = spark.createDataFrame(to_arrow_documents(rows)).repartition(num_partitions)
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def to_arrow_documents(rows):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def assert_columns_preserved(rows):
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def read_stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
