"""Detect and remove benchmark passages in training text, using only DataFrame operations.

The benchmark's word n-grams are broadcast as a hash set. Each document n-gram is looked up during
the scan, and hits are verified by comparing the words to rule out hash collisions. Only verified
hits are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobsieve.llm.documents import (
    ascii_lower,
    row_key,
    unique_column_name,
    text_or_empty,
    join_document_results,
    remove_ranges,
)
from jobsieve.operators.skew import ensure_min_parallelism
from jobsieve.sources.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because
# Java regex uses a lookup table for those but checks ranges in turn, which is three times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"

MAX_BROADCAST_BYTES = 128 * 2**20
# Maximum overhead per word or item id in a broadcast row, excluding its characters.
_ELEMENT_BYTES = 16
_ROW_BYTES = 128


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 10,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Mark the words in each document that overlap a benchmark passage.

    ``benchmark`` has ``item_id`` and ``text``. An n-gram is ``window`` consecutive words of an
    item, or all of a shorter item. Matching ignores ASCII case. Texts that are null or contain no
    words have no n-grams or hits, duplicate items count once, and an item with a null id produces
    hits but is not listed. At most ``broadcast_bytes`` of n-grams are broadcast at once: a larger
    benchmark takes several scans of the documents, with the same result. The added columns are:

    - ``n_words``, and ``n_hit``, the number of words covered by a matching n-gram;
    - ``item_ids``, the items with a matching n-gram, as sorted strings;
    - ``hit_spans``, the maximal runs of matched words as zero-based ``[start, end)`` ranges;
    - ``contaminated``, and ``clean_text``, the text with those spans removed.

    Text is never truncated, and empty input produces no rows. Other columns pass through, unless
    an added column of the same name overwrites them. Duplicate rows each get the same result.
    """
    text = text_or_empty(text_col)

    def build_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], array())
        zero = lit(0).cast("long")
        return {
            "n_hit": aggregate(
                spans, zero, lambda acc, span: acc + span["end"] - span["start"]
            ),
            "item_ids": coalesce(result["item_ids"], array()),
            "hit_spans": spans,
            "contaminated": result.isNotNull(),
            "clean_text": when(result.isNull(), text).otherwise(
                _remove_spans(text, spans)
            ),
        }

    matches = _find_contaminated_spans(
        docs, benchmark, id_col, text_col, window, broadcast_bytes
    )
    # Count words before the join, so the text is shuffled only if it is used downstream.
    with_counts = docs.withColumn(
        "n_words", regexp_count(text, lit(_WORD)).cast("long")
    )
    return join_document_results(
        with_counts, row_key(id_col, text_col), matches, build_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 10,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag, leaving the rest unchanged."""
    matches = _find_contaminated_spans(
        docs, benchmark, id_col, text_col, window, broadcast_bytes
    ).select("document")
    key_col = unique_column_name(docs, "_document")
    return docs.join(
        matches.toDF(key_col), row_key(id_col, text_col) == col(key_col), "left_anti"
    )


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct word n-gram (``gram``), its ``hash`` and the ``items`` containing it."""
    words = col("words")
    starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice(words, start, window))
    return (
        benchmark.select(
            col("item_id").cast("string"),
            _tokenize(text_or_empty("text")).alias("words"),
        )
        .select("item_id", explode(ngrams).alias("gram"))
        .where(size("gram") > 0)
        .groupBy("gram")
        .agg(sort_array(collect_set("item_id")).alias("items"))
        .withColumn("hash", xxhash64(_hash_words(col("gram"))))
    )


def _find_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str,
    text_col: str,
    window: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return the ``spans`` and ``item_ids`` of each contaminated ``document``."""
    ngrams = materialize(build_benchmark_windows(benchmark, window))
    elements = concat("gram", "items")
    payload_bytes = octet_length(array_join(elements, "")) + _ELEMENT_BYTES * size(
        elements
    )
    total_bytes, lengths = ngrams.agg(
        F.sum(payload_bytes + _ROW_BYTES), collect_set(size("gram"))
    ).first()
    num_scans = math.ceil((total_bytes or 1) / broadcast_bytes)

    doc_ngrams = _hash_document_windows(
        docs, id_col, text_col, sorted(lengths) or [window]
    )
    words_match = F.slice("words", col("start") + 1, size("gram")) == col("gram")
    hits = [
        doc_ngrams.join(
            broadcast(ngrams.where(pmod("hash", lit(num_scans)) == scan)), "hash"
        )
        .where(words_match)
        .select(
            "document", "start", (col("start") + size("gram")).alias("end"), "items"
        )
        for scan in range(num_scans)
    ]
    # Writing each scan's hits frees its broadcast before the next. Hits are bounded by text length.
    return (
        reduce(DataFrame.union, map(materialize, hits))
        .groupBy("document")
        .agg(
            collect_set(struct("start", "end")).alias("hits"),
            collect_set("items").alias("items"),
        )
        .select(
            "document",
            sort_array("hits.start").alias("starts"),
            sort_array("hits.end").alias("ends"),
            sort_array(array_distinct(flatten("items"))).alias("item_ids"),
        )
        .select(
            "document",
            _merge_intervals(col("starts"), col("ends")).alias("spans"),
            "item_ids",
        )
    )


def _hash_document_windows(
    docs: DataFrame, id_col: str, text_col: str, lengths: list[int]
) -> DataFrame:
    """Compute the ``hash`` of the n-gram of each length at each ``start`` position.

    The exploded rows exist only inside the scan's codegen loop, where they share ``words``.
    """
    start, hashes = col("start"), col("hashes")
    ngram_hashes = [
        when(
            start + length <= size(hashes),
            xxhash64(*(get(hashes, start + offset) for offset in range(length))),
        )
        for length in lengths
    ]
    return (
        ensure_min_parallelism(docs.select(id_col, text_col))
        .select(
            row_key(id_col, text_col).alias("document"),
            _tokenize(text_or_empty(text_col)).alias("words"),
        )
        .withColumn("hashes", _hash_words(col("words")))
        .select("*", posexplode_outer(hashes).alias("start", "word_hash"))
        .select(
            "document", "words", "start", explode(array(*ngram_hashes)).alias("hash")
        )
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(_WORD), 0)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """Merge intervals given their independently sorted starts and ends. A new interval begins
    wherever a start is greater than the previous end."""
    merged_starts = F.filter(
        starts, lambda start, i: start > coalesce(get(ends, i - 1), lit(-1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: end < coalesce(get(starts, i + 1), end + 1)
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in the spans, along with their trailing separators."""
    tokens = regexp_extract_all(text, lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    remaining_text = array_join(remove_ranges(tokens, spans["start"], spans["end"]), "")
    return concat(regexp_extract(text, f"^[{_SEPARATORS}]*", 0), remaining_text)
