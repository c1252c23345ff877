"""Exact deduplication with an extendible hash index, using only DataFrame operations.

The leading bits of a text's hash select a slot in the *directory*, and the slot points to a
*bucket*, which is a range of hashes. While any bucket holds too many keys, the directory doubles
and those buckets split; the others are then shared by several slots (Fagin, Nievergelt, Pippenger
and Strong, "Extendible hashing", 1979). Each bucket is processed by one task, which sorts its
range, compares the bytes of texts with equal hashes and resolves collisions by chaining. The
directory and buckets are stored as files in the shared folder.

Splitting cannot separate duplicates of one text, so a bucket skewed by them gets overflow *pages*.
Each page is processed by its own task, and the few resulting entries are merged afterwards. Texts
are therefore shuffled once, and no task processes more than one page of a large duplicate group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    countDistinct,
    expr,
    greatest,
    length,
    lit,
    pmod,
    replace,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from jobsieve.llm.documents import ASCII_WHITESPACE, unique_column_name, text_or_empty
from jobsieve.operators.skew import repartition_across_cores
from jobsieve.sources.scratch import materialize

# The directory is broadcast, so it stops doubling at 2**20 slots; buckets then grow instead.
MAX_DEPTH = 20


def without_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, text)


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = without_whitespace,
    hash_of: Callable[[Column], Column] = xxhash64,
    bucket_keys: int = 64,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every document.

    Documents with byte-identical normalised text form a group; null and empty texts are equal.
    The document with the most code points in its original text is kept, with ties broken by the
    smallest id, nulls last. Exactly one row per group is ``kept``, even if that row is duplicated.
    ``hash_of`` returns a 64-bit hash, and ``bucket_keys`` is the number of distinct hashes above
    which a bucket splits. Both affect only performance.
    """
    text = text_or_empty(text_col)
    key, doc_id = normalise(text), col(id_col)
    rank = struct(
        (-length(text)).alias("shortness"),
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
    )
    keyed = docs.select(key.alias("bytes"), rank.alias("rank"))
    keyed = keyed.withColumn("hash", hash_of(col("bytes")))
    directory = build_directory(keyed.select("hash"), bucket_keys)
    entries = _merge_overflow(_write_pages(keyed, directory))

    hash_col, slot_col, probe_col, entry_col = (
        unique_column_name(docs, f"_{name}") for name in ("h", "s", "p", "f")
    )
    # Indexing compared every text, so only buckets with hash collisions need to recheck the bytes.
    collision_buckets = entries.where("bytes IS NOT NULL").select("bucket").distinct()
    collision_slots = directory.slots.join(collision_buckets, "bucket").select(
        col("slot").alias(slot_col)
    )
    probes = (
        docs.withColumn(hash_col, hash_of(key))
        .join(
            broadcast(collision_slots),
            directory.slot_of(col(hash_col)) == col(slot_col),
            "left",
        )
        .withColumn(
            probe_col,
            struct(
                when(col(slot_col).isNotNull(), key).alias("bytes"), rank.alias("rank")
            ),
        )
    )
    entry, probe = col(entry_col), col(probe_col)
    join_condition = (col(hash_col) == entry["hash"]) & (
        entry["bytes"].isNull() | (entry["bytes"] == probe["bytes"])
    )
    # A window that reused the join's partitioning would stop Spark from splitting a skewed hash.
    duplicate_window = Window.partitionBy(struct(hash_col, probe_col)).orderBy(hash_col)
    return (
        probes.join(
            entries.select(struct(*entries.columns).alias(entry_col)), join_condition
        )
        .withColumns(
            {
                "keep_id": entry["best"]["id"],
                "group_size": entry["copies"],
                "kept": (probe["rank"] == entry["best"])
                & (row_number().over(duplicate_window) == 1),
            }
        )
        .drop(hash_col, slot_col, probe_col, entry_col)
    )


@dataclass(frozen=True)
class HashDirectory:
    """Maps each of ``2**depth`` slots to a ``bucket`` with its ``local_depth`` and ``pages``."""

    depth: int
    slots: DataFrame

    def slot_of(self, hash_value: Column) -> Column:
        return shiftrightunsigned(hash_value, 64 - self.depth)


def build_directory(hashes: DataFrame, bucket_keys: int) -> HashDirectory:
    """Build a directory, doubling it until no bucket exceeds ``bucket_keys`` distinct hashes."""
    hash_prefix = shiftrightunsigned("hash", 64 - MAX_DEPTH).alias("prefix")
    prefix_counts = materialize(
        hashes.groupBy(hash_prefix).agg(
            countDistinct("hash").alias("keys"), count("*").alias("rows")
        )
    )

    def slot_at(depth: int) -> Column:
        return shiftright("prefix", MAX_DEPTH - depth).alias("slot")

    # Any smaller directory would be overfull on average, so start doubling from this size.
    min_buckets = (prefix_counts.agg(F.sum("keys")).first()[0] or 0) // bucket_keys
    depth = min(max(min_buckets.bit_length(), 1), MAX_DEPTH)
    slots = (
        hashes.sparkSession.range(2**depth)
        .toDF("slot")
        .withColumn("local_depth", lit(depth))
    )
    while depth < MAX_DEPTH:
        overfull = prefix_counts.groupBy(slot_at(depth)).agg(
            (F.sum("keys") > bucket_keys).alias("splits")
        )
        overfull = overfull.where("splits")
        if overfull.isEmpty():
            break
        doubled = slots.join(broadcast(overfull), "slot", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "if(splits, local_depth + 1, local_depth) AS local_depth",
        )
        slots, depth = doubled, depth + 1

    unused_bits = f"{depth} - local_depth"
    slots = slots.withColumn(
        "bucket", expr(f"(slot >> ({unused_bits})) << ({unused_bits})")
    )
    rows_per_page = 2 * greatest(F.sum("keys"), lit(bucket_keys))
    page_counts = (
        prefix_counts.select(slot_at(depth), "keys", "rows")
        .join(broadcast(slots), "slot")
        .groupBy("bucket")
        .agg(ceil(F.sum("rows") / rows_per_page).alias("pages"))
    )
    return HashDirectory(
        depth, materialize(slots.join(broadcast(page_counts), "bucket", "left"))
    )


def _write_pages(keyed: DataFrame, directory: HashDirectory) -> DataFrame:
    """Write one entry per page and distinct text. Keep bytes only for collisions or overflow."""
    paged = keyed.join(
        broadcast(directory.slots),
        directory.slot_of(col("hash")) == col("slot"),
        "left",
    ).withColumn("page", pmod(xxhash64("rank"), col("pages")))
    entries = (
        repartition_across_cores(paged, "bucket", "page")
        .groupBy("bucket", "page", "hash", "bytes")
        .agg(
            count("*").alias("copies"),
            F.min("rank").alias("best"),
            F.max("pages").alias("pages"),
        )
    )
    has_collision = count("*").over(Window.partitionBy("bucket", "page", "hash")) > 1
    stored_bytes = when(has_collision | (col("pages") > 1), col("bytes"))
    return materialize(entries.withColumn("bytes", stored_bytes).drop("page"))


def _merge_overflow(pages: DataFrame) -> DataFrame:
    """Merge pages into one entry per distinct text, keeping ``bytes`` only for hash collisions."""
    has_collision = count("*").over(Window.partitionBy("hash")) > 1
    merged = (
        pages.where("pages > 1")
        .groupBy("bucket", "hash", "bytes")
        .agg(F.sum("copies").alias("copies"), F.min("best").alias("best"))
        .withColumn("bytes", when(has_collision, col("bytes")))
    )
    return pages.where("pages = 1").drop("pages").unionByName(materialize(merged))
