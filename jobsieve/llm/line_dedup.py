"""Incremental line-level deduplication with support for inserting and deleting documents.

Each line is normalized by trimming ASCII whitespace and lowercasing A-Z, then keyed by the first
128 bits of its SHA-256 hash. A :class:`LineIndex` has three tables:

- ``references``: distinct pairs of key and document id;
- ``counts``: each key's document count and owner (the smallest id among those documents);
- ``filters``: one cuckoo filter per shard, containing the keys with a count of two or more.

A key is inserted into its filter when its count reaches two and deleted when the count drops below
two, so absent keys are never deleted from a filter. Lines are probed against the filters first, and
only matches are joined to the counts. The index neither stores nor modifies text: when an owner is
deleted, its lines are retained in the next document that contains them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    unhex,
    xxhash64,
)

from jobsieve.llm.arrays import changes
from jobsieve.llm.cuckoo import CuckooFilter
from jobsieve.llm.documents import (
    ASCII_WHITESPACE,
    ascii_lower,
    row_key,
    text_or_empty,
    join_document_results,
    remove_ranges,
)
from jobsieve.operators.skew import (
    ensure_min_parallelism,
    lookup_join,
    rows_for,
    repartition_across_cores,
)
from jobsieve.sources.scratch import materialize

# Filters use at most 8 bytes per key. The index is resharded once shards average twice this size.
KEYS_PER_SHARD = 1_000_000
_FILTER_SCHEMA = "shard int, table binary"
_INDEX_TABLES = ("references", "counts", "filters")

_ShardStep = Callable[[int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def drop_repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 10,
) -> DataFrame:
    """Build a line index and use it to deduplicate the documents; see :meth:`LineIndex.apply`."""
    layout = LineLayout(id_col, text_col, min_length)
    lines = layout.keyed_lines(docs)
    dropped_df = LineIndex.of_lines(lines, layout).dropped(lines)
    return join_document_results(docs, layout.document, dropped_df, layout.outputs)


def rewrite_without_repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 10,
) -> DataFrame:
    """Like :func:`drop_repeated_lines`, but overwrite ``text_col`` instead of adding columns."""
    layout = LineLayout(id_col, text_col, min_length)
    lines = layout.keyed_lines(docs)
    dropped_df = LineIndex.of_lines(lines, layout).dropped(lines)
    return join_document_results(
        docs,
        layout.document,
        dropped_df,
        lambda result: {text_col: layout.outputs(result)["kept_text"]},
    )


@dataclass(frozen=True)
class LineLayout:
    """The id and text column names, and the minimum trimmed line length (code points) to index."""

    id_col: str = "doc_id"
    text_col: str = "text"
    min_length: int = 10

    @property
    def lines(self) -> Column:
        return split(text_or_empty(self.text_col), "\n")

    @property
    def document(self) -> Column:
        return row_key(self.id_col, self.text_col)

    def keyed_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``document``, ``number`` and ``key`` for each line that meets ``min_length``."""
        trimmed = btrim("line", lit(ASCII_WHITESPACE))
        key = unhex(substring(sha2(ascii_lower(col("line")), 256), 1, 32))
        return materialize(
            ensure_min_parallelism(docs.select(self.id_col, self.text_col))
            .select(self.document.alias("document"), self.lines.alias("lines"))
            .select("document", posexplode("lines").alias("number", "line"))
            .withColumn("line", trimmed)
            .where(length("line") >= self.min_length)
            .select("document", "number", key.alias("key"))
        )

    def outputs(self, dropped: Column) -> dict[str, Column]:
        line_numbers = coalesce(dropped["numbers"], array())
        kept_lines = remove_ranges(
            self.lines, line_numbers, transform(line_numbers, lambda number: number + 1)
        )
        return {
            "n_lines": size(self.lines).cast("long"),
            "n_dropped": size(line_numbers).cast("long"),
            "kept_text": array_join(kept_lines, "\n"),
        }


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of document lines. Updates return a new index and leave this one usable."""

    layout: LineLayout
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def of(cls, docs: DataFrame, layout: LineLayout = LineLayout()) -> LineIndex:
        return cls.of_lines(layout.keyed_lines(docs), layout)

    @classmethod
    def of_lines(cls, lines: DataFrame, layout: LineLayout) -> LineIndex:
        references = _build_references(lines)
        counts = materialize(_count_references(references))
        shuffle_partitions = int(
            lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shards = max(
            _filter_repeated(counts).count() // KEYS_PER_SHARD, 4 * shuffle_partitions
        )
        return cls(
            layout,
            references,
            counts,
            _build_filters(_filter_repeated(counts), shards),
            shards,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        tables = {name: spark.read.parquet(f"{path}/{name}") for name in _INDEX_TABLES}
        return cls(
            shards=settings.pop("shards"), layout=LineLayout(**settings), **tables
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last as a commit marker."""
        for name in _INDEX_TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = [{**vars(self.layout), "shards": self.shards}]
        self.counts.sparkSession.createDataFrame(settings).write.parquet(
            f"{path}/settings"
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents to the index. Inserts are idempotent; to update a document, delete it first.

        Only new references are written and counts are updated incrementally, so the cost per line
        is independent of how many documents already contain it.
        """
        incoming_refs = _build_references(self.layout.keyed_lines(docs))
        new_refs = materialize(
            incoming_refs.subtract(self._references_by_id(docs, "left_semi"))
        )
        grouped_counts = (
            rows_for(new_refs, self.counts, "key")
            .unionByName(_count_references(new_refs))
            .groupBy("key")
        )
        updated_counts = grouped_counts.agg(
            F.sum("holders").alias("holders"), F.min("owner").alias("owner")
        )
        return self._changed(
            self.references.unionByName(new_refs), new_refs, updated_counts
        )

    def delete(self, ids: DataFrame) -> LineIndex:
        """Remove documents from the index by id. Unknown ids are ignored."""
        removed_refs = materialize(self._references_by_id(ids, "left_semi"))
        remaining_refs = materialize(self._references_by_id(ids, "left_anti"))
        return self._changed(
            remaining_refs,
            removed_refs,
            _count_references(rows_for(removed_refs, remaining_refs, "key")),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to any subset of the indexed documents.

        Lines whose key appears in two or more documents are dropped from all but the owner. Null
        or empty text counts as one empty line. Rows with the same id, including null, are treated
        as one document.

        Long texts are not truncated, and empty input returns no rows. Other columns are preserved
        unless an output column has the same name.
        """
        dropped_df = self.dropped(self.layout.keyed_lines(docs))
        return join_document_results(
            docs, self.layout.document, dropped_df, self.layout.outputs
        )

    def dropped(self, lines: DataFrame) -> DataFrame:
        """Return the ``numbers`` of the keyed lines to drop from each affected ``document``."""
        owners = _filter_repeated(self.counts).select("key", "owner")
        return (
            lookup_join(self.suspects(lines), owners, "key", "inner")
            .where(~col("document.id").eqNullSafe(col("owner")))
            .groupBy("document")
            .agg(sort_array(collect_set("number")).alias("numbers"))
        )

    def suspects(self, lines: DataFrame) -> DataFrame:
        """Return keyed lines matching their shard's filter: all duplicates and rare false positives.

        To mitigate skew (e.g. a banner in every document), shards with more than twice the average
        line count are salted, and the shard's filter is replicated for each salt value (``lane``).
        """
        sharded_lines = _with_shard(lines, self.shards).drop("hash")
        n_salts = ceil(count("*") / max(2 * lines.count() / self.shards, 1)).cast("int")
        skewed_shards = materialize(
            sharded_lines.groupBy("shard")
            .agg(n_salts.alias("lanes"))
            .where("lanes > 1")
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = lookup_join(df, skewed_shards, "shard").fillna(1, "lanes")
            return joined_df.withColumn("lane", expr(salt_expr)).drop("lanes")

        salted_lines = add_salt(sharded_lines, "pmod(hash(document, number), lanes)")
        replicated_filters = add_salt(self.filters, "explode(sequence(0, lanes - 1))")
        # Sort each shard's filter before its lines. A single numeric key lets Spark use radix sort.
        sort_key = 2 * col("shard") + isnull("table").cast("int")
        return (
            repartition_across_cores(
                salted_lines.unionByName(replicated_filters, allowMissingColumns=True),
                "shard",
                "lane",
            )
            .sortWithinPartitions(sort_key)
            .withColumn("hash", xxhash64("key"))
            .mapInArrow(
                partial(_apply_per_shard, partial(_probe_shard_filter, lines.columns)),
                lines.schema,
            )
        )

    def _references_by_id(self, docs: DataFrame, how: str) -> DataFrame:
        """Filter references by document id with a null-safe ``left_semi`` or ``left_anti`` join."""
        ids = docs.select(col(self.layout.id_col).alias("given")).distinct()
        return self.references.join(ids, col("id").eqNullSafe(col("given")), how)

    def _changed(
        self, references: DataFrame, changed_refs: DataFrame, updated_counts: DataFrame
    ) -> LineIndex:
        """Return a new index with updated counts and filters for the keys in ``changed_refs``."""
        affected_keys = changed_refs.select("key").distinct()
        new_counts = materialize(updated_counts)
        old_counts = self.counts.join(affected_keys, "key", "left_semi")
        counts = materialize(
            self.counts.join(affected_keys, "key", "left_anti").unionByName(new_counts)
        )
        index = replace(self, references=references, counts=counts)

        duplicate_keys = _filter_repeated(counts)
        if (
            target_shards := duplicate_keys.count() // KEYS_PER_SHARD
        ) > 2 * self.shards:
            return replace(
                index,
                filters=_build_filters(duplicate_keys, target_shards),
                shards=target_shards,
            )

        old_keys, new_keys = (
            _filter_repeated(df).select("key") for df in (old_counts, new_counts)
        )
        filter_updates = new_keys.subtract(old_keys).withColumn("enters", lit(True))
        filter_updates = filter_updates.union(
            old_keys.subtract(new_keys).withColumn("enters", lit(False))
        )
        filters = materialize(
            _map_shards(
                _update_shard_filter,
                _FILTER_SCHEMA,
                _with_shard(filter_updates, self.shards),
                self.filters,
            )
        )
        shards_to_rebuild = filters.where("table IS NULL").select("shard")
        rebuild_keys = _with_shard(duplicate_keys, self.shards).join(
            shards_to_rebuild, "shard", "left_semi"
        )
        filters = filters.where("table IS NOT NULL").union(
            _build_filters(rebuild_keys, self.shards)
        )
        return replace(index, filters=filters)


def _build_references(lines: DataFrame) -> DataFrame:
    return lines.select("key", "document.id").distinct()


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        count("*").alias("holders"), F.min("id").alias("owner")
    )


def _filter_repeated(counts: DataFrame) -> DataFrame:
    return counts.where("holders >= 2")


def _with_shard(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumns(
        {"shard": pmod(F.hash("key"), lit(shards)), "hash": xxhash64("key")}
    )


def _build_filters(keys: DataFrame, shards: int) -> DataFrame:
    return materialize(
        _map_shards(
            _build_shard_filter,
            _FILTER_SCHEMA,
            _with_shard(keys, shards).select("shard", "hash"),
        )
    )


def _map_shards(
    step: _ShardStep, schema: str, keys: DataFrame, filters: DataFrame | None = None
) -> DataFrame:
    """Stream each shard's rows through ``step``, with the filter row (if any) before the keys."""
    df = (
        keys if filters is None else keys.unionByName(filters, allowMissingColumns=True)
    )
    df = df.repartition("shard").sortWithinPartitions("shard", "hash")
    return df.mapInArrow(partial(_apply_per_shard, step), schema)


def _apply_per_shard(
    step: _ShardStep, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(changes(batch["shard"].to_numpy()))
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    for shard, shard_batches in groupby(
        split_by_shard(), lambda batch: batch["shard"][0].as_py()
    ):
        yield from step(shard, shard_batches)


def _build_shard_filter(
    shard: int, pieces: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hashes = pa.Table.from_batches(pieces)["hash"].to_numpy()
    yield _make_filter_batch(shard, CuckooFilter.of(hashes).to_bytes())


def _update_shard_filter(
    shard: int, pieces: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply key inserts and deletes to a shard's filter. Yield a null filter if it needs a rebuild."""
    rows = pa.Table.from_batches(pieces)
    table = rows["table"][0].as_py()
    if table is not None:
        hashes, is_insert = (rows[1:][name].to_numpy() for name in ("hash", "enters"))
        cuckoo_filter = CuckooFilter(table)
        cuckoo_filter.delete(hashes[~is_insert])
        table = (
            cuckoo_filter.to_bytes()
            if cuckoo_filter.insert(hashes[is_insert])
            else None
        )
    yield _make_filter_batch(shard, table)


def _probe_shard_filter(
    columns: list[str], shard: int, pieces: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(pieces)
    if first_batch["table"][0].is_valid:
        cuckoo_filter = CuckooFilter(first_batch["table"][0].as_py())
        for batch in chain([first_batch], pieces):
            is_line = batch["table"].is_null().to_numpy(zero_copy_only=False)
            yield batch.select(columns).filter(
                is_line & cuckoo_filter.contains(batch["hash"].to_numpy())
            )


def _make_filter_batch(shard: int, table: bytes | None) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "table": pa.array([table], pa.binary()),
        }
    )
