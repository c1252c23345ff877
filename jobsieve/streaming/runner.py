"""Run streaming queries with one store commit per micro-batch.

Late rows are always accepted, so there are no watermarks. Every job's merge is idempotent and
independent of row order and batching, so a batch that Spark replays after a restart changes
nothing.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobsieve.plans.landing import route_landed_lines
from jobsieve.schemas import Table
from jobsieve.sources.landing import read_lines
from jobsieve.sources.scratch import new_scratch_path, scratch_scope
from jobsieve.sources.store import CommitConflictError, Snapshot, Store, Transaction

log = logging.getLogger(__name__)

_MIN_ROWS_PER_TASK = 10_000


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: Table,
    files_per_batch: int,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files that land in a directory, using the table's declared schema.

    JSON is streamed as lines tagged with a validation outcome; ``start`` rejects malformed ones.
    """
    if file_format == "json":
        return read_lines(spark, path, table, files_per_batch)
    reader = spark.readStream.schema(table.ddl).format(file_format)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).load(path)


def replay_as_stream(snapshot: Snapshot, table: Table, batches: int = 3) -> DataFrame:
    """Stream a stored backlog in about ``batches`` micro-batches.

    A table with one base directory, no change files and enough data files is streamed in place.
    Any other table is first split into files in a scratch directory.
    """
    spark = snapshot.spark
    df = snapshot.read(table)
    folders = snapshot.folders(table)
    if (
        len(folders["base"]) == 1
        and not folders["changes"]
        and len(df.inputFiles()) >= batches
    ):
        path = folders["base"][0]
    else:
        rows_per_batch = math.ceil(df.count() / batches)
        rows_per_core = math.ceil(
            rows_per_batch / spark.sparkContext.defaultParallelism
        )
        rows_per_file = min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_TASK))
        path = new_scratch_path(spark, "deliveries")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(table.ddl).parquet(path)
    return read_file_stream(
        spark, path, table, math.ceil(len(df.inputFiles()) / batches)
    )


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    merge: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``merge`` in a transaction per micro-batch, resuming from the checkpoint for ``name``.

    The query stops once it has caught up, unless ``trigger_interval`` is set (e.g. '5 minutes').
    For a stream of landed lines, valid lines go to ``merge`` and the rest to ``refused_lines``.
    """
    is_line_stream = "outcome" in stream.columns

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        while True:
            try:
                with scratch_scope(store.spark), store.transaction() as transaction:
                    merge(
                        transaction,
                        (
                            route_landed_lines(transaction, batch)
                            if is_line_stream
                            else batch
                        ),
                    )
                return
            except CommitConflictError as conflict:
                log.warning("Stream %s merges its batch again: %s", name, conflict)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", store.checkpoint_location(name))
        .trigger(**trigger)
        .start()
    )
