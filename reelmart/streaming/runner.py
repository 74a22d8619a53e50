"""Read file streams and write micro-batches to a warehouse with exactly-once semantics."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from reelmart.session import configured
from reelmart.sources.files import Location
from reelmart.sources.scratch import materialize, scratch_scope
from reelmart.sources.warehouse import Warehouse

# Limit the batch size when processing a backlog. This also bounds the data a skewed key can send to one task.
MAX_BYTES_PER_BATCH = 16 * 1024**3

# Late events must not be dropped, so state never expires. Use RocksDB to keep it on disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that reads each new file once, without splitting it across batches."""
    return spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using an explicit schema."""
    reader = create_file_stream_reader(spark, max_bytes_per_batch).schema(schema)
    if Location(spark, path).is_file():
        # File streams require a directory or glob, so read a single file through a glob filtered to its name.
        return reader.parquet(f"{path}*", pathGlobFilter=posixpath.basename(path))
    return reader.parquet(path)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    stateful: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, tag)`` with each micro-batch's new or updated rows.

    Offsets and state are checkpointed in the warehouse under ``name``, so the job resumes where it
    stopped. A replayed batch has the same tag, which lets tables skip duplicate writes. Evaluating
    a batch updates the state store, so a ``stateful`` batch is materialized exactly once,
    regardless of how often ``write_batch`` reads it.

    ``every`` is a trigger interval such as "1 minute". If omitted, the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            write_batch(
                materialize(batch_df) if stateful else batch_df, f"batch-{batch_id}"
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with configured(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return writer.start(
            queryName=warehouse.prefix + name,
            checkpointLocation=f"{warehouse.root}/streams/{name}",
        )


def start_upserts(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table. Each batch writes only the updated groups."""
    return start(
        aggregated_df,
        warehouse,
        table_name,
        lambda batch_df, tag: warehouse.table(table_name).merge(batch_df, tag=tag),
        every,
    )
