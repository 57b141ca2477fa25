"""Running a Structured Streaming query over what has arrived so far.

Every streaming job here is a ``readStream`` -> transformations ->
``writeStream`` query with its own checkpoint folder. ``drain`` starts it
with the ``availableNow`` trigger: it processes every input file present at
start, in as many micro-batches as the source's rate limit gives, and stops.
Started again on the same checkpoint it resumes after the last committed
batch, so a restart neither loses nor repeats input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stratus.sources import fs
from stratus.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a provider.

    Deduplication state grows with the number of distinct ids; RocksDB keeps
    it on local disk with only a cache in executor memory.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType, files_per_batch: int = 64) -> DataFrame:
    """Read the Parquet files of table ``name`` as a stream, oldest files first.

    A table stored as a folder is watched as a whole; a table stored as one
    file is picked out of its data folder by name.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
    path = table_path(data_dir, name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def drain(writer: DataStreamWriter, checkpoint: str, name: str | None = None, timeout_s: float | None = None) -> StreamingQuery:
    """Run the query until the input present at start is processed; raise its error if it failed."""
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {name or query.id} did not finish in {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise error
    return query
