"""Streaming file sources and running a stream to the end of its input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from feira.sources.schemas import RAW_SCHEMAS


def file_stream(spark: SparkSession, path: str, schema: StructType | str,
                fmt: str = "parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Read the files arriving in ``path`` as a stream with a declared schema.

    ``schema`` may be a raw table name.  ``files_per_trigger`` bounds the
    size of each micro-batch.
    """
    if isinstance(schema, str):
        schema = RAW_SCHEMAS[schema]
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.load(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to consume its input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# Keeps state on disk, and writes only its changes to the checkpoint after each batch.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stateful query with :data:`STATE_CONF`, whatever the session's settings.

    A query copies the session's settings when it starts, so they are restored
    right after.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Start stateful queries inside this block with ``partitions`` state partitions.

    A streaming query fixes its number of state (shuffle) partitions in its
    checkpoint when it first starts, so size it to the expected state, not to
    the session's batch default: a few per core for small state, thousands
    for state that spans the cluster.  The session setting is restored on exit.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, before)
