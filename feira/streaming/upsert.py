"""Keyed upserts from Structured Streaming into a stored table.

A streaming aggregation keeps, per key, the row chosen so far (in the state
store, checkpointed).  In ``update`` mode each micro-batch emits only the
keys it changed, each with its merged current row.  The sink writes those
rows as one folder per batch id (``log/batch=<id>``), overwriting that folder
on a replay, so a restart can neither lose nor double a batch.  The current
table is the row of the latest batch per key.

:func:`compact` writes the current table as a snapshot (``snapshot/upto=<id>``);
readers then take the latest complete snapshot plus only the batch folders
after it, which partition pruning skips without listing their files.

No watermark is used: rows are never dropped for lateness, so the state
holds one row per key.  The RocksDB state store keeps it on executor disks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feira.operators.dedupe import first_per_key
from feira.streaming.sources import start_stateful

BATCH = "batch"
LOG = "log"
SNAPSHOT = "snapshot"


def chosen_per_key(stream: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   descending: bool = False) -> DataFrame:
    """Streaming aggregation keeping one row per key: first by ``order_by``, NULLs last.

    The same choice as :func:`feira.operators.dedupe.first_per_key`, so the
    result does not depend on arrival order or micro-batch split.
    """
    return first_per_key(stream, keys, order_by, descending=descending)


def batch_folder_sink(target: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``<target>/log/batch=<id>``."""
    base = target.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/{LOG}/{BATCH}={batch_id}")

    return write


def start_upsert(changes: DataFrame, target: str, checkpoint: str,
                 available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start writing the changed keys of a streaming aggregation into ``target``."""
    writer = (changes.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_folder_sink(target)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_stateful(changes.sparkSession, writer)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def latest_snapshot(spark: SparkSession, target: str) -> int | None:
    """Batch id covered by the newest complete snapshot, if any."""
    fs, root = _fs(spark, f"{target.rstrip('/')}/{SNAPSHOT}")
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def _versions(spark: SparkSession, target: str) -> DataFrame | None:
    """Snapshot rows plus change-log rows after it, each with its batch id."""
    base = target.rstrip("/")
    upto = latest_snapshot(spark, base)
    fs, log_root = _fs(spark, f"{base}/{LOG}")
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(f"{base}/{SNAPSHOT}/upto={upto}"))
    if fs.exists(log_root):
        log = spark.read.parquet(f"{base}/{LOG}")
        parts.append(log if upto is None else log.where(F.col(BATCH) > upto))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_current(spark: SparkSession, target: str, keys: Sequence[str],
                 schema: StructType | str | None = None) -> DataFrame:
    """The current table: for each key, its row from the latest batch that wrote it.

    Before any batch has been written the table is empty: with ``schema`` an
    empty DataFrame is returned, otherwise the missing table is an error.
    """
    versions = _versions(spark, target)
    if versions is None:
        if schema is not None:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no upserted rows under {target}")
    return first_per_key(versions, keys, [BATCH], descending=True).drop(BATCH)


def compact(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """Write the current rows as a snapshot covering every batch so far; return them.

    Later reads start from this snapshot and skip the batch folders it covers.
    """
    versions = _versions(spark, target)
    if versions is None:
        raise FileNotFoundError(f"no upserted rows under {target}")
    current = first_per_key(versions, keys, [BATCH], descending=True)
    upto = current.agg(F.max(BATCH)).first()[0]
    path = f"{target.rstrip('/')}/{SNAPSHOT}/upto={upto}"
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop(BATCH)
