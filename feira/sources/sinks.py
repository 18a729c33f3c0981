"""Writing results: whole-table replacement, views and caching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def overwrite_table(df: DataFrame, path: str, name: str | None = None,
                    fmt: str = "parquet", partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the whole table at ``path`` with ``df`` and return the stored table.

    The write is a full overwrite, so a rerun after an interrupted run leaves
    the same table.  With ``name`` the table is also registered in the session
    catalog (as an external table at ``path``) and read back by that name.
    The returned DataFrame reads the stored files, not the in-memory plan.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        # Only a whole-table overwrite is meant here, whatever the session says.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    if name:
        writer.option("path", path).saveAsTable(name)
        return spark.table(name)
    writer.save(path)
    return spark.read.format(fmt).load(path)


def materialize(df: DataFrame, name: str, kind: str = "view",
                path: str | None = None) -> DataFrame:
    """Publish ``df`` as a temp view, a cached view or a stored table.

    ``view`` keeps the plan lazy (staging models), ``cached`` keeps it in
    executor memory for repeated reads, ``table`` writes it to ``path``.
    """
    spark = df.sparkSession
    if kind == "table":
        if not path:
            raise ValueError("a table needs a path")
        stored = overwrite_table(df, path)
        stored.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "cached":
        df = df.cache()
    elif kind != "view":
        raise ValueError(f"unknown kind {kind!r}")
    df.createOrReplaceTempView(name)
    return spark.table(name)
