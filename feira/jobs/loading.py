"""Loading raw export files into tables, and publishing tables by name.

Command line::

    python -m feira.jobs.loading CSV_DIR TARGET_DIR

loads ``<CSV_DIR>/<table>.csv`` for every raw table into ``<TARGET_DIR>/<table>``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators.profiling import union_all
from feira.sources.csv import load_raw, read_csv_inferred, read_csv_typed
from feira.sources.schemas import ORDER_REVIEWS, RAW_SCHEMAS
from feira.sources.sinks import overwrite_table


def load_raw_files(spark: SparkSession, csv_dir: str, target_dir: str,
                   tables: Iterable[str] = tuple(RAW_SCHEMAS)) -> DataFrame:
    """Load each raw CSV export into its own table, replacing the previous load.

    Every file is read with its declared schema (header skipped, quoted line
    breaks kept in one field) and written as a whole-table overwrite, so a
    rerun after a stop gives the same tables.  Returns one row per table with
    the stored row and column counts.
    """
    files = {name: f"{csv_dir.rstrip('/')}/{name}.csv" for name in tables}
    loaded = load_raw(spark, files, target_dir)
    return union_all([
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(df.columns)).cast("int").alias("columns"))
        for name, df in loaded.items()])


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a reviews export with its declared schema; multi-line comments stay whole."""
    return read_csv_typed(spark, path, ORDER_REVIEWS)


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a payments export, inferring the column types from the data.

    Payments hold no line breaks, so large files are split between tasks.
    """
    return read_csv_inferred(spark, path, multi_line=False)


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the whole table ``name`` (stored at ``path``) and read it back by name."""
    return overwrite_table(df, path, name=name)


def main(argv: list[str]) -> None:
    """Command-line entry: load every raw CSV export."""
    from feira.session import build_session
    csv_dir, target = argv
    load_raw_files(build_session("feira-load"), csv_dir, target).show(truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
