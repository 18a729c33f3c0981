"""CSV sources: typed and inferred reads, and loading raw files into tables.

Raw exports are headed, comma separated, with text in double quotes and inner
quotes doubled, so review comments keep their line breaks.  Such multi-line
files cannot be split at arbitrary byte offsets, so ``multiLine`` is set only
where it is needed; each file is read by one task and converted to Parquet
once, after which every read is split and column-pruned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feira.sources.schemas import RAW_SCHEMAS
from feira.sources.sinks import overwrite_table

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Reader options shared by all raw files: a header line, double-quote quoting
# with doubled inner quotes, and an empty unquoted field as NULL while a
# quoted empty field ("") stays an empty string.  The parser hands an
# unquoted empty field over as ``nullValue``, so a sentinel that never occurs
# in text keeps the two apart; white space around values is kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}

# Writer options producing files the reader above reads back unchanged.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


# Tables whose text can hold line breaks (free-text review comments).  Their
# files must be parsed whole; every other table is read line by line, which
# lets Spark split a large file across many tasks.  A quoted line break in a
# table read line by line fails the load (FAILFAST) instead of splitting a row.
MULTI_LINE_TABLES = frozenset({"order_reviews"})


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   multi_line: bool = True) -> DataFrame:
    """Read headed CSV with a declared schema; the header never becomes a row."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
            .schema(schema).csv(path))


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True,
                      sampling_ratio: float = 1.0) -> DataFrame:
    """Read headed CSV and infer column types from the data.

    Inference costs one extra pass over the sampled rows.  Integral columns
    that fit come back as 32-bit integers, decimals as doubles.  Text that
    merely looks numeric (zip prefixes) loses its leading zeros, so declared
    schemas are the default everywhere else.
    """
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "mode"}
    return (spark.read.options(**options).option("multiLine", str(multi_line).lower())
            .option("inferSchema", "true").option("samplingRatio", str(sampling_ratio))
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .csv(path))


def read_seed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Load a small UTF-8 lookup file (the state seed by default), header skipped.

    Seeds are tiny and fixed in size, so joins broadcast them behind the
    usual size check.
    """
    return read_csv_typed(spark, path, schema or RAW_SCHEMAS["states"], multi_line=False)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV (one file per partition) that the readers load unchanged."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def load_raw(spark: SparkSession, files: Mapping[str, str], dest_dir: str,
             schemas: Mapping[str, StructType] | None = None,
             multi_line: Mapping[str, bool] | None = None) -> dict[str, DataFrame]:
    """Load each named CSV file into its own Parquet table under ``dest_dir``.

    ``files`` maps table name to CSV path.  Schemas default to the declared
    raw schemas; only tables in :data:`MULTI_LINE_TABLES` (or marked in
    ``multi_line``) are parsed as multi-line files.  Every table is written
    with a whole overwrite, so a rerun after a stop gives the same tables.
    Returns the stored tables by name.
    """
    schemas = {**RAW_SCHEMAS, **(schemas or {})}
    loaded = {}
    for name, path in files.items():
        lines = (multi_line or {}).get(name, name in MULTI_LINE_TABLES)
        df = read_csv_typed(spark, path, schemas[name], multi_line=lines)
        loaded[name] = overwrite_table(df, f"{dest_dir.rstrip('/')}/{name}")
    return loaded
