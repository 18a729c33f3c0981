"""Reading stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.sources.schemas import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema.

    The declared schema fixes the types whatever the writer chose, and keeps
    the scan lazy: Catalyst prunes columns and pushes filters into the reader.
    """
    reader = spark.read.format(fmt)
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.load(table_path(base_dir, name))


def scan_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table by catalog name, or by path (anything with a ``/``)."""
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        return spark.table(name_or_path)
    return spark.read.format(fmt).load(name_or_path)


class Sources:
    """Lazily read raw tables of one source folder, each at most once per plan."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def items(self) -> DataFrame:
        return self["order_items"]

    @property
    def payments(self) -> DataFrame:
        return self["order_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self["order_reviews"]

    @property
    def customers(self) -> DataFrame:
        return self["shop_customers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def sellers(self) -> DataFrame:
        return self["sellers"]

    @property
    def geolocation(self) -> DataFrame:
        return self["geolocation"]

    @property
    def categories(self) -> DataFrame:
        return self["category_translation"]

    @property
    def states(self) -> DataFrame:
        return self["states"]
