"""Training corpus from raw documents: filter, deduplicate, decontaminate and mix.

    python corpus_pipeline.py SOURCE_DIR TARGET_PATH

Each stage gets what the one before it kept, stored as Parquet, so a lost
executor or a restart never repeats an earlier stage.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.decontamination import drop_contaminated
from feira.llm.line_templates import drop_template_lines
from feira.llm.mixing import mix_sources
from feira.llm.near_duplicates import drop_near_duplicates
from feira.llm.toxicity import drop_toxic
from feira.session import build_session, storage_root
from feira.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones does not call toxic."""
    return drop_toxic(docs, spark.read.parquet(table_path(source_dir, "labels")))


def without_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines of recurring templates, with their new lengths."""
    cleaned = drop_template_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(table_path(source_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated to the target weights of their sources, in random order."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the stored corpus."""
    folder = f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).write.mode("overwrite").parquet(sys.argv[2])
