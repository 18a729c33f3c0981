"""Mixing the sources of a corpus to target weights by Poisson replication.

Every document is repeated a random number of times.  The number follows a
Poisson distribution whose mean is the rate at which its source must be
repeated for the mix to have the target weights.  It is read off the inverse
distribution at a value hashed from the document, so a rerun repeats the same
documents, and no task needs to know what another one draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.session import materialize_once
from feira.sources.tables import table_path

# Sources whose rates may be sent to every executor; rates of more are joined by shuffling.
BROADCAST_SOURCES = 100_000
# A larger mean is the sum of several draws of at most this mean each.
_MEAN = 8.0
_STEPS = 40  # more repeats than this have a chance below 1e-15 at that mean


def _distribution(mean: Column) -> Column:
    """Chance of at most 0, 1, 2, ... repeats."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(x: Column, k: Column) -> Column:
        p = x["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(
            x["sums"], F.array(F.element_at(x["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), start, step)["sums"]


def source_rates(documents: DataFrame, weights: DataFrame | None, *, source: str, text: str,
                 temperature: float) -> DataFrame:
    """How often each source must be repeated, on average, to reach its target weight.

    ``weights`` has the columns ``source`` and ``weight``; sources that it
    leaves out get none.  Without it the target is each source's share of all
    characters to the power ``temperature``, which lifts small sources.  The
    mix is as large as the corpus.
    """
    sizes = materialize_once(documents.groupBy(F.col(source).alias("_source")).agg(
        F.sum(F.length(F.coalesce(text, F.lit(""))) + 1).cast("double").alias("size")))
    if weights is None:
        target = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        wanted = weights.select(F.col("source").alias("_wanted"), F.col("weight").cast("double"))
        target = sizes.join(wanted, F.col("_source").eqNullSafe(F.col("_wanted"))).drop("_wanted")
    size = sizes.agg(F.sum("size")).first()[0] or 0.0
    weight = target.agg(F.sum("weight")).first()[0] or 1.0
    return target.select("_source", (F.col("weight") / weight * size / F.col("size")).alias("_rate"))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, *, source: str = "source",
                key: str = "doc_id", text: str = "text", temperature: float = 0.7,
                seed: int = 0) -> DataFrame:
    """Documents repeated to the target weights of their sources, in random order.

    Adds ``copy``, which numbers the repeats of a document from 1; a column of
    that name is replaced.  A null source is a source of its own.  Rows that
    agree in key and text are repeated equally often.  An empty table gives an
    empty mix.
    """
    rates = materialize_once(source_rates(
        documents, weights, source=source, text=text, temperature=temperature).select(
        "_source", F.greatest(F.ceil(F.col("_rate") / _MEAN), F.lit(1)).cast("int").alias("_draws"),
        F.col("_rate")).withColumn("_sums", _distribution(F.col("_rate") / F.col("_draws"))))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    identity = F.xxhash64(F.col(key), F.col(text), F.lit(seed))

    def draw(total: Column, k: Column) -> Column:
        chance = F.pmod(F.xxhash64(identity, k), F.lit(1 << 52)) / float(1 << 52)
        return total + F.size(F.filter("_sums", lambda x: x <= chance))

    times = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), draw)
    columns = [documents[c] for c in documents.columns if c != "copy"]
    repeated = documents.join(rates, documents[source].eqNullSafe(rates["_source"])).select(
        *columns, identity.alias("_identity"), times.alias("_times")).where("_times > 0").select(
        *columns, "_identity", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("copy"))
    place = F.xxhash64("_identity", "copy", F.lit(seed + 1))
    return repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions(
        F.xxhash64("_place")).drop("_place", "_identity")


def mixed_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents mixed so that small sources weigh more than their size."""
    return mix_sources(spark.read.parquet(table_path(source_dir, "documents")))
