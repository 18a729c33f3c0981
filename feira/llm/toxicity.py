"""Toxicity scores learnt from confirmed toxic texts and unlabelled text.

Nobody has marked the unlabelled texts as harmless, and some are toxic.  The
classifier therefore minimises the non-negative positive-unlabelled risk: the
loss of calling unlabelled text harmless, less the part of it that the toxic
share of that text (the class prior) causes, kept from falling below zero.

A text is described by the words and word beginnings that occur in it, so
inflected forms of a toxic word count as well as the word itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.llm.words import ALPHANUMERIC, Words, mix, slices, split_words, with_columns
from feira.sources.tables import table_path

# Texts the classifier is fitted on: toxic ones and unlabelled ones, at most about so many.
SAMPLE_TOXIC = 6_000
SAMPLE_UNLABELLED = 12_000

_SPACE = 1 << 20  # hashed features
_SELECTED = 1024  # features that get a weight
_STEMS = (3, 4, 5, 6)  # lengths of word beginnings, in bytes


@dataclass
class ToxicityModel:
    """Weight of each hashed feature (most are 0) and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, ALPHANUMERIC, lower=True)
        sums = np.full(len(texts), self.bias)
        docs, features = _present(words, self.weights != 0)
        np.add.at(sums, docs, self.weights[features])
        return 1 / (1 + np.exp(-np.clip(sums, -50, 50)))


def _present(words: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each feature of each text once: numbers of texts and features."""
    text_of = words.text_of
    size = words.ends - words.starts
    data = np.concatenate([words.data, np.zeros(8, dtype=np.uint8)])
    stem = np.zeros(len(size), dtype=np.uint64)
    found = []

    def add(hashes: np.ndarray, which: np.ndarray | slice) -> None:
        features = (hashes & np.uint64(_SPACE - 1)).astype(np.int64)
        docs = text_of[which]
        if wanted is not None:
            features, docs = features[(use := wanted[features])], docs[use]
        found.append(docs * _SPACE + features)

    add(words.hashes, slice(None))
    for k in range(max(_STEMS)):
        stem = stem * np.uint64(256) + data[words.starts + k]
        if k + 1 in _STEMS:
            whole = size > k
            add(mix(stem[whole] + np.uint64(k)), whole)
    both = np.unique(np.concatenate(found))
    return both // _SPACE, both % _SPACE


def _fit(rows: list[tuple[bool, np.ndarray]], prior: float, steps: int = 400) -> ToxicityModel:
    """Fit the weights on the features of the sampled texts."""
    toxic = np.array([x for x, _ in rows], dtype=bool)
    n, m = int(toxic.sum()), int((~toxic).sum())
    weights = np.zeros(_SPACE)
    if not n or not m:
        return ToxicityModel(weights, -20.0)
    count = np.zeros((2, _SPACE))
    for is_toxic, features in rows:
        count[int(is_toxic), features] += 1
    p, u = count[1] / n, count[0] / m
    # How far the share among toxic texts exceeds what the unlabelled ones suggest.
    excess = (p - u) / np.sqrt((u + 1 / m) * (1 / n + 1 / m))
    excess[(count[1] < 3) | (p < 2 * u)] = 0
    chosen = np.sort(np.argsort(-excess, kind="stable")[:_SELECTED])
    chosen = chosen[excess[chosen] > 5]
    column = np.full(_SPACE, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(rows), len(chosen) + 1), dtype=np.float32)
    x[:, -1] = 1
    for i, (_, features) in enumerate(rows):
        x[i, (at := column[features])[at >= 0]] = 1
    xp, xu = x[toxic], x[~toxic]
    w = np.zeros(x.shape[1], dtype=np.float32)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        fp, fu = xp @ w, xu @ w
        sp, su = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        harmless = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        of_harmless = xu.T @ su / m - prior * (xp.T @ sp) / n
        # A negative estimate means overfitting: step back along it alone.
        slope = prior * (xp.T @ (sp - 1)) / n + of_harmless if harmless >= 0 else -of_harmless
        slope[:-1] += 1e-4 * w[:-1]
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights[chosen] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def fit_toxicity(sample: DataFrame, prior: float, *, text: str = "text",
                 toxic: str = "toxic") -> ToxicityModel:
    """Fit a classifier on a bounded sample of texts.

    ``toxic`` is true for confirmed toxic texts and false for unlabelled ones;
    ``prior`` is the share of toxic texts among the unlabelled.  The sample is
    gathered in one task.  Without toxic or without unlabelled texts, every
    text gets a score near 0.  A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            docs, features = _present(words)
            ends = np.searchsorted(docs, np.arange(1, batch.num_rows))
            parts = np.split(features.astype(np.int32), ends)
            rows += zip(batch.column("toxic").to_pylist(), parts, strict=True)
        model = _fit(rows, min(max(prior, 1e-4), 0.9))
        used = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_pydict({
            "features": [used.tolist()], "weights": [model.weights[used].tolist()],
            "bias": [model.bias]}, schema=pa.schema([
                ("features", pa.list_(pa.int64())), ("weights", pa.list_(pa.float64())),
                ("bias", pa.float64())]))

    rows = sample.select(F.col(text).alias("text"), F.coalesce(
        F.col(toxic), F.lit(False)).alias("toxic"))
    made = rows.repartition(1).mapInArrow(
        run, "features array<bigint>, weights array<double>, bias double").first()
    weights = np.zeros(_SPACE)
    weights[made.features] = made.weights
    return ToxicityModel(weights, made.bias)


def _part(key: str, salt: int) -> Column:
    """A number from 0 to 1 for each key, the same in every run."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(1 << 30)) / (1 << 30)


def labelled_sample(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id",
                    text: str = "text", sample_toxic: int = SAMPLE_TOXIC,
                    sample_unlabelled: int = SAMPLE_UNLABELLED) -> tuple[DataFrame, float]:
    """Toxic and unlabelled texts to learn from, and the toxic share of the labelled documents.

    Both kinds are drawn by a hash of their key, about ``sample_toxic`` and
    ``sample_unlabelled`` of them, or all if there are fewer.  Labels other
    than 0 and 1 are ignored.  The labelled documents should be a fair sample of
    all: a share far above the true one makes harmless texts look toxic.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull())
    toxic = known.where(F.col("toxic") == 1).select(key).distinct()
    shares = known.agg(F.avg("toxic").alias("share"), F.sum("toxic").alias("n")).first()
    size = documents.count()
    drawn = toxic.where(_part(key, 1) < sample_toxic / max(shares.n or 0, 1))
    marked = documents.select(key, text).join(
        F.broadcast(drawn.withColumn("_drawn", F.lit(True))), key, "left")
    is_toxic = F.coalesce("_drawn", F.lit(False))
    unlabelled = _part(key, 2) < sample_unlabelled / max(size, 1)
    # A drawn toxic text may also stand among the unlabelled ones, as toxic texts do.
    kinds = F.explode(F.array_compact(F.array(F.when(is_toxic, True), F.when(unlabelled, False))))
    return marked.where(is_toxic | unlabelled).select(text, kinds.alias("toxic")), (
        shares.share or 0.0)


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, text: str = "text",
                   score: str = "toxicity") -> DataFrame:
    """Documents with the probability that they are toxic; null and empty texts get the least one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return with_columns(documents, text, [T.StructField(score, T.DoubleType())],
                        lambda batch: [shared.value.scores(batch.column(text))])


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents whose score stays below ``threshold``, with their own columns."""
    model = fit_toxicity(*labelled_sample(documents, labels))
    scored = score_toxicity(documents, model, score="_toxicity")
    return scored.where(F.col("_toxicity") < threshold).select(*documents.columns)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without a fifth of them, which is held out."""
    documents = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(source_dir, "labels")).select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(*labelled_sample(documents.where(~held_out), labels.where(~held_out)))
    return score_toxicity(documents, model, score="score").select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
