"""Log-likelihood of whole documents under a recurrent language model.

Word counts come from all training documents.  The network tells the most
frequent words apart and predicts when another word follows; which one it is
has the probability of its count.  Counts of frequent words go to every
worker, in a table of bounded size.  All other words are looked up by a join.

The network learns from every training document.  The documents are dealt into
a few turns.  In each turn every partition goes on from the same weights with
its own documents, and Spark averages the weights that the partitions reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.llm.recurrent import KNOWN, Network
from feira.llm.words import SPACED, mix, slices, span_sums, split_words
from feira.session import materialize_once
from feira.sources.tables import table_path

FREQUENT = 1 << 18  # words, at most, whose counts go to every worker
TURNS = 4  # times that the weights of all partitions are averaged
_PIECE = 4096  # weights that are averaged in one row
_GATHERED = 24 << 20  # bytes of text whose documents run side by side

_END = mix(np.array([0xE0D], dtype=np.uint64))[0]  # stands for the end of a text


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every text, each text closed by its end, and where each begins."""
    words = split_words(texts, SPACED, lower=True)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], _END)
    ends = np.zeros(len(out), dtype=bool)
    ends[first[1:] - 1] = True
    out[~ends] = words.hashes
    return out, first


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows without their text, with the tokens of many texts at a time."""
    rows, parts, starts, size, n = [], [], [], 0, 0
    for batch in slices(batches, "text"):
        tokens, first = _tokens(batch.column("text"))
        rows.append(batch.select([x for x in batch.schema.names if x != "text"]))
        parts.append(tokens)
        starts.append(first[:-1] + n)
        n += len(tokens)
        size += batch.column("text").nbytes
        if size >= _GATHERED:
            yield pa.concat_batches(rows), np.concatenate(parts), np.append(np.concatenate(starts), n)
            rows, parts, starts, size, n = [], [], [], 0, 0
    if rows:
        yield pa.concat_batches(rows), np.concatenate(parts), np.append(np.concatenate(starts), n)


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: ``word`` (a 64-bit hash) and ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _gathered(batches):
            words, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Counts of frequent words (sorted by hash), totals, and the network.

    ``number`` is the network's number of each frequent word; ``all_words`` and
    ``all_tokens`` are totals of the training text, ``other_words`` and
    ``other_tokens`` of the words that the network does not tell apart.
    """

    words: np.ndarray
    counts: np.ndarray
    number: np.ndarray
    all_words: int
    all_tokens: int
    other_words: int
    other_tokens: int
    network: Network

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token among the frequent words, and whether it is there."""
        if not len(self.words):
            return np.zeros(len(tokens), dtype=np.int64), np.zeros(len(tokens), dtype=bool)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return at, self.words[at] == tokens

    def numbers(self, tokens: np.ndarray) -> np.ndarray:
        at, known = self.find(tokens)
        return np.where(known, self.number[at], KNOWN) if len(self.words) else np.full(len(tokens), KNOWN)


def fit_language_model(documents: DataFrame, counts: DataFrame, *, key: str = "doc_id",
                       turns: int = TURNS) -> LanguageModel:
    """A language model of the training documents, given the counts of all their words.

    A hash of its key decides in which of the ``turns`` the network learns from
    a document; it learns from each once.  Without documents the network stays
    as it begins.
    """
    level = F.floor(F.log2("n") * 16).alias("level")
    levels = counts.groupBy(level).agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).orderBy(
        F.desc("level")).collect()  # some hundred rows: frequencies on a logarithmic scale
    total = sum(x.words for x in levels)
    least, held = 10**6, 0
    for x in levels:
        held += x.words
        if held > FREQUENT:
            break
        least = x.level
    table = counts.where(level >= least).toArrow()
    words = table.column("word").to_numpy().astype(np.int64).view(np.uint64)
    n = table.column("n").to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    top = np.lexsort((words, -n))[:KNOWN]
    number = np.full(len(words), KNOWN)
    number[top] = np.arange(len(top))
    tokens = sum(x.tokens for x in levels)
    model = LanguageModel(words, n, number, total, tokens, total - len(top), tokens - int(n[top].sum()), Network())
    model.network.start_from_counts(n[top], model.other_tokens)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    for turn in range(turns):
        part = documents.where(F.pmod(F.xxhash64(key, F.lit(5)), F.lit(turns)) == turn)
        # The steps grow smaller from turn to turn.
        model.network = _learn(part.select("text"), shared, model.network.w, 0.01 / (turn + 1))
    return model


def _learn(documents: DataFrame, shared: Broadcast, weights: dict[str, np.ndarray], rate: float) -> Network:
    """The mean of the networks that the partitions reach from ``weights``, by their numbers of tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = shared.value, 0
        network = Network({k: x.copy() for k, x in weights.items()})
        end = int(model.numbers(np.array([_END]))[0])
        for _, tokens, _ in _gathered(batches):
            network.fit(model.numbers(tokens), end, rate)
            total += len(tokens)
        if total:
            flat = np.concatenate([x.reshape(-1) for x in network.w.values()])
            pieces = np.resize(flat, (-(-len(flat) // _PIECE), _PIECE)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([
                pa.array(range(len(pieces)), pa.int64()), pa.array([float(total)] * len(pieces)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(pieces) + 1) * _PIECE, pa.int32()),
                                         pa.array(pieces.reshape(-1)))], names=["piece", "tokens", "weights"])

    reached = documents.mapInArrow(run, "piece long, tokens double, weights array<double>").groupBy("piece").agg(
        Summarizer.mean(array_to_vector("weights"), F.col("tokens")).alias("mean"))
    rows = reached.select("piece", vector_to_array("mean").alias("mean")).orderBy("piece").collect()
    if not rows:
        return Network(weights)
    flat, at, mean = np.concatenate([x["mean"] for x in rows]).astype(np.float32), 0, {}
    for k, x in weights.items():
        mean[k] = flat[at:at + x.size].reshape(x.shape)
        at += x.size
    return Network(mean)


def score_documents(documents: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Log-likelihood (base 10) of every whole text under the model and under word counts alone.

    Replaces ``text`` by ``n_tokens`` (words and the end), ``n_known`` (tokens
    that occur in the training text), ``base_score`` and ``score``.  A null
    text is empty: its only token is the end.  Repeated rows are scored each.
    Columns that bear the names of the added ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = ("text", "n_tokens", "n_known", "base_score", "score")
    own = F.struct(F.lit(True).alias("text"), *(x for x in documents.columns if x not in added)).alias("own")
    rows_only = documents.select(own, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        start = int(model.numbers(np.array([_END]))[0])
        for rows, tokens, first in _gathered(batches):
            at, known = model.find(tokens)
            number = model.numbers(tokens)
            logs = np.where(known, np.log10(model.counts[at] + 0.5), 0) if len(model.words) else np.zeros(len(tokens))
            rare = np.flatnonzero(~known)
            offsets = np.searchsorted(rare, first)
            yield pa.RecordBatch.from_arrays([
                *rows.columns, pa.array(np.diff(first)), pa.array(span_sums(known.astype(np.int64), first)),
                pa.array(span_sums(logs, first)), pa.array(span_sums(np.where(number == KNOWN, logs, 0.0), first)),
                pa.array(span_sums((number == KNOWN).astype(np.int64), first)),
                pa.array(model.network.score(number, first, start) / np.log(10)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[rare].view(np.int64)))],
                names=[*rows.schema.names, "n_tokens", "n_known", "logs", "other_logs", "n_other", "network", "rare"])

    schema = T.StructType([rows_only.schema["own"], *T.StructType.fromDDL(
        "n_tokens long, n_known long, logs double, other_logs double, n_other long, network double, "
        "rare array<long>").fields])
    read = materialize_once(rows_only.mapInArrow(run, schema)).withColumn("_row", F.monotonically_increasing_id())
    found = read.select("_row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("_row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"))

    def given(tokens: int, words: int) -> Column:
        return F.lit(float(np.log10(tokens + 0.5 * (words + 1))))

    rare = F.coalesce("rare_logs", F.lit(0.0))
    return read.join(found, "_row", "left").select(
        *(F.col("own")[x].alias(x) for x in documents.columns if x not in added),
        "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("logs") + rare - F.col("n_tokens") * given(model.all_tokens, model.all_words)).alias("base_score"),
        (F.col("network") + F.col("other_logs") + rare
         - F.col("n_other") * given(model.other_tokens, model.other_words)).alias("score"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-likelihood of every document; a fifth of them is held out from training."""
    documents = spark.read.parquet(table_path(source_dir, "documents")).select(
        "doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False)).alias("held_out"), "text")
    training = documents.where(~F.col("held_out"))
    counts = materialize_once(count_words(training))
    model = fit_language_model(training, counts)
    return score_documents(documents, model, counts).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.all_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
