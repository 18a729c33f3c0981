"""Finding benchmark passages in documents by winnowed fingerprints.

Of every ``window - gram + 1`` consecutive word grams the one with the least
hash is kept, in documents and benchmark items alike.  Two texts that share
``window`` words therefore share a kept gram at the same place of the shared
words.  Around equal fingerprints every window is compared as a whole.  Each
distinct window of the benchmark is stored once, with the items that hold it,
so repetitive texts cost no more than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.llm.words import ALPHANUMERIC, Words, covered, roll, span_fits, split_words, with_columns
from feira.session import materialize_once
from feira.sources.tables import table_path

# Benchmark text that is sent to every worker at a time.
BLOCK_BYTES = 16 << 20
# Blocks that documents pass in one stage; workers hold no more of them at once.
STAGE_BLOCKS = 4

_PAIRS = 1 << 22  # pairs of a text and an item that are listed at a time


@dataclass
class _Passages:
    """Distinct passages of one length, by ascending hash, and the items that hold each."""

    hashes: np.ndarray
    first: np.ndarray
    items: np.ndarray

    @classmethod
    def gather(cls, hashes: np.ndarray, items: np.ndarray) -> _Passages:
        order = np.lexsort((items, hashes))
        hashes, items = hashes[order], items[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (items[1:] != items[:-1])
        distinct, first = np.unique(hashes[new], return_index=True)
        return cls(distinct, np.append(first, new.sum()), items[new])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are those of passages, and the number of the passage of each of these."""
        at = np.searchsorted(self.hashes, hashes)
        found = np.flatnonzero(at < len(self.hashes))
        found = found[self.hashes[at[found]] == hashes[found]]
        return found, at[found]


@dataclass
class _Index:
    """Fingerprints and passages of one block of benchmark items; ``passages`` has them by length."""

    ids: np.ndarray
    prints: np.ndarray
    passages: dict[int, _Passages]


def winnow(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are the first least one of some window."""
    grams = roll(words.hashes, gram)
    whole = span_fits(words.first, window)
    size = len(grams) - (window - gram)
    if size <= 0 or not whole.any():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    least = grams[:size].copy()
    for k in range(1, window - gram + 1):
        np.minimum(least, grams[k:k + size], out=least)
    open_, chosen = whole[:size].copy(), np.zeros(len(grams), dtype=bool)
    for k in range(window - gram + 1):
        here = open_ & (grams[k:k + size] == least)
        chosen[k:k + size] |= here
        open_ &= ~here
    places = np.flatnonzero(chosen)
    return places, grams[places]


def _index(rows: pa.Table, window: int, gram: int) -> _Index:
    texts = rows.column("text").combine_chunks()
    words = split_words(texts, ALPHANUMERIC, lower=True)
    hashes, whole = words.ngrams(window)
    passages = {window: _Passages.gather(hashes[whole], words.text_of[whole])}
    for n in np.unique(words.counts[(words.counts > 0) & (words.counts < window)]).tolist():
        items = np.flatnonzero(words.counts == n)
        passages[n] = _Passages.gather(roll(words.hashes, n)[words.first[items]], items)
    return _Index(np.array(rows.column("id").to_pylist(), dtype=object),
                  np.unique(winnow(words, window, gram)[1]), passages)


def _hits(words: Words, index: _Index, window: int,
          gram: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """First words, length and numbers of the passages found."""
    for n, passages in index.passages.items():
        hashes, whole = words.ngrams(n)
        if n == window:
            places, prints = winnow(words, window, gram)
            places = places[np.isin(prints, index.prints)]
            near = np.zeros(len(whole), dtype=bool)
            for k in range(window - gram + 1):
                near[places[places >= k] - k] = True
            whole = whole & near
        at = np.flatnonzero(whole)
        found, numbers = passages.find(hashes[at])
        yield at[found], n, numbers


def _holders(texts: np.ndarray, numbers: np.ndarray, passages: _Passages) -> Iterator[tuple[int, int]]:
    """Every text with every item that holds one of its passages, some of them more than once."""
    texts, numbers = np.unique(np.stack([texts, numbers]), axis=1)
    counts = passages.first[numbers + 1] - passages.first[numbers]
    ends = np.cumsum(counts)
    at = 0
    while at < len(texts):
        before = ends[at] - counts[at]
        to = max(at + 1, int(np.searchsorted(ends, before + _PAIRS, side="right")))
        n = counts[at:to]
        places = np.arange(n.sum()) + np.repeat(passages.first[numbers[at:to]] - (np.cumsum(n) - n), n)
        both = np.repeat(texts[at:to].astype(np.int64) << 32, n) | passages.items[places]
        for x in np.unique(both).tolist():
            yield x >> 32, x & 0xFFFFFFFF
        at = to


def mark_benchmark_words(documents: DataFrame, benchmark: DataFrame, *, text: str = "text",
                         item_id: str = "item_id", item_text: str = "text", window: int = 10,
                         gram: int = 5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with the words that benchmark passages cover.

    Words are lower-case runs of letters and digits.  A passage is any
    ``window`` consecutive words of an item, or the whole of a shorter item.
    Adds ``n_words``, ``benchmark_spans`` (first word and the word after the
    last, for each unbroken stretch) and ``benchmark_items`` (ids, each once).

    The benchmark goes to the workers in blocks of at most about
    ``block_bytes`` of text (one item at least).  Documents pass a few blocks in
    one stage and are stored before the next few, so workers hold a bounded part
    of the benchmark and nothing is shuffled.

    A null or empty text has no words and no spans; items without words match
    nothing; a repeated item counts once and an item without an id covers
    words but is not listed.  Columns of the documents that bear the names of
    the added ones are replaced.
    """
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where(
        F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    id_type = benchmark.schema[item_id].dataType
    out = documents.drop("n_words", "benchmark_spans", "benchmark_items")
    span = T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])
    fields = [T.StructField("n_words", T.LongType()),
              T.StructField("benchmark_spans", T.ArrayType(span)),
              T.StructField("benchmark_items", T.ArrayType(id_type))]
    for block in range(blocks):
        if block and block % STAGE_BLOCKS == 0:
            out = materialize_once(out)
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        shared = documents.sparkSession.sparkContext.broadcast(
            _index(part.toArrow(), window, gram))

        def compute(batch: pa.RecordBatch, shared=shared, later: bool = block > 0) -> list:
            return _mark(batch, text, shared.value, window, gram, later)

        out = with_columns(out, text, fields, compute)
    return out


def _mark(batch: pa.RecordBatch, text: str, index: _Index, window: int, gram: int,
          later: bool) -> list:
    """Word counts, spans and items of each text, on top of what an earlier block has found."""
    words = split_words(batch.column(text), ALPHANUMERIC, lower=True)
    hit = np.zeros(len(words.hashes), dtype=bool)
    items: dict[int, set] = {}
    if later:
        for i, (spans, ids) in enumerate(zip(batch.column("benchmark_spans").to_pylist(),
                                             batch.column("benchmark_items").to_pylist(),
                                             strict=True)):
            for span in spans:
                hit[words.first[i] + span["first"]:words.first[i] + span["end"]] = True
            if ids:
                items[i] = set(ids)
    text_of = words.text_of
    for starts, length, numbers in _hits(words, index, window, gram):
        if len(starts):
            hit |= covered(starts, length, len(hit))
            for i, item in _holders(text_of[starts], numbers, index.passages[length]):
                items.setdefault(i, set()).add(index.ids[item])
    # A stretch ends where the next word is not hit or belongs to another text.
    edge = np.zeros(len(hit) + 1, dtype=bool)
    edge[words.first] = True
    before = np.concatenate([[False], hit])[:-1]
    after = np.concatenate([hit, [False]])[1:]
    opens = np.flatnonzero(hit & (~before | edge[:-1]))
    ends = np.flatnonzero(hit & (~after | edge[1:])) + 1
    spans: list[list] = [[] for _ in range(batch.num_rows)]
    for i, a, b in zip(text_of[opens].tolist(), opens.tolist(), ends.tolist(), strict=True):
        spans[i].append({"first": a - int(words.first[i]), "end": b - int(words.first[i])})
    listed = [sorted(x for x in items.get(i, ()) if x is not None) for i in range(batch.num_rows)]
    return [words.counts, spans, listed]


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Documents in which no benchmark passage occurs, with their own columns."""
    marked = mark_benchmark_words(documents, benchmark, **options)
    return marked.where(F.size("benchmark_spans") == 0).select(*documents.columns)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that benchmark passages of ten words cover, and a digest of the items."""
    documents = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(source_dir, "benchmark"))
    marked = mark_benchmark_words(documents, benchmark)
    hit = F.aggregate("benchmark_spans", F.lit(0).cast("long"),
                      lambda total, x: total + x["end"] - x["first"])
    ids = F.array_sort(F.transform("benchmark_items", lambda x: x.cast("string")))
    return marked.select(
        "doc_id", "n_words", hit.alias("n_hit"),
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
