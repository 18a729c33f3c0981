"""Passages that an earlier document already holds, removed word by word.

Every run of ``size`` consecutive words of a document has a fingerprint.  The
fingerprints are dealt out by value, packed into a few large rows, so that all
places of a passage meet in one group whatever documents they are in.  A group
keeps the least document of each fingerprint and tells all others which of
their runs to drop; what it tells is packed by parts of the documents.  The groups are sized by the corpus, not by a passage: a
passage that a third of all documents share still costs one value in each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.llm.words import SPACED, covered, mix, slices, split_words
from feira.sources.tables import table_path

# Characters of text whose fingerprints meet in one group, about.
GROUP_CHARS = 16 << 20

_BYTES = 7  # bytes of a fingerprint that are sent; the group stands for the first ones
_MASK = np.uint64((1 << 8 * _BYTES) - 1)


def _windows(texts: pa.Array, size: int) -> tuple:
    """Words of each text, the first word of every run, and the run's fingerprint."""
    words = split_words(texts, SPACED)
    prints, whole = words.ngrams(size)
    starts = np.flatnonzero(whole)
    return words, starts, prints[starts]


def _dealt(batches: Iterator[pa.RecordBatch], size: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of many documents, one row for each group that gets some."""
    for batch in slices(batches, "text"):
        words, starts, prints = _windows(batch.column("text"), size)
        group = (prints >> np.uint64(48)).astype(np.uint16) >> np.uint16(16 - bits) if bits else np.zeros(
            len(prints), dtype=np.uint16)
        order = np.argsort(group, kind="stable")
        group, prints, text_of = group[order], prints[order], words.text_of[starts][order]
        ids = batch.column("id").to_numpy()
        rows = []
        edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]]) if len(group) else []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            first = np.concatenate([[0], np.flatnonzero(np.diff(text_of[a:b])) + 1])
            packed = prints[a:b].view(np.uint8).reshape(-1, 8)[:, :_BYTES]
            rows.append((int(group[a]), ids[text_of[a:b][first]].tobytes(),
                         np.diff(np.append(first, b - a)).astype(np.int32).tobytes(), packed.tobytes()))
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), *(pa.array(x, pa.binary()) for x in columns[1:])],
            names=["group", "ids", "counts", "prints"])


def _later(table: pa.Table, parts: int) -> pa.Table:
    """Fingerprints that documents share with a lesser one, one row for each part of the documents."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)

    packed = joined("prints", np.uint8).reshape(-1, _BYTES)
    prints = np.zeros((len(packed), 8), dtype=np.uint8)
    prints[:, :_BYTES] = packed
    prints = prints.view(np.uint64)[:, 0]
    ids = np.repeat(joined("ids", np.int64), joined("counts", np.int32))
    order = np.argsort(prints)
    prints, ids = prints[order], ids[order]
    new = np.ones(len(prints), dtype=bool)
    new[1:] = prints[1:] != prints[:-1]
    first = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(ids, first), np.diff(np.append(first, len(ids))))
    later = ids > least
    prints, ids = prints[later], ids[later]
    part = ids % parts
    order = np.argsort(part, kind="stable")
    prints, ids, part = prints[order], ids[order], part[order]
    edges = np.searchsorted(part, numbers := np.unique(part)).tolist()
    ends = [*edges[1:], len(part)]
    return pa.table({
        "part": pa.array(numbers, pa.int64()),
        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(edges, ends, strict=True)], pa.binary()),
        "prints": pa.array([prints[a:b].tobytes() for a, b in zip(edges, ends, strict=True)], pa.binary())})


def _keyed(prints: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One value for each pair of fingerprint and document."""
    return mix(prints + ids.view(np.uint64) * np.uint64(0x632BE59BD9B4E019))


def _remove(batch: pa.RecordBatch, text: str, known: np.ndarray, size: int) -> list:
    """Number of words and of removed words, and the other words of each text."""
    words, starts, prints = _windows(batch.column(text), size)
    id_of = batch.column("_id").fill_null(0).to_numpy()[words.text_of[starts]]
    has_id = batch.column("_id").is_valid().to_numpy(zero_copy_only=False)[words.text_of[starts]]
    found = np.isin(_keyed(prints & _MASK, id_of), known) & has_id
    removed = covered(starts[found], size, len(words.starts))
    kept = np.flatnonzero(~removed)
    # Bytes of the kept words one after another, each followed by a space.
    length = words.ends[kept] - words.starts[kept] + 1
    ends = np.cumsum(length)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts[kept] - (ends - length), length)
    out = np.append(words.data, np.uint8(32))[places]
    out[ends - 1] = 32
    at = np.concatenate([[0], ends])[np.searchsorted(kept, words.first)]
    whole = out.tobytes()
    texts = [whole[a:max(a, b - 1)] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
    dropped = np.concatenate([[0], np.cumsum(removed)])[words.first]
    return [pa.array(words.counts), pa.array(np.diff(dropped)), pa.array(texts, pa.binary()).cast(pa.string())]


def remove_repeated_passages(documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                             size: int = 13) -> DataFrame:
    """Documents without the passages of ``size`` or more words that a lesser document holds.

    A word goes if it lies in a run of ``size`` words that also occurs in a
    document with a smaller key.  Runs are those of the given texts, not of
    what is left of them.  Words are parted by white space.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the other words, parted
    by single spaces); columns that already bear these names are replaced.  A
    null text is empty.  A document without a key loses nothing, and documents
    with equal keys take nothing from each other.  Keys are whole numbers.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where(
        F.col("id").isNotNull())
    chars = documents.agg(F.sum(F.length(text).cast("long"))).first()[0] or 0
    bits = min(16, max(0, int(np.ceil(np.log2(max(chars, 1) / GROUP_CHARS)))))
    parts = (1 << bits) + 1
    dealt = texts.mapInArrow(lambda batches: _dealt(batches, size, bits),
                             "group int, ids binary, counts binary, prints binary")
    later = dealt.groupBy("group").applyInArrow(
        lambda table: _later(table, parts), "part long, ids binary, prints binary")
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
              T.StructField("kept_text", T.StringType())]
    given = documents.drop(*(f.name for f in fields))
    number = F.col(key).cast("long")
    placed = given.select("*", number.alias("_id"), F.pmod(
        F.coalesce(number, F.xxhash64(text)), F.lit(parts)).alias("_part"))

    columns = given.columns
    names = [*columns, *(f.name for f in fields)]

    def remove(rows: pa.Table, shared: pa.Table) -> pa.Table:
        prints, ids = (np.frombuffer(b"".join(shared.column(x).to_pylist()), dtype=kind)
                       for x, kind in (("prints", np.uint64), ("ids", np.int64)))
        known = np.sort(_keyed(prints, ids))
        made = [pa.Table.from_arrays(
            [*(batch.column(x) for x in columns), *_remove(batch, text, known, size)], names=names)
            for batch in slices(iter(rows.to_batches()), text)]
        return pa.concat_tables(made)

    return placed.groupBy("_part").cogroup(later.groupBy("part")).applyInArrow(
        remove, T.StructType([*given.schema.fields, *fields]))


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document remains without passages of earlier ones, and a digest of it."""
    documents = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
