"""Near-duplicate documents by 64-bit fingerprints (SimHash), joined with themselves along a binary trie.

Each bit of a fingerprint says what most word shingles of a text have there, so
like texts differ in few bits.  The exact search for pairs that differ in few
bits works in two steps.

1. Spark deals out the fingerprints.  Two that differ in at most ``d`` bits
   agree on one of ``d + 1`` parts, so each fingerprint goes to one group for each
   part.  A group too large for a task is dealt out again by further bits in the
   same way.  Groups shrink whatever the data are like: fingerprints are
   distinct, and few distinct ones agree on most bits.
2. A task joins each of its groups with itself.  Sorted fingerprints are a binary
   trie, and a node is a range of them.  Pairs of nodes go down together from bit
   to bit and add up the bits in which they differ; a pair that exceeds ``d`` is
   left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.llm.components import connected_components
from feira.llm.words import SPACED, Words, joined_words, span_fits, split_words, with_columns
from feira.session import materialize_once
from feira.sources.tables import table_path

SEED = 42
GROUP = 1 << 15  # fingerprints that one task joins with themselves at a time
PAIRS = 1 << 17  # pairs of nodes that go down together
_TOP = np.uint64(1 << 63)


def fingerprints(words: Words, size: int) -> np.ndarray:
    """Fingerprint of the ``size``-word shingles of each text, 0 for a text without words."""
    data, starts, ends = joined_words(words)
    last = np.minimum(np.arange(len(starts)) + size, np.repeat(words.first[1:], words.counts)) - 1
    heads = words.first[:-1][words.counts > 0]
    use = span_fits(words.first, size)
    use[heads] = True  # of a text with fewer words, all make one shingle
    hashed, seed = xxhash.xxh64_intdigest, SEED
    values = np.fromiter((hashed(data[a:b], seed) for a, b in zip(
        starts[use].tolist(), ends[last[use]].tolist(), strict=True)), dtype=np.uint64, count=int(use.sum()))
    out = np.zeros(len(words.counts), dtype=np.uint64)
    if len(heads):
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)
        first = (np.cumsum(use) - 1)[heads]
        ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
        most = 2 * ones > np.diff(np.append(first, len(values)))[:, None]
        out[words.counts > 0] = np.packbits(most, axis=1).view(np.uint64)[:, 0]
    return out


def _tie(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of all members after the members ``a`` are linked with the members ``b``."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != (up := root[root])).any():
            root = up
    return root


def _counts(marks: np.ndarray) -> np.ndarray:
    """How many of the marks before each place are set."""
    return np.concatenate([[0], np.cumsum(marks)]).astype(np.int32)


def trie_self_join(values: np.ndarray, first: np.ndarray, distance: int) -> np.ndarray:
    """For each value the number of the first one it is linked with, directly or through others.

    ``values`` are distinct and ascending within groups, which begin at ``first``.
    Values of a group that differ in at most ``distance`` bits are linked.
    """
    root, linked = np.arange(len(values), dtype=np.int32), False
    ends = np.append(first[1:], len(values))
    groups = ends - first > 1
    # Pairs of nodes: range of the one, range of the other, bits in which they differ.
    start = np.stack([first[groups], ends[groups], first[groups], ends[groups], 0 * first[groups]]).astype(np.int32)
    waiting = [(63, start)]
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > PAIRS:
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        if linked:  # nothing is left to find between values that are linked already
            changes = _counts(root[1:] != root[:-1])
            a, b, c, d, _ = pairs
            pairs = pairs[:, (changes[a] != changes[b - 1]) | (changes[c] != changes[d - 1]) | (root[a] != root[c])]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(values[a] ^ values[b]) <= distance
        if near.any():
            root, linked = _tie(root, a[near], b[near]), True
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        zeros = _counts(values & np.uint64(1 << bit) == 0)
        a, b, c, d, used = pairs
        middle, other = a + zeros[b] - zeros[a], c + zeros[d] - zeros[c]
        low, high, itself = (a < middle) & (c < other), (middle < b) & (other < d), a == c
        across = (a < middle) & (other < d) & (used < distance)
        back = (middle < b) & (c < other) & (used < distance) & ~itself  # halves of one node meet once
        low &= ~itself | (middle - a > 1)
        high &= ~itself | (b - middle > 1)
        waiting.append((bit - 1, np.concatenate([
            np.stack([x[keep] for x in node]) for keep, node in (
                (low, (a, middle, c, other, used)), (high, (middle, b, other, d, used)),
                (across, (a, middle, other, d, used + 1)), (back, (middle, b, c, other, used + 1)))], axis=1)))
    return root


def _joined(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within whole groups; rows come sorted by group and fingerprint."""
    held: list[pa.RecordBatch] = []

    def close(rows: pa.Table) -> pa.RecordBatch:
        mask, fixed, value, node = (rows.column(x).to_numpy() for x in ("mask", "fixed", "fingerprint", "node"))
        new = np.ones(len(mask), dtype=bool)
        new[1:] = (mask[1:] != mask[:-1]) | (fixed[1:] != fixed[:-1])
        # Sorted as signed numbers; with the top bit turned they ascend as unsigned ones too.
        root = trie_self_join(value.view(np.uint64) ^ _TOP, np.flatnonzero(new), distance)
        tied = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(x.num_rows for x in held) < GROUP:
            continue
        rows = pa.Table.from_batches(held)
        mask, fixed = (rows.column(x).to_numpy() for x in ("mask", "fixed"))
        cut = int(np.argmax((mask == mask[-1]) & (fixed == fixed[-1])))  # the last group may go on
        if cut:
            yield close(rows.slice(0, cut))
        held = rows.slice(cut).to_batches()
    if held:
        yield close(pa.Table.from_batches(held))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _further(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` equal shares of the other bits."""
    free = [k for k in range(64) if not mask >> k & 1]
    return [mask | sum(1 << k for k in free[i * len(free) // parts:(i + 1) * len(free) // parts])
            for i in range(parts)]


def _dealt(prints: DataFrame, distance: int) -> DataFrame:
    """Fingerprints in groups (``mask``, ``fixed``) of bounded size; near ones share at least one group.

    ``prints`` come with the mask 0: one group, in which no bits are fixed yet.
    """
    spark, masks = prints.sparkSession, [0]
    done, rest = None, prints
    while True:
        steps = [(m, x) for m in masks for x in _further(m, distance + 1)]
        masks = sorted({x for _, x in steps})
        table = spark.createDataFrame([(_signed(m), _signed(x)) for m, x in steps], "mask long, next long")
        placed = rest.join(F.broadcast(table), "mask").select(
            "fingerprint", "node", F.col("next").alias("mask"),
            F.col("fingerprint").bitwiseAND(F.col("next")).alias("fixed"))
        large = materialize_once(placed.groupBy("mask", "fixed").count().where(F.col("count") > GROUP))
        if large.isEmpty():
            return placed if done is None else done.unionByName(placed)
        fit = placed.join(large, ["mask", "fixed"], "left_anti")
        done = fit if done is None else done.unionByName(fit)
        rest = placed.join(large, ["mask", "fixed"], "left_semi").drop("fixed")


def linked_fingerprints(documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                        shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint of every document, and the group of documents with nearly equal ones.

    A bit of the ``fingerprint`` is 1 if it is 1 in more than half of the hashes
    of the text's shingles: ``shingle`` consecutive words (A-Z in lower case,
    split at white space), repeats included; of fewer words, all of them.
    Documents whose fingerprints differ in at most ``distance`` bits are linked.
    Returns one row for each row of ``documents``: its key, ``fingerprint`` (a
    signed 64-bit number) and ``component``, the least key it is linked with,
    directly or through others.

    Null, empty and blank texts have the fingerprint 0 and are linked like all
    others.  A document without a key has no component and links no others.
    Rows that repeat a key are documents of their own.  Keys are whole numbers.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = materialize_once(with_columns(
        texts, "text", [T.StructField("fingerprint", T.LongType())], lambda batch: [
            fingerprints(split_words(batch.column("text"), SPACED, lower=True), shingle).view(np.int64)]).drop("text"))
    prints = materialize_once(signed.where("id is not null").groupBy("fingerprint").agg(
        F.min("id").alias("node"), F.lit(0).cast("long").alias("mask")))
    links = materialize_once(_dealt(prints, distance).repartition("mask", "fixed").sortWithinPartitions(
        "mask", "fixed", "fingerprint").mapInArrow(lambda batches: _joined(batches, distance), "a long, b long"))
    of_print = prints.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component"))
    return signed.join(of_print, "fingerprint", "left").select(
        F.col("id").alias(key), "fingerprint", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document in hexadecimal digits, and its group."""
    documents = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return linked_fingerprints(documents).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))
