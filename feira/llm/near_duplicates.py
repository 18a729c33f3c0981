"""Near-duplicate documents: fast similarity sketches, banding and exact comparison.

1. Each text becomes the set of its word shingles, and each set a sketch.  In
   every round all shingles are thrown into hashed places of the sketch, and a
   place keeps the least value of the first round that reached it.  Late
   rounds aim at one place each, so every place fills.
2. Documents with equal sets form a class; one of them stands for it.
3. Sketches that agree in all places of a band make their documents
   candidates.  Candidates are tied to the least of their band, never to each
   other, and tied documents form families.
4. The members of a family are compared on their full sets.  A large family is
   cut into blocks, and every two blocks meet in one group of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.components import connected_components
from feira.llm.words import SPACED, Words, mix, roll, slices, span_fits, split_words
from feira.session import materialize_once
from feira.sources.tables import table_path

# A pair of similarity 0.8 shares none of 45 bands once in a million times.
BANDS, ROWS = 45, 6
# Members of a family that are compared at a time, and about how many shingles
# they have together; groups hold two blocks.
BLOCK, BLOCK_SHINGLES = 1500, 2_000_000

_SET_BITS = np.uint64(16)  # bits of a shingle's hash that make room for the text's number


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text in ascending order, and where each text's begin.

    A text of fewer words than ``size``, but not none, has one shingle: all its words.
    """
    keep = span_fits(words.first, size)
    hashes = roll(words.hashes, size)
    counts = words.counts
    for n in range(1, size):
        short = words.first[:-1][counts == n]
        if len(short):
            hashes[short] = mix(roll(words.hashes, n)[short] + np.uint64(n))
            keep[short] = True
    text_of = words.text_of[keep].astype(np.uint64)
    both = np.sort((text_of << np.uint64(48)) | (hashes[keep] >> _SET_BITS))
    new = np.ones(len(both), dtype=bool)
    new[1:] = both[1:] != both[:-1]
    both = both[new]
    first = np.searchsorted(both, np.arange(len(words.first), dtype=np.uint64) << np.uint64(48))
    return both & np.uint64((1 << 48) - 1), first


def sketches(shingles: np.ndarray, first: np.ndarray, places: int) -> np.ndarray:
    """Fast similarity sketch of every set that is not empty (rows of empty sets mean nothing)."""
    sizes = np.diff(first)
    empty = np.uint64(2**64 - 1)
    out = np.full((len(sizes), places), empty)
    flat = out.reshape(-1)
    row = np.repeat(np.arange(len(sizes)), sizes)
    open_ = sizes > 0
    for k in range(2 * places):
        hashes = mix(shingles ^ mix(np.array([k + 1], dtype=np.uint64)))
        if k < places:
            place = ((hashes >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        else:
            place = k - places
        value = (np.uint64(k) << np.uint64(48)) | (hashes & np.uint64((1 << 48) - 1))
        np.minimum.at(flat, row * places + place, value)
        still = open_ & (out == empty).any(axis=1)
        if not still.any():
            break
        if still.sum() < 0.8 * open_.sum():
            stay = still[row]
            shingles, row, open_ = shingles[stay], row[stay], still
    return out


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size, digest and band keys of the shingle set of each text."""
    for batch in slices(batches, "text"):
        shingles, first = shingle_sets(split_words(batch.column("text"), SPACED, lower=True), size)
        some = np.diff(first) > 0
        sketch = sketches(shingles, first, BANDS * ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(some), BANDS))
        for k in range(ROWS):
            keys = mix(keys * np.uint64(31) + sketch[:, k::ROWS])
        digests = []
        for salt in (1, 2):
            sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
            np.cumsum(mix(shingles + np.uint64(salt << 50)), out=sums[1:])
            digests.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
        offsets = np.concatenate([[0], np.cumsum(some * BANDS)])
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(np.diff(first)), *(pa.array(x, mask=~some) for x in digests),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                     pa.array(keys[some].reshape(-1).view(np.int64)))],
            names=["id", "n_shingles", "digest_a", "digest_b", "bands"])


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number of the component of each set; sets of at least ``percent`` similarity are linked."""
    sizes = np.array([len(x) for x in sets])
    if len(sets) == 2:
        both = np.sort(np.concatenate(sets))
        common = int((both[1:] == both[:-1]).sum())
        return np.array([0, int(100 * common < percent * (sizes.sum() - common))])
    owner = np.repeat(np.arange(len(sets)), sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    holders, starts = owner[order], np.concatenate([[0], np.cumsum(np.bincount(codes))])
    first = np.concatenate([[0], np.cumsum(sizes)])
    component = np.full(len(sets), -1)
    for root in range(len(sets)):
        if component[root] >= 0:
            continue
        component[root] = root
        waiting = [root]
        while waiting:
            x = waiting.pop()
            own = codes[first[x]:first[x + 1]]
            n = starts[own + 1] - starts[own]
            at = np.arange(n.sum()) + np.repeat(starts[own] - (np.cumsum(n) - n), n)
            common = np.bincount(holders[at], minlength=len(sets))
            near = (component < 0) & (100 * common >= percent * (sizes + sizes[x] - common))
            component[near] = root
            waiting += np.flatnonzero(near).tolist()
    return component


def _compare(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Least id that each member of a group is linked with; rows come sorted by group."""
    group, ids, sets = None, [], []

    def close() -> tuple[list, list]:
        if len(ids) < 2:
            return list(ids), list(ids)
        component = _linked(sets, percent)
        least: dict = {}
        for x, c in zip(ids, component.tolist(), strict=True):
            least[c] = min(x, least.get(c, x))
        return list(ids), [least[c] for c in component.tolist()]

    for batch in slices(batches, "text"):
        shingles, first = shingle_sets(split_words(batch.column("text"), SPACED, lower=True), size)
        done: tuple[list, list] = [], []
        keys = zip(*(batch.column(x).to_pylist() for x in ("family", "low", "high")), strict=True)
        for i, (key, x) in enumerate(zip(keys, batch.column("id").to_pylist(), strict=True)):
            if key != group:
                for total, part in zip(done, close(), strict=True):
                    total += part
                group, ids, sets = key, [], []
            ids.append(x)
            sets.append(shingles[first[i]:first[i + 1]].copy())
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in done], names=["a", "b"])
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in close()], names=["a", "b"])


def near_duplicates(documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by nearly equal texts.

    Two documents are linked if their sets of ``shingle`` consecutive words
    (A-Z in lower case, split at white space) have a Jaccard similarity of at
    least ``percent`` hundredths.  Returns one row for each document: its key,
    ``n_shingles`` and ``component``, the least key it is linked with, directly
    or through others.

    A null, empty or blank text has no shingles and is linked with nothing; a
    document without a key keeps a null component.  Rows that repeat a key
    count as one document with several texts.  Keys are whole numbers.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = materialize_once(texts.mapInArrow(
        lambda batches: _signatures(batches, shingle),
        "id long, n_shingles long, digest_a long, digest_b long, bands array<long>"))
    classes = signed.where("digest_a is not null").groupBy("digest_a", "digest_b", "n_shingles").agg(
        F.min_by(F.struct("id", "bands"), "id").alias("x")).select(
        "digest_a", "digest_b", "n_shingles", F.col("x.id").alias("first"), "x.bands").where(
        "first is not null")
    bands = classes.select("first", F.explode("bands").alias("band"))
    tied = bands.groupBy("band").agg(F.min("first").alias("least"), F.max("first").alias("most"))
    ties = bands.join(tied.where("least < most"), "band").select(
        F.col("first").alias("a"), F.col("least").alias("b")).distinct()
    families = materialize_once(connected_components(ties).join(
        classes.select(F.col("first").alias("node"), "n_shingles"), "node"))
    links = materialize_once(_compared(texts, families, shingle, percent))
    # Only families of several blocks can have links that lie in different groups.
    split = links.where("parts > 1")
    whole = links.where("parts = 1").select(F.col("a").alias("node"), F.col("b").alias("component"))
    if not split.isEmpty():
        whole = whole.unionAll(connected_components(split))
    components = whole.groupBy("node").agg(F.min("component").alias("component"))
    of_class = classes.select("digest_a", "digest_b", F.col("n_shingles"), "first").join(
        components, F.col("first") == F.col("node"), "left").select(
        "digest_a", "digest_b", "n_shingles", F.coalesce("component", "first").alias("component"))
    return signed.select("id", "digest_a", "digest_b", "n_shingles").join(
        of_class, ["digest_a", "digest_b", "n_shingles"], "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component"))


def _compared(texts: DataFrame, families: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Exact links (``a``, ``b``) within families, and the number of blocks of the family (``parts``)."""
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES))
    sizes = families.groupBy("component").agg(blocks.cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1),
                      lambda x: (x != F.col("own")) | (F.col("parts") == 1))
    placed = families.join(sizes, "component").withColumn("own", own).select(
        F.col("node").alias("id"), F.col("component").alias("family"), "parts", "own",
        F.explode(others).alias("other"))
    members = texts.join(placed, "id").select(
        "id", "text", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    compared = members.repartition("family", "low", "high").sortWithinPartitions(
        "family", "low", "high").mapInArrow(
        lambda batches: _compare(batches, shingle, percent), "a long, b long")
    return compared.join(placed.select(F.col("id").alias("a"), "parts").distinct(), "a")


def drop_near_duplicates(documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                         **options) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least key.

    Documents without a key stay.  Of rows that repeat both key and text one
    stays.  Different texts that share a key are documents of their own, which
    come after all others of their group.
    """
    content = F.xxhash64(F.coalesce(text, F.lit("")))
    shared = materialize_once(documents.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.count("*").alias("_rows"), (F.min(content) != F.max(content)).alias("_differ")).where("_rows > 1"))
    if shared.isEmpty():
        return _least_of_groups(documents, key, text, options)
    # Numbers of texts that share a key lie above all usual keys.
    number = F.shiftrightunsigned(F.xxhash64(key, content), 2) + F.lit(1 << 62)
    numbered = documents.join(shared, F.col(key) == F.col("_key"), "left").withColumn(
        "_number", F.when(F.col("_differ"), number).otherwise(F.col(key).cast("long")))
    kept = _least_of_groups(numbered, "_number", text, options)
    single = F.col("_rows").isNull()
    return kept.where(single).unionByName(kept.where(~single).dropDuplicates(["_number"])).select(
        *documents.columns)


def _least_of_groups(documents: DataFrame, key: str, text: str, options: dict) -> DataFrame:
    groups = materialize_once(near_duplicates(documents, key=key, text=text, **options))
    dropped = groups.where(F.col(key) != F.col("component")).select(key).distinct()
    return documents.join(dropped, key, "left_anti")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, on shingles of two words."""
    documents = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    groups = near_duplicates(documents, shingle=2)
    return groups.select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                         F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"))
