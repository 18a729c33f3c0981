"""Periodic runs: stretches of a text that say the same few words again and again.

A run is found as a maximal pair.  If the words of a text repeat with period q
from place i on, the text from i and the text from i + q agree for as long as
the run lasts, and no longer: neither the word before nor the word after both
places agrees.  So a run of period q is a pair of places whose distance is q and
whose common words are at least ``repeats - 1`` times as many.

All such pairs come from one walk over the tree of repeated phrases (the
LCP-interval tree of the suffix array), from the longest phrases up.  A node
lists the places where its phrase stands, in ascending order, and the class of
a place is the word to its left.  When two lists meet, each place of the shorter
one looks for near places of another class in the longer one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feira.llm.words import SPACED, Words, covered, split_words, with_columns

RUN = T.StructType([T.StructField(x, T.LongType()) for x in ("start", "length", "period")])


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places sorted by the words from there on, and how many words neighbours in that order share.

    ``codes`` are small numbers that stand for words; the last one occurs once.
    """
    size = len(codes)
    ranks = [codes.astype(np.int32)]
    while True:
        rank, span = ranks[-1], 1 << len(ranks) - 1
        both = rank.astype(np.int64) * (size + 1)
        both[:-span] += rank[span:] + np.int64(1)
        order = np.argsort(both, kind="stable")
        both = both[order]
        number = np.concatenate([[0], np.cumsum(both[1:] != both[:-1])])
        rank = np.empty(size, dtype=np.int32)
        rank[order] = number
        ranks.append(rank)
        if number[-1] == size - 1:
            break
    shared = np.zeros(size, dtype=np.int64)
    for k in range(len(ranks) - 2, -1, -1):
        same = ranks[k][order[:-1] + shared[1:]] == ranks[k][order[1:] + shared[1:]]
        shared[1:] += same.astype(np.int64) << k
    return order, shared


def near_pairs(few: list[int], many: list[int], left: list[int], reach: int) -> list[tuple[int, int]]:
    """Pairs of places from both lists, at most ``reach`` apart, with different words on their left.

    All places bear one phrase of at least twice ``reach`` words.  Where it stands several times within
    reach, it overlaps itself at equal distances, so all places but the first have the same word on their left.
    """
    pairs = []
    for x in few:
        at = bisect_left(many, x - reach)
        if at == len(many) or many[at] > x + reach:
            continue
        if many[at] < x:
            if left[many[at]] != left[x]:
                pairs.append((many[at], x))
        elif left[many[at]] != left[x]:
            while at < len(many) and many[at] <= x + reach:
                pairs.append((x, many[at]))
                at += 1
    return pairs


def maximal_pairs(order: list[int], shared: list[int], left: list[int], times: int) -> list[tuple[int, int, int]]:
    """Maximal pairs whose common words are at least ``times`` their distance: places and common words."""
    found: list[tuple[int, int, int]] = []

    def merge(a: list[int], b: list[int], depth: int) -> list[int]:
        few, many = (a, b) if len(a) < len(b) else (b, a)
        found.extend((i, j, depth) for i, j in near_pairs(few, many, left, depth // times))
        if 16 * len(few) < len(many):
            for x in few:
                insort(many, x)
        else:
            many += few
            many.sort()
        return many

    nodes: list[list] = []  # open nodes from the root down: common words, places so far
    places = [order[0]]
    for place, depth in zip([*order[1:], -1], [*shared[1:], 0], strict=True):
        while nodes and nodes[-1][0] > depth:
            length, known = nodes.pop()
            places = merge(known, places, length)
        if nodes and nodes[-1][0] == depth:
            nodes[-1][1] = merge(nodes[-1][1], places, depth)
        else:
            nodes.append([depth, places])
        places = [place]
    return found


def least_shared(words: int, repeats: int) -> int:
    """Least number of common words of the pair that makes a run."""
    return min(max((repeats - 1) * q, words - q) for q in range(1, words + 1))


def periodic_runs(codes: np.ndarray, words: int, repeats: int) -> np.ndarray:
    """Start, length and period of every run, by start and period.

    ``codes`` are small numbers that stand for words; the first and the last one occur once.
    """
    times, least = repeats - 1, least_shared(words, repeats)
    order, shared = suffix_order(codes)
    deep = np.concatenate([[False], shared[1:] >= least, [False]])
    starts = np.flatnonzero(deep[1:] & ~deep[:-1])
    ends = np.flatnonzero(deep[:-1] & ~deep[1:]) + 1
    left = np.concatenate([[-1], codes[:-1]]).tolist()
    found = []
    for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
        found += maximal_pairs(order[a:b].tolist(), shared[a:b].tolist(), left, times)
    pairs = np.array(found, dtype=np.int64).reshape(-1, 3)
    start, period = pairs[:, 0], pairs[:, 1] - pairs[:, 0]
    length = pairs[:, 2] + period
    # Several periods of a run make a pair too: the smallest counts.
    by = np.lexsort((period, length, start))
    runs = np.stack([start, length, period], axis=1)[by]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new & (runs[:, 1] >= words)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repetitive(words: Words, size: int) -> np.ndarray:
    """Numbers of the texts that say some ``size`` consecutive words twice."""
    grams, whole = words.ngrams(size)
    text_of = words.text_of[whole].astype(np.uint64)
    keys = np.sort((text_of << np.uint64(40)) | (grams[whole] >> np.uint64(24)))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)


def text_runs(words: Words, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of all texts, with starts counted over all words, and the number of each run's text."""
    texts = _repetitive(words, least_shared(least, repeats))
    if not len(texts):
        return np.zeros((0, 3), dtype=np.int64), np.zeros(0, dtype=np.int64)
    # The texts one after another, parted by codes that occur once.
    counts = words.counts[texts]
    heads = np.concatenate([[0], np.cumsum(counts + 1)])
    places = np.arange(counts.sum()) + np.repeat(words.first[texts] - (np.cumsum(counts) - counts), counts)
    codes = np.zeros(heads[-1] + 1, dtype=np.int64)
    inside = np.ones(len(codes), dtype=bool)
    inside[heads] = False
    codes[inside] = np.unique(words.hashes[places], return_inverse=True)[1] + len(heads)
    codes[heads] = np.arange(len(heads))
    runs = periodic_runs(codes, least, repeats)
    at = np.searchsorted(heads, runs[:, 0], side="right") - 1
    runs[:, 0] += words.first[texts][at] - heads[at] - 1
    return runs, texts[at]


def _strongest(runs: list[tuple[int, int, int]]) -> dict | None:
    if not runs:
        return None
    start, length, period = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]))
    return {"start": start, "length": length, "period": period}


def _collapsed(words: Words, dropped: np.ndarray) -> list[str]:
    """The words of each text that are not dropped, parted by single spaces."""
    data, out = words.data.tobytes(), []
    spans = list(zip(words.starts.tolist(), words.ends.tolist(), strict=True))
    keep = (~dropped).tolist()
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        out.append(b" ".join([data[x:y] for (x, y), k in zip(spans[a:b], keep[a:b], strict=True) if k]).decode())
    return out


def with_periodic_runs(documents: DataFrame, *, text: str = "text", words: int = 6, repeats: int = 4) -> DataFrame:
    """Documents with their periodic runs, and their text with each run said once.

    A run is a stretch of at least ``words`` words that repeats its first ones
    at least ``repeats`` times (three or more; the last time may break off), and
    that no neighbouring word extends.  Its period is the least number of words
    after which it repeats.  Words are parted by white space.

    Adds ``n_words``, ``runs`` (start, length and period in words, by start and
    period), ``strongest`` (the run that repeats most often; of equal ones the
    first, then the one of smaller period; null without runs) and
    ``collapsed_text`` (words after the first period of a run are left out, the
    others are parted by single spaces).  Columns that already bear these names
    are replaced.  Null and blank texts have no words and an empty collapsed
    text.  Every row is handled by itself, so repeated rows stay.
    """
    if repeats < 3:
        raise ValueError("repeats must be 3 or more")

    def compute(batch: pa.RecordBatch) -> list:
        split = split_words(batch.column(text), SPACED)
        runs, text_of = text_runs(split, words, repeats)
        dropped = covered(runs[:, 0] + runs[:, 2], runs[:, 1] - runs[:, 2], len(split.starts))
        own = runs.copy()
        own[:, 0] -= split.first[text_of]
        lists: list[list] = [[] for _ in range(batch.num_rows)]
        for at, run in zip(text_of.tolist(), own.tolist(), strict=True):
            lists[at].append(tuple(run))
        return [split.counts, [[dict(zip(RUN.names, x, strict=True)) for x in runs] for runs in lists],
                [_strongest(x) for x in lists], _collapsed(split, dropped)]

    return with_columns(documents, text, [
        T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)),
        T.StructField("strongest", RUN), T.StructField("collapsed_text", T.StringType())], compute)
