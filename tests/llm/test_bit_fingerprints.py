"""Fingerprints and their groups against plain restatements, on rows made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from feira.llm import bit_fingerprints
from feira.llm.bit_fingerprints import linked_fingerprints, trie_self_join


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], distance: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    return group


@pytest.mark.parametrize("pairs", [40, 1 << 17])
def test_trie_join_equals_comparing_all_pairs(monkeypatch, pairs):
    monkeypatch.setattr(bit_fingerprints, "PAIRS", pairs)
    draw = np.random.default_rng(3)
    for _ in range(20):
        groups = []
        for _ in range(draw.integers(1, 4)):
            values = draw.integers(0, 2**64, 2, dtype=np.uint64)[draw.integers(0, 2, 40)]
            for _ in range(draw.integers(0, 7)):
                values = values ^ (np.uint64(1) << draw.integers(0, 64, 40, dtype=np.uint64))
            groups.append(np.unique(values))
        first = np.cumsum([0, *map(len, groups[:-1])])
        want = [a + x for a, v in zip(first.tolist(), groups, strict=True) for x in plain_groups(v.tolist(), 3)]
        assert trie_self_join(np.concatenate(groups), first, 3).tolist() == want


def made_up() -> list[tuple]:
    draw = random.Random(5)
    texts: list[str | None] = [None, "", " \n", "one", "One", "two words", "É é " * 2000]
    for k in range(150):
        words = draw.choices(["Alpha", "beta", "gamma", "delta", "eta", "théta"], k=draw.randint(1, 120))
        texts.append(" ".join(words))
        if k % 2:
            words[draw.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    rows = [(k, x, "own") for k, x in enumerate(texts)]
    return [*rows, rows[9]]


@pytest.mark.parametrize("group", [4, 1 << 15])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(bit_fingerprints, "GROUP", group)  # small ones are dealt out again and again
    rows = made_up()
    got = linked_fingerprints(spark.createDataFrame(
        [*rows, (None, "one", "own")], "doc_id long, text string, component string").repartition(3)).collect()
    prints = [plain_fingerprint(x[1]) for x in rows]
    want = sorted((x[0], p, g) for x, p, g in zip(rows, prints, plain_groups(prints, 3), strict=True))
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component) for r in got if r.doc_id is not None) == want
    assert [r.component for r in got if r.doc_id is None] == [None]


def test_groups_of_an_empty_table(spark):
    assert linked_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
