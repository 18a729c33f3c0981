"""Periodic runs against a plain search by period, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from feira.llm.periodic_runs import with_periodic_runs


def plain_runs(words: list[str], least: int, repeats: int) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda x: (x[0], x[2]))


def made_up(n: int = 500) -> list[str | None]:
    draw = random.Random(8)
    texts: list[str | None] = [None, "", " \n", "a", "a a a a a", "a a a a a a", "b" + " é" * 3000]
    for _ in range(n):
        words = draw.choices(draw.choice(["ab", "abc", "abcdefgh"]), k=draw.randint(1, 60))
        start, period = draw.randrange(len(words)), draw.randint(1, 9)
        if draw.random() < 0.6:
            for k in range(start + period, len(words)):
                words[k] = words[k - period]
        texts.append("\t".join(words + draw.choices("abc", k=draw.randint(0, 9))))
    return [*texts, texts[-1]]


@pytest.mark.parametrize(("least", "repeats"), [(6, 4), (3, 3), (20, 5)])
def test_runs_equal_those_of_a_plain_search(spark, least, repeats):
    texts = made_up()
    rows = spark.createDataFrame([(k, x, "own") for k, x in enumerate(texts)], "id int, text string, runs string")
    got = {r.id: r for r in with_periodic_runs(rows, words=least, repeats=repeats).collect()}
    assert len(got) == len(texts)
    for key, text in enumerate(texts):
        words = (text or "").split()
        want = plain_runs(words, least, repeats)
        assert [tuple(x) for x in got[key].runs] == want
        assert got[key].n_words == len(words)
        gone = {k for s, n, p in want for k in range(s + p, s + n)}
        assert got[key].collapsed_text == " ".join(x for k, x in enumerate(words) if k not in gone)


def test_the_strongest_run_repeats_most_often(spark):
    text = "x y x y x y x y . a b c a b c a b c a b c a . d e d e d e d e"
    row = with_periodic_runs(spark.createDataFrame([(text,)], "text string")).first()
    assert tuple(row.strongest) == (9, 13, 3)


def test_runs_of_an_empty_table(spark):
    out = with_periodic_runs(spark.createDataFrame([], "id int, text string"))
    assert out.columns == ["id", "text", "n_words", "runs", "strongest", "collapsed_text"]
    assert out.count() == 0
