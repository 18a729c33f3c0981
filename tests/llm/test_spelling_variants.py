"""Spelling variants against a comparison of all words, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from feira.llm.spelling_variants import spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(2)
    words = ["neighbour"] * 400 + ["neighbor"] * 30 + ["nieghbor"] * 2 + ["neghbor"] * 3
    for k in range(120):
        word = "".join(draw.choices("abcdeéÀ×", k=draw.randint(7, 11)))
        words += [word] * draw.choice([1, 2, 3, 20, 30, 400])
        for _ in range(k % 6):
            at, letter = draw.randrange(len(word)), draw.choice("abeé")
            other = draw.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:],
                                 word[:at] + letter + word[at + 1:]])
            words += [other.replace("a", "A")] * draw.choice([1, 2, 3, 40])
    draw.shuffle(words)
    texts = [" ".join(words[k::50]) + ("." if k % 2 else "") for k in range(50)]
    rows = [(x, "own") for x in [*texts, texts[0], None, "", "short"]]
    counts = Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in w)
                     for x, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", x or ""))
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in kept if one_apart(w, x)] for w in kept}
    form = {}
    for word, n in kept.items():
        best = min(near[word], key=lambda x: (-kept[x], x), default=None)
        if best and kept[best] >= 10 * n:
            form[word] = best
    want = set()
    for word, n in kept.items():
        root = word
        while root in form:
            root = form[root]
        want.add((word, form.get(word), root, n, len(near[word]), kept.get(form.get(word))))
    assert len(form) > 20 and any(x[1] != x[2] and x[1] for x in want)  # chains of forms too
    got = spelling_variants(spark.createDataFrame(rows, "text string, word string").repartition(3)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_variants_of_an_empty_table(spark):
    out = spelling_variants(spark.createDataFrame([], "text string"))
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"] and out.count() == 0
