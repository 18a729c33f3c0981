"""Each text operator against a plain restatement, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feira.llm import chat, decontamination, fingerprints, likelihood, line_templates, main_text, mixing
from feira.llm import near_duplicates, repeated_passages, toxicity
from feira.llm.html_blocks import page_blocks

SCHEMA = "doc_id long, text string, source string, n_words string"  # n_words clashes with a result column


def made_up(n: int = 60, seed: int = 4) -> list[tuple]:
    """Random word texts with copies, edited copies, shared passages and odd rows."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgé", k=4)) for _ in range(400)]
    shared = " ".join(draw.choices(words, k=20))
    texts: list[str | None] = []
    for k in range(n):
        text = draw.choices(words, k=draw.randint(15, 60))
        if k % 5 == 1 and texts[-1]:
            text = texts[-1].split()
            text[draw.randrange(len(text))] = "Edited"
        texts.append(" ".join(text) + (f" {shared}" if k % 7 == 0 else ""))
    texts += [None, "", " \n\t", "one", "one", texts[0], texts[0]]
    rows = [(k, x, f"s{k % 3}" if k % 11 else None, None) for k, x in enumerate(texts)]
    return [*rows, rows[3], (None, texts[2], "s1", None)]  # a repeated row and one without a key


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(documents, empty):
    rows = [x for x in made_up() if x[0] is not None]
    first: dict = {}
    for key, text, *_ in sorted(rows, key=lambda x: x[0]):
        w = words_of(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), key)
    want = {}
    for key, text, *_ in rows:
        w, gone = words_of(text), set()
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < key:
                gone |= set(range(k, k + 13))
        want[key] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = repeated_passages.remove_repeated_passages(documents).collect()
    assert len(got) == documents.count()
    for row in got:
        if row.doc_id is None:
            assert row.n_removed == 0
        else:
            assert (row.n_words, row.n_removed, row.kept_text) == want[row.doc_id]
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_duplicates(documents, empty, shingle):
    sets = {}
    for key, text, *_ in made_up():
        w = words_of((text or "").lower())
        sets[key] = {tuple(w[k:k + shingle]) for k in range(max(len(w) - shingle + 1, min(1, len(w))))}
    keys = sorted(k for k in sets if k is not None)
    group = {k: k for k in keys}
    for a in keys:
        for b in keys:
            both = sets[a] | sets[b]
            if both and 100 * len(sets[a] & sets[b]) >= 80 * len(both):
                low, high = sorted((group[a], group[b]))
                group = {k: low if x == high else x for k, x in group.items()}
    got = near_duplicates.near_duplicates(documents, shingle=shingle).collect()
    assert {x.doc_id: x.component for x in got if x.doc_id is not None} == group
    assert {x.doc_id: x.n_shingles for x in got} == {k: len(x) for k, x in sets.items()}
    kept = near_duplicates.drop_near_duplicates(documents, shingle=shingle)
    assert kept.columns == documents.columns
    assert sorted(x.doc_id for x in kept.collect() if x.doc_id is not None) == sorted(set(group.values()))
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_benchmark_words(spark, documents, empty):
    texts = [x[1] for x in made_up()]
    items = [(1, " ".join(words_of(texts[4])[3:15])), (2, "ONE!"), (3, None), (3, ""), (4, "nowhere to be found")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for block_bytes in (1 << 20, 10):
        for row in decontamination.mark_benchmark_words(documents, benchmark, block_bytes=block_bytes).collect():
            w, hit, found = split.findall((row.text or "").lower()), set(), set()
            for item, text in items:
                own = split.findall((text or "").lower())
                size = min(10, len(own))
                grams = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if size else set()
                for k in range(len(w) - size + 1):
                    if tuple(w[k:k + size]) in grams:
                        hit |= set(range(k, k + size))
                        found.add(item)
            assert sum(x.end - x.first for x in row.benchmark_spans) == len(hit)
            assert row.benchmark_items == sorted(found) and row.n_words == len(w)
    assert decontamination.drop_contaminated(empty, benchmark).count() == 0


def test_benchmark_words_of_repetitive_texts(spark):
    docs = spark.createDataFrame([(1, "same " * 100_000), (2, "a b " * 50_000), (3, "same " * 9)], "doc_id long, text string")
    items = [(k, "same " * 2_000) for k in range(300)] + [(900, "b a " * 1_000), (901, "same " * 9)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {x.doc_id: x for x in decontamination.mark_benchmark_words(docs, benchmark).drop("text").collect()}
    assert [tuple(x) for x in got[1].benchmark_spans] == [(0, 100_000)]
    assert got[1].benchmark_items == [*range(300), 901]
    assert got[2].benchmark_items == [900] and got[3].benchmark_items == [901]


def test_different_texts_that_share_a_key_stay(spark):
    texts = {k: " ".join(f"{k}w{i}" for i in range(40)) for k in "abc"}
    rows = [(1, texts["a"]), (5, texts["b"]), (5, texts["c"]), (5, texts["c"]), (7, texts["b"] + " end"), (8, texts["a"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, texts["a"]), (5, texts["c"]), (7, texts["b"] + " end")]


def test_toxicity_is_learnt_from_toxic_and_unlabelled_texts(spark, empty):
    draw = random.Random(2)
    plain = ["".join(draw.choices("abcdef", k=4)) for _ in range(300)]
    rows, marks = [], []
    for k in range(600):
        toxic = k % 6 == 0
        text = draw.choices(plain, k=30) + (["vilehorn" + draw.choice("abc")] * 2 if toxic else [])
        rows.append((k, " ".join(text), "s", None))
        if k // 6 % 2 == 0:  # a fair sample: one in six is toxic
            marks.append((k, int(toxic)))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([*marks, (None, 1), (3, None)], "doc_id long, toxic int")
    kept = {x.doc_id for x in toxicity.drop_toxic(docs, labels).select("doc_id").collect()}
    assert kept == {k for k in range(600) if k % 6}
    assert toxicity.drop_toxic(docs, labels.where("toxic = 0")).count() == 600
    assert toxicity.drop_toxic(empty, labels).count() == 0


def test_fingerprints_estimate_similarity(spark, documents):
    made = fingerprints.fingerprint_texts(documents, samples=64).collect()
    by_text: dict = {}
    for row in made:
        assert by_text.setdefault(row.text or "", row.fingerprint) == row.fingerprint
    pair = spark.createDataFrame([("a b c d e f g h i j " * 30, "a b c d e k l m n o " * 30)], "x string, y string")
    both = fingerprints.fingerprint_texts(pair, {"x": "p", "y": "q"}, 512)
    assert abs(both.select(fingerprints.likeness(F.col("p"), F.col("q"), 512)).first()[0] - 1 / 3) < 0.08


def test_chat_windows_can_be_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<\\|end|>", None, "", "a <" * 50, "word " * 700]
    roles = ["system", "user", "assistant", None]
    rows = [(c, t, roles[(c + t) % 4], texts[(c * t) % 6]) for c in range(6) for t in range(9)] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, budget=256, history=64)
    read = windows.select("conv_id", "window", chat.read_turns(F.col("formatted"), F.col("repeated")).alias("turns"),
                          chat.read_targets(F.col("formatted"), F.col("targets")).alias("targets")).collect()
    for c in [None, *range(6)]:
        own = [(r or "", t or "") for k, _, r, t in rows if k == c]
        mine = sorted((x for x in read if x.conv_id == c), key=lambda x: x.window)
        assert [(t.role, t.text) for x in mine for t in x.turns] == own
        assert [t for x in mine for t in x.targets] == [t for r, t in own if r == "assistant"]


@pytest.mark.parametrize("system", [0, 40, 150, 190, 400])
def test_chat_windows_keep_to_their_budget(spark, system):
    draw = random.Random(system)
    rows = [(1, 0, "system", "rule " * system)] if system else []
    rows += [(1, k, ["user", "assistant"][k % 2], "word " * draw.choice([1, 5, 20, 60, 150])) for k in range(1, 60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, budget=200, history=50).orderBy("window").collect()
    repeated = 0
    for x in windows:
        parts = x.formatted.split("<|end|>\n")[:-1]
        sizes = [len(p.split("\n", 1)[1].split()) + 4 for p in parts]
        assert not system or parts[0].startswith("<|start|>system")
        assert sum(sizes) <= 200 or len(parts) <= 1 + (system > 0)
        repeated += x.repeated - (system > 0 and x.window > 1)
    assert repeated > 0 or system >= 190
    assert sum(len(x.targets) for x in windows) == 30


def test_chat_windows_of_repeated_turns_and_none(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 1, "assistant", "yes")] * 3 + [(1, 1, "assistant", "no")], schema)
    digest = chat.window_digests(chat.chat_windows(turns)).first()
    assert digest.n_turns == 4
    assert digest.loss_sha256 == hashlib.sha256(b"noyesyesyes").hexdigest()
    assert chat.window_digests(chat.chat_windows(turns.where("turn = 0"))).count() == 0


def test_template_lines_are_dropped(spark, empty):
    draw = random.Random(5)

    def body() -> str:
        return "\n".join(" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(12)) for _ in range(4))

    rows = [(k, f"{body()}\nPosted on page {k} by user{k} of this fine site today", "s", None) for k in range(30)]
    copies = [(100 + k, rows[0][1].split("Posted")[0], "s", None) for k in range(12)]
    docs = spark.createDataFrame([*rows, *copies, (None, None, None, None), (200, "", "s", None)], SCHEMA)
    got = {x.doc_id: x.text for x in line_templates.drop_template_lines(docs).collect()}
    assert len(got) == docs.count()
    assert all("Posted" not in got[k] and got[k].count("\n") == 3 for k in range(1, 30))
    assert all(got[k] == text for k, text, *_ in copies) and got[None] is None and got[200] == ""
    assert line_templates.drop_template_lines(empty).count() == 0


def test_recurring_lines_of_one_or_two_words_are_dropped(spark):
    draw = random.Random(6)
    own = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(12)) for _ in range(12)]
    docs = spark.createDataFrame([(k, f"Advertisement\n{x}\n Read more\nonly{x[:5]}", "s", None)
                                  for k, x in enumerate(own)], SCHEMA)
    got = {x.doc_id: x.text for x in line_templates.drop_template_lines(docs).collect()}
    assert got == {k: f"{x}\nonly{x[:5]}" for k, x in enumerate(own)}


def test_boilerplate_goes_whatever_its_share_and_copied_documents_stay(spark):
    draw = random.Random(8)

    def body(n: int) -> list[str]:
        return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]

    menu = " ".join(body(30))
    own = {k: " ".join(body(6)) for k in range(12)}
    copied = [body(40), body(40)]
    edited = {}
    for k in range(20, 40):  # copies with one word of their own
        last = [*copied[1]]
        last[draw.randrange(5, 40)] = f"edit{k}"
        edited[k] = "\n".join(" ".join(x) for x in (copied[0], last))
    rows = [*((k, f"{menu}\n{x}", "s", None) for k, x in own.items()), *((k, x, "s", None) for k, x in edited.items())]
    got = {x.doc_id: x.text for x in line_templates.drop_template_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == own | edited


def test_templates_of_mostly_variable_words_are_found(spark):
    draw = random.Random(9)
    names = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(400)]
    own = {k: f"It is the {' '.join(names[k * 12:k * 12 + 12])}\n{k} {k + 1}" for k in range(24)}
    docs = spark.createDataFrame([(k, f"Page {k} of {k + 7}\n{x}\nPosted on {k} {names[-k - 1]} 20{k} by {names[k]}", "s", None)
                                  for k, x in own.items()], SCHEMA)
    assert {x.doc_id: x.text for x in line_templates.drop_template_lines(docs).collect()} == own


def test_several_templates_share_their_leading_words(spark):
    draw = random.Random(10)
    names = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(900)]
    ends = ["by the publisher.", "under applicable law.", "to {} Press"]
    own = {k: f"All rights reserved {' '.join(names[k * 15:k * 15 + 3])}\n{' '.join(names[k * 15 + 3:k * 15 + 13])}"
           for k in range(48)}
    docs = spark.createDataFrame([(k, f"All rights reserved {ends[k % 3].format(*names[k * 15 + 13:])}\n{x}", "s", None)
                                  for k, x in own.items()], SCHEMA)
    got = {x.doc_id: x.text for x in line_templates.drop_template_lines(docs, min_documents=12).collect()}
    assert got == own


def test_mix_reaches_target_weights(spark, empty):
    rows = [(k, "x" * 99, "large" if k % 10 else None, None) for k in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("large", 1.0), (None, 1.0)], "source string, weight double")
    mix = mixing.mix_sources(docs, weights)
    n = {x.source: x["count"] for x in mix.groupBy("source").count().collect()}
    assert abs(n["large"] - 10_000) < 400 and abs(n[None] - 10_000) < 400
    assert mixing.mix_sources(empty).count() == 0


def test_likelihood_of_every_text(spark, documents, empty):
    training = [x for k, x in enumerate(made_up()) if k % 4]
    texts = spark.createDataFrame(training, SCHEMA).select("doc_id", "text")
    counts = likelihood.count_words(texts)
    model = likelihood.fit_language_model(texts, counts)
    seen = Counter(w for x in training for w in [*words_of((x[1] or "").lower()), None])
    assert model.all_tokens == seen.total()
    clashing = documents.withColumns({"score": F.lit("x"), "logs": F.lit(1), "n": F.lit(2), "n_tokens": F.lit(3)})
    scored = likelihood.score_documents(clashing, model, counts)
    assert scored.columns == ["doc_id", "source", "n_words", "logs", "n", "n_tokens", "n_known", "base_score", "score"]
    want = []
    for key, text, *_ in made_up():
        own = [*words_of((text or "").lower()), None]
        base = sum(math.log10((seen[w] + 0.5) / (seen.total() + 0.5 * (len(seen) + 1))) for w in own)
        want.append((key or -1, len(own), sum(w in seen for w in own), round(base, 6)))
    rows = scored.collect()
    assert sorted((x.doc_id or -1, x.n_tokens, x.n_known, round(x.base_score, 6)) for x in rows) == sorted(want)
    assert all(x.score < 0 for x in rows)
    none = likelihood.count_words(empty)
    assert likelihood.score_documents(empty, likelihood.fit_language_model(empty, none), none).count() == 0


def test_network_learns_from_the_words_before(spark):
    draw = random.Random(3)
    rows = [(k, " ".join(draw.choice(["sun moon", "rain cloud", "leaf tree"]) for _ in range(200)), "s", None)
            for k in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    training = docs.where("doc_id % 5 != 0")
    counts = likelihood.count_words(training)
    model = likelihood.fit_language_model(training, counts)
    held_out = likelihood.score_documents(docs.where("doc_id % 5 = 0"), model, counts)
    assert held_out.where("score < 0.8 * base_score").count() == 0


def test_main_text_of_odd_pages(spark):
    blocks = page_blocks("<p>a&nbsp;&amp; <b>b<br>c<script>'</p>'</script><p>d</div><ul><li>e<li>f")
    assert [x.text for x in blocks] == ["a & b c", "d", "e", "f"]
    page = ("<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>First words of the text.</p><p>More words"
            " follow here.</p></article><footer>&copy; Site</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<")], "page_id long, html string")
    got = main_text.extract_main_text(pages, main_text.fit_labeller(spark)).collect()
    assert {x.page_id: x.text for x in got}[1] == "Title\nFirst words of the text.\nMore words follow here."
    assert {x.page_id: x.text for x in got}[2] == ""
