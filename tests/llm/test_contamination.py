"""Leaked passages against a plain search for every window, on rows made up for the test."""

import random
import re

from refinery.llm import contamination
from refinery.llm.contamination import leaked_passages, without_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plainly(text, items, width):
    """The words of a text that stand in windows, and the items that these come from."""
    own, hit, found = words(text), set(), set()
    for item, content in items:
        known = words(content)
        size = min(width, len(known))
        windows = {tuple(known[i : i + size]) for i in range(len(known) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return hit, found


def samples(spark, seed=4):
    pick = random.Random(seed)
    some = lambda n: " ".join(pick.choice(["a", "B", "c", "ü", "d1"]) for _ in range(n))
    items = [("1", some(12)), ("10", some(30)), ("2", "A, ü!"), ("3", "only here"), (None, some(9)), ("4", None), ("5", "?!"), ("1", some(12))]
    texts = [None, "", "...", some(3), "x " + items[1][1].upper() + " y", *[some(n) for n in (10, 40, 200, 5000)], "a" * 100_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    return docs, spark.createDataFrame(items, "item_id string, text string"), texts, items


def check(spark, docs, table, texts, items, width):
    got = {r.doc_id: r for r in leaked_passages(docs, table, width=width).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        hit, found = plainly(text, items, width)
        assert got[i].n_words == len(words(text))
        assert {w for p in got[i].passages for w in range(p.start, p.end)} == hit
        assert got[i]["items"] == sorted(found - {None}) + [None] * (None in found)
        assert all(x.end < y.start for x, y in zip(got[i].passages, got[i].passages[1:], strict=False))


def test_every_window_is_found(spark):
    for width in (4, 10):
        check(spark, *samples(spark), width)


def test_items_may_fill_several_automata(spark, monkeypatch):
    monkeypatch.setattr(contamination, "AUTOMATON_BYTES", 40)
    check(spark, *samples(spark), 5)


def test_without_items_or_texts(spark):
    docs, table, texts, _ = samples(spark)
    assert all(not r.passages and not r["items"] for r in leaked_passages(docs, table.limit(0)).collect())
    assert leaked_passages(docs.limit(0), table).count() == 0


def test_passages_are_cut_and_copies_left_out(spark):
    test = "what is the tallest of the seven hills in the old town"
    texts = ["Before it: " + test.title() + ". And some more words stand after it, so most of it stays é", test, "clean", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, test)], "item_id long, text string")
    got = {r.doc_id: r.text for r in without_leaks(leaked_passages(docs, items)).collect()}
    assert got == {0: "Before it: . And some more words stand after it, so most of it stays é", 2: "clean", 3: None}
