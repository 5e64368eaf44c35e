"""Groups of near copies against a comparison of all pairs, on documents made up for the test."""

import random
import re
from itertools import combinations

import numpy as np

from refinery.llm.near_dedup import COMPONENTS, _marks, _Nodes, near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs):
    sets = {i: shingles(text) for i, text in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def edited(words, edits, rng):
    """The words with some of them replaced; each replacement changes up to five shingles."""
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_a_large_family_and_odd_texts(spark):
    rng = random.Random(3)
    original = [f"word{rng.randrange(5000)}" for _ in range(200)]
    texts = [" ".join(original), *(edited(original, rng.choice([1, 3, 5]), rng) for _ in range(250))]
    for _ in range(60):  # pairs and single documents
        other = [f"word{rng.randrange(5000)}" for _ in range(rng.choice([6, 40, 120]))]
        texts += [" ".join(other), edited(other, 1, rng)]
    texts += [None, "", " \t\n", None, "one", "ONE", "one two three four", "one  two\tTHREE four", " ".join(original).upper(), "long " * 200_000]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("doc_id", "id").selectExpr("*", "'x' AS component", "1 AS members")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(frame, id_col="id").collect()}
    assert got == expected(docs)
    assert near_duplicate_groups(frame.limit(0), id_col="id").count() == 0


def test_a_large_group_is_marked_once():
    ids = np.arange(1000)
    nodes = _Nodes(ids, ids, np.where(ids < 990, 0, 990), np.zeros((1000, COMPONENTS), np.uint8))
    leader = nodes.at(np.full(1000, 995))
    assert _marks(nodes, leader).tolist() == [[0, 0], [990, 990]]
    assert _marks(leader, leader).tolist() == []
