"""Collocations against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from refinery.llm.collocations import collocations, transform

PIECE, WORD = re.compile(r"[.,;:!?\n-\r]"), re.compile(r"[^ \t]+")


def plainly(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in PIECE.split((text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = WORD.findall(piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and frequent[p] >= count[p[i:j]]}
        rows = []
        for p in frequent.keys() - inner:
            score, k = min((1000 * count[p] * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


def test_collocations(spark):
    pick = random.Random(2)
    words = ["New", "york", "is", "a", "ÉT", "big", "x-y", "…", "the end"]
    text = lambda n: "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ", ", "\r\n"]) for _ in range(n))
    rows = [(text(n), pick.choice(["en", "de", None])) for n in (0, 1, 5, 50, 300, 3000, 20_000)] * 2 + [(None, "en"), ("", None), (" ,.", "fr"), ("in no time " * 40, "fr")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, phrase string").repartition(3)
    for least, top in ((5, 50), (20, 2000)):
        assert sorted(map(tuple, collocations(docs, least, top=top).collect())) == sorted(plainly(rows, least, top))
    assert collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    from refinery.llm import collocations as module

    large = 10**15 + 1
    level = lambda rows: spark.createDataFrame([("en", *r) for r in rows], "lang string, phrase string, n long")
    monkeypatch.setattr(module, "frequent_phrases", lambda *a: [level([("a", large), ("b", 3 * large)]), level([("a b", large - 1)])])
    row = collocations(spark.range(0), longest=2).collect()[0]
    assert row.score == 1000 * (large - 1) * 4 * large // (3 * large * large)


def test_transform_is_reversible():
    symbols = np.array([3, 1, 2, 1, 2, 1, 0, 2, 1, 2, 0], np.int32)
    bwt = transform(symbols, len(symbols))
    rotations = sorted(np.roll(symbols, -i).tolist() for i in range(len(symbols)))
    assert bwt.tolist() == [r[-1] for r in rotations]
