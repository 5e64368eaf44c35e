"""Operators on documents against brute-force versions, on small tables made up for the test that hold
nulls, empty texts, repeated rows and extra columns with names that the operators use themselves."""

import hashlib
import json
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from refinery.llm import bpe, golomb, language, licenses, mixing, secrets, toxicity
from refinery.llm.exact_dedup import exact_groups
from refinery.llm.near_dedup import near_duplicate_groups

SCHEMA = "doc_id long, text string, source string, lang string, node string, part int, row string"


def table(spark, texts, first=0):
    rows = [(i + first, t, "a" if i % 3 else None, None, "x", i, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def family(words, edits, seed):
    """Copies of a word sequence with a few words replaced in each."""
    pick = random.Random(seed)
    for n in edits:
        copy = list(words)
        for _ in range(n):
            copy[pick.randrange(len(copy))] = f"edit{pick.random()}"
        yield " ".join(copy)


@pytest.fixture(scope="module")
def texts():
    words = [f"w{i * i % 97}x{i}" for i in range(120)]
    return [None, "", "  \n", "One word", "one WORD", "É one", "é one", "a b c d e f", "A b c d e f", *family(words, [0, 0, 1, 1, 2, 2, 3, 4, 5, 6, 9], 1), "long " * 30_000]


def test_exact_groups(spark, texts):
    lower = [(t or "").encode().lower() for t in texts]
    got = {r.doc_id: r for r in exact_groups(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(lower):
        same = [j for j, u in enumerate(lower) if u == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(t).hexdigest()
    assert exact_groups(table(spark, [])).count() == 0


def test_rows_that_repeat_an_id_count_each(spark):
    docs = table(spark, ["same", "other"]).union(table(spark, ["same", "third"]))
    assert sorted((r.doc_id, r.group_size) for r in exact_groups(docs).collect()) == [(0, 2), (0, 2), (1, 1), (1, 1)]


def test_golomb_round_trip():
    for values in ([], [0], [5, 5, 5], [0, 1, 2**40, 2**60], sorted(random.Random(3).sample(range(10**9), 500))):
        assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == list(values)


def test_near_duplicate_groups(spark, texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_duplicate_groups(table(spark, [])).count() == 0


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, odd = Tokenizer.from_file(path), [None, "", "It's  İSTANBUL ΟΔΟΣ e\u0301 ½ 12 <|endoftext|>x", "a\x1cb\x85c __ 日本語 😀", "zzz" * 20_000]
    rows = bpe.encode_and_decode(table(spark, odd), bpe.load_coder(spark, f"file://{path}")).collect()
    for row in rows:
        ids = own.encode(odd[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == own.decode(ids, skip_special_tokens=False)
    assert len(rows) == len(odd)


def test_licenses(spark):
    odd = [None, "", "Under the MIT license, under the mit-license.", "the Apache License,\nVersion 2.0", "mit the license under", "CC BY-NC 4.0; GNU General Public License, version 3", "mit " * 5000]
    got = {r.doc_id: r for r in licenses.find_licenses(table(spark, odd)).collect()}
    assert [(p.label, p.start) for p in got[2].phrases] == [("mit", 0), ("mit", 4)]
    assert [(p.label, p.start) for p in got[3].phrases] == [("apache-2", 1)]
    assert [(p.label, p.start) for p in got[5].phrases] == [("cc-by-nc", 0)] and got[5].notices == ["gpl-3"]
    assert all(not got[i].phrases and not got[i].notices and got[i].score == 0 for i in (0, 1, 4, 6))
    assert [got[i].n_words for i in (0, 2, 6)] == [0, 8, 5000]
    assert licenses.find_licenses(table(spark, [])).count() == 0


def test_secrets(spark):
    pick = random.Random(5)
    key = lambda n: "".join(pick.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789") for _ in range(n))  # made-up keys
    plain = "ordinary identifiers such as connection_manager_instance_name stay where they are "
    odd = [None, "", "token=token:abcdefg", f"é PassWord : '{key(20)}' and {'ab12' * 6}.", "AKIA" + "Z9" * 8, f"see {key(40)} here", plain]
    docs = table(spark, odd + [plain + f'secret = "{key(32)}"' for _ in range(60)])
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs, secrets.train(docs)).collect()}
    assert [got[i] for i in range(7)] == [[], [], [], [("assign", 2, 34), ("hex", 40, 64)], [("access", 0, 20)], [("random", 4, 44)], []]
    assert secrets.train(table(spark, [])) is None
    assert secrets.find_secrets(table(spark, []), None).count() == 0


def test_mixture_follows_the_weights(spark):
    rows = [(i, "big" if i % 10 else None, i) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, steps long")
    mixed = mixing.mix_sources(docs, flatten=0.0, copy_col="copy")
    assert mixed.columns == ["doc_id", "source", "steps", "copy"]
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 10_000) < 500 for n in counts.values())  # five standard deviations
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()), key=repr) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=repr)
    only = mixing.mix_sources(docs, weights={"big": 1.0})
    assert {r.source for r in only.select("source").distinct().collect()} == {"big"}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_near_copies_meet_their_original_in_any_partition(spark):
    """Made-up copies that reach the threshold only with their original, spread over many partitions."""
    words = [f"w{i}" for i in range(400)]
    edits = [set(random.Random(n).sample(range(400), 11)) for n in range(400)]
    copies = [" ".join(f"edit{n}" if i in edited else w for i, w in enumerate(words)) for n, edited in enumerate(edits)]
    docs = table(spark, [" ".join(words), *copies])
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "400")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = near_duplicate_groups(docs).where("component_id <> 0").count()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert got == 0


def test_copies_of_non_central_copies_join_a_large_family(spark):
    """Made-up documents in a crowd of 1,001 near copies, each linked to only one of them."""

    def edited(words, n, seed):
        places = set(random.Random(seed).sample(range(len(words)), n))
        return [f"edit{seed}" if i in places else w for i, w in enumerate(words)]

    words = [f"w{i}" for i in range(400)]
    copies = [edited(words, 3, n) for n in range(1000)]
    outer = [edited(copies[n], 11, 1000 + n) for n in range(60)]
    docs = table(spark, [" ".join(t) for t in [words, *copies, *outer]])
    assert near_duplicate_groups(docs).where("component_id <> 0").count() == 0


def test_language(spark):
    pick = random.Random(2)
    make = lambda parts: " ".join("".join(pick.choices(parts, k=3)) for _ in range(60))
    parts = {"aa": ["tha", "ing", "er"], "bb": ["sch", "ung", "ei"]}
    labelled = [(i, make(parts[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame(labelled, "doc_id long, text string, lang string")
    model = language.train(docs)
    new = spark.createDataFrame([(0, make(parts["aa"])), (1, make(parts["bb"])), (2, None), (3, "12 - 3"), (4, ""), (5, "x")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(new, model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["aa", "bb", "und", "und", "und"] and got[5].lang_pred in parts
    assert not got[0].rejected and got[2].rejected and got[2].score == 0
    assert language.train(docs.limit(0)) is None and language.identify(new, None).where("rejected").count() == 6


def test_toxicity(spark):
    pick = random.Random(4)
    clean = lambda: " ".join(pick.choices(["river", "stone", "cloud", "meadow", "lantern", "harbour"], k=50))
    docs = [(i, clean() + (" zorgling fool zorglings " if i % 5 == 0 else "")) for i in range(400)]  # a made-up insult
    labels = spark.createDataFrame([(i, 1 if i % 5 == 0 else 0) for i in range(0, 300)], "doc_id long, toxic int")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.train(frame.where("doc_id < 300"), labels)
    scores = {r.doc_id: r.score for r in toxicity.score(frame.where("doc_id >= 300").union(spark.createDataFrame([(-1, None)], "doc_id long, text string")), model).collect()}
    assert min(s for i, s in scores.items() if i % 5 == 0) > 0.3 > max(s for i, s in scores.items() if i % 5)
    assert toxicity.train(frame, labels.limit(0)) is None and toxicity.score(frame, None).count() == 400


def test_every_language_is_learned(spark):
    """Made-up languages of one word each, the last of which are no more frequent than the others."""
    rows = [(10 * n + i, f"{n:03}abc".translate(str.maketrans("0123456789", "klmnopqrst")) * 5, f"l{n:03}") for n in range(230) for i in range(2)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == [f"l{n:03}" for n in range(230)]


def test_a_long_run_of_key_characters_is_scanned_in_time(spark):
    """A made-up run of a million characters, like an encoded image."""
    pick = random.Random(9)
    run = "".join(pick.choice("GHIJKLMNghijklmn+/") for _ in range(1_000_000))
    start = time.monotonic()
    row = secrets.find_secrets(table(spark, [run]), [1.0] * secrets.CHARS**2).collect()[0]
    assert [(s.kind, s.start, s.end) for s in row.spans] == [("random", 0, len(run))]
    assert time.monotonic() - start < 60
