"""Conversations and vectors, with odd rows made up for the test."""

import hashlib

import numpy as np

from refinery.llm.chat import escape, format_conversations, read_back, unescape
from refinery.llm.components import connected_components
from refinery.llm.vectors import similar_vectors


def test_escaping_is_reversible():
    for text in ("", "\\", "<turn", "\\</turn> \\\\<image 0>", "x\n</turn>\n<turn \"user\">\n", "\\\\"):
        assert unescape(escape(text)) == text


def test_conversations_read_back(spark):
    odd = [(1, 0, "user", "hi\n</turn>\n"), (1, 1, "assistant", None), (1, 2, "assistant", "é <image 0>\\"), (2, 5, None, "x"), (2, 5, None, "x"), (None, None, "assistant", "lone")]
    turns = spark.createDataFrame(odd, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {1: (3, 12), 2: (2, 0), None: (1, 4)}
    assert got[1].turns_sha256 == hashlib.sha256("user\nhi\n</turn>\n\nassistant\n\nassistant\né <image 0>\\\n".encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256("é <image 0>\\".encode()).hexdigest()
    assert format_conversations(turns.limit(0)).count() == 0


def test_attachments_are_recorded_in_order(spark):
    part = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None), ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 3)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, text array<{part}>")
    row = format_conversations(turns).collect()[0]
    assert [tuple(a) for a in row.attachments] == [(0, "image", "a.png", 4), (1, "audio", "b.wav", 50), (2, "document", "c.pdf", 3000)]
    assert row.text == '<turn "user">\nsee \n<image 0>\n\n<audio 1>\n\n<document 2>\n\n</turn>\n'


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}


def test_similar_vectors(spark):
    random = np.random.default_rng(0)
    base = random.normal(size=(30, 16))
    vectors = np.concatenate([base, base[:12] + random.normal(size=(12, 16)) * 0.15, base[:3]])
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)] + [(90, None, 0), (91, [0.0] * 16, 0), (92, [float("nan")] * 16, 0), (93, [], 0), (94, base[0].tolist(), None), (95, [1.0, None], 0)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 3
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(vectors), dtype=bool)
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [got[i].n_links for i in range(len(vectors))] == linked.sum(axis=1).tolist() and linked.any()
    assert all(got[i].component_id == min([i, *np.flatnonzero(linked[i])]) for i in range(30))
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(90, 96))
