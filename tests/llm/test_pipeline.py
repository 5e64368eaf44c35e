"""Stages of the corpus pipeline on documents made up for the test, whose ids are missing or repeated."""

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string, row string"


def kept(spark, stage, rows):
    docs = spark.createDataFrame([(i, t, "a", lang, "x") for i, t, lang in rows], SCHEMA)
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in got.collect())


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (5, texts[3])]
    for stage in (corpus_pipeline.distinct_texts, corpus_pipeline.distinct_contents):
        assert kept(spark, stage, [(*r, None) for r in rows]) == Counter(set(rows))


def test_a_rejected_row_takes_no_other_along(spark):
    english = [f"the house and the garden of number {i} are with the others" for i in range(60)]
    german = [f"das haus und der garten nummer {i} sind nicht bei den anderen" for i in range(60)]
    rows = [(None, t, "en") for t in english] + [(7, t, "de") for t in german]
    assert kept(spark, corpus_pipeline.known_languages, [*rows, (None, None, None), (7, "123", None)]) == Counter((i, t) for i, t, _ in rows)


def test_documents_without_id_are_mixed_one_by_one(spark):
    got = kept(spark, corpus_pipeline.balanced_sources, [(None, f"text {i}", None) for i in range(200)])
    assert len(set(got.values())) > 1 and 0 < len(got) < 200
