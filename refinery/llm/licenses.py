"""Licence notices in texts, found through a positional index of rare words.

Every template of a licence notice is a word sequence.  The index holds, for each template, its
rarest words by inverse document frequency over the whole corpus, with their positions.  A word of a
text that is in the index proposes where a template would begin; there all its words are compared by
relative position.  A place counts if enough of the template's rarity is matched and its mandatory key
phrase is complete.  All work on texts is done by built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of ASCII letters, digits and characters beyond ASCII; this is what lies between.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Rarest words of a template that the index holds, and the share of its rarity that a place must match.
INDEXED_WORDS, LEAST_SHARE = 3, 0.7

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """``key`` is the phrase within ``text`` that must be complete; all of it by default."""

    label: str
    text: str
    key: str = ""

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_positions(self) -> list[int]:
        key = (self.key or self.text).split()
        first = next(i for i in range(len(self.words)) if self.words[i : i + len(key)] == key)
        return list(range(first, first + len(key)))


#: Short phrases that name a licence by themselves.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
#: Sentences of common licence notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl", "gnu general public license as published by the free software foundation", "gnu general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("cc-by-sa", "cc by sa"),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def inverse_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """log(texts / texts with the word), smoothed, for each word that occurs in ``words.words``."""
    own = F.array_distinct(F.transform(F.filter("words", lambda w: F.lower(w).isin(vocabulary)), F.lower))
    rows = words.select(F.explode(F.concat(own, F.array(F.lit("")))).alias("word")).groupBy("word").count().collect()  # one row a word
    counts = {r["word"]: r["count"] for r in rows}
    return {w: log((counts[""] + 1) / n) for w, n in counts.items() if w}


def _indexed(template: Template, rarity: dict[str, float]) -> list[str]:
    """The rarest words of a template that occur in the corpus; none if a word of its key never does."""
    if any(template.words[i] not in rarity for i in template.key_positions):
        return []
    return sorted(rarity.keys() & template.words, key=lambda w: (-rarity[w], w))[:INDEXED_WORDS]


def _places(template: Template, rarity: dict[str, float]) -> Column:
    """Array of (start, share) where a template stands, from the columns ``words`` and ``found``."""
    words, rare = template.words, _indexed(template, rarity)
    if not rare:
        return F.array().cast("array<struct<start:int,share:double>>")

    def begins(i: int) -> Column:
        return F.transform(F.filter("found", lambda f: f["word"] == words[i]), lambda f: f["at"] - i)

    starts = [begins(i) for i, w in enumerate(words) if w in rare]
    same = lambda start, i: F.coalesce(F.translate(F.get("words", start + i), _UPPER, _LOWER) == words[i], F.lit(False))
    weight = [rarity.get(w, max(rarity.values())) for w in words]

    def compare(start: Column) -> Column:
        share = reduce(add, [F.when(same(start, i), weight[i]).otherwise(0.0) for i in range(len(words))]) / sum(weight)
        key = reduce(and_, [same(start, i) for i in template.key_positions])
        return F.struct(start.alias("start"), F.when(key, F.least(share, F.lit(1.0))).otherwise(0.0).alias("share"))

    return F.filter(F.transform(F.array_distinct(F.concat(*starts)), compare), lambda p: p["share"] >= LEAST_SHARE)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_words``, ``phrases`` (array of label and start, in words from 0, of
    every place of ``PHRASES``), ``notices`` (labels of the other templates found, distinct) and ``score``, the
    largest matched share.  Null text counts as empty; rows that repeat an id stay apart."""
    words = docs.select(F.col(id_col).cast("long").alias("doc_id"), _words(F.col(text_col)).alias("words"))
    vocabulary = sorted({w for t in PHRASES + NOTICES for w in t.words})
    rarity = inverse_frequencies(words, vocabulary)
    index = sorted({w for t in PHRASES + NOTICES for w in _indexed(t, rarity)})
    found = F.filter(
        F.transform("words", lambda w, i: F.struct(F.lower(w).alias("word"), i.alias("at"))),
        lambda f: f["word"].isin(index),
    )
    places = words.withColumn("found", found).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        *[_places(t, rarity).alias(f"phrase_{i}") for i, t in enumerate(PHRASES)],
        *[_places(t, rarity).alias(f"notice_{i}") for i, t in enumerate(NOTICES)],
    )

    def labelled(column: str, label: str) -> Column:
        return F.transform(column, lambda p: F.struct(F.lit(label).alias("label"), p["start"].alias("start"), p["share"].alias("share")))

    both = places.select(
        "doc_id",
        "n_words",
        F.concat(*[labelled(f"phrase_{i}", t.label) for i, t in enumerate(PHRASES)]).alias("phrases"),
        F.concat(*[labelled(f"notice_{i}", t.label) for i, t in enumerate(NOTICES)]).alias("others"),
    )
    return both.select(
        "doc_id",
        "n_words",
        F.transform("phrases", lambda p: F.struct(p["label"].alias("label"), p["start"].alias("start"))).alias("phrases"),
        F.array_distinct(F.transform("others", lambda p: p["label"])).alias("notices"),
        F.coalesce(F.array_max(F.transform(F.concat("phrases", "others"), lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
