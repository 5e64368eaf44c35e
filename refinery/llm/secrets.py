"""Secrets in texts: known forms, and random strings told apart by character Markov models.

Two first-order models give the probability of each character after the one before it: one of random
strings, one of ordinary identifiers.  They are trained from samples that the known forms label: what
follows ``token =`` and the like is random, other long words are ordinary.  A long run of key
characters is a secret if the random model explains it better by a clear log-likelihood ratio.  All work
on texts is done by built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Form:
    """A known form; a match counts if its group ``of`` has ``least`` characters or more."""

    kind: str
    pattern: str
    of: int = 0
    least: int = 1


#: Known forms of secrets, in the order in which equal starts are listed.
FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Form("access", r"AKIA[A-Z0-9]+", 0, 20),
    Form("hex", r"[0-9a-f]{24,}"),
)
RANDOM = Form("random", r"[A-Za-z0-9+/_=-]{20,}")

#: Texts from which each model is trained at most, and the characters that it tells apart ("!" to "~").
TRAINING_TEXTS, FIRST_CHAR, CHARS = 4000, 33, 94
#: Least log-likelihood ratio of a secret, in all and per character pair.
LEAST_RATIO, LEAST_MEAN_RATIO = 10.0, 0.5

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,text:string>>"


def _spans(text: Column, form: Form, rank: int) -> Column:
    """All matches of a form, with start and end in characters: what lies between two matches is what
    splitting at the pattern leaves."""
    matches = F.regexp_extract_all(text, F.lit(f"({form.pattern})" if not form.pattern.startswith("(?i)") else f"(?i)({form.pattern[4:]})"), F.lit(1))
    pieces = F.arrays_zip(F.split(text, form.pattern, -1).alias("gap"), matches.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        first = done["at"] + F.length(piece["gap"])
        last = first + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(first.alias("start"), F.lit(rank).alias("rank"), last.alias("end"), F.lit(form.kind).alias("kind"), piece["match"].alias("text"))
        return F.struct(last.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    long_enough = lambda s: s["text"].isNotNull() & (F.length(F.regexp_extract(s["text"], form.pattern, form.of)) >= form.least)
    found = F.filter(F.aggregate(pieces, start, step, lambda done: done["spans"]), long_enough)
    return F.when(F.regexp_like(text, F.lit(form.pattern)), found).otherwise(F.array().cast(_SPANS))


def _pair_counts(strings: DataFrame) -> dict[int, int]:
    """How often each pair of adjacent characters occurs in ``strings.text``."""
    pairs = strings.where("length(text) > 1").select("text", F.explode(F.sequence(F.lit(1), F.length("text") - 1)).alias("i"))
    rows = pairs.select(_pair(F.col("text"), F.col("i")).alias("pair")).groupBy("pair").count().collect()  # one row a pair
    return {r["pair"]: r["count"] for r in rows}


def _pair(text: Column, i: Column) -> Column:
    return (F.ascii(F.substring(text, i, 1)) - FIRST_CHAR) * CHARS + F.ascii(F.substring(text, i + 1, 1)) - FIRST_CHAR


def log_ratios(random: dict[int, int], ordinary: dict[int, int]) -> list[float]:
    """log P(next | previous, random) / P(next | previous, ordinary) for each pair.  A pair's frequency is
    smoothed with ``CHARS`` pairs that follow the frequency of the next character alone."""

    def model(counts: dict[int, int]) -> list[float]:
        before, after, chars = [0] * CHARS, [1] * CHARS, range(CHARS)
        for pair, n in counts.items():
            before[pair // CHARS] += n
            after[pair % CHARS] += n
        share = [n / sum(after) for n in after]
        return [log((counts.get(a * CHARS + b, 0) + CHARS * share[b]) / (before[a] + CHARS)) for a in chars for b in chars]

    return [r - o for r, o in zip(model(random), model(ordinary), strict=True)]


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float] | None:
    """Log ratios from up to ``TRAINING_TEXTS`` texts with a known form and as many others, chosen by a hash
    of the id.  None if no text has a known form."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    assign = FORMS[0]
    draw = F.xxhash64(F.col("id"), F.lit("secret sample"))
    first = texts.select("id", F.regexp_extract("text", assign.pattern, assign.of).alias("text"))
    random = first.where(F.length("text") >= 16).orderBy(draw, "id").limit(TRAINING_TEXTS)
    some = F.broadcast(texts.select("id").orderBy(draw, "id").limit(TRAINING_TEXTS))  # ids only
    words = texts.join(some, "id", "left_semi").select(F.explode(F.split("text", r"[^A-Za-z_]+")).alias("text")).where(F.length("text") >= 8)
    counts = _pair_counts(random)
    return log_ratios(counts, _pair_counts(words)) if counts else None


def find_secrets(docs: DataFrame, ratios: list[float] | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``spans``, an array of start, rank, end (in characters, end
    exclusive), kind and text, in order of start and kind.  Known forms are always listed; a random
    string is added where it overlaps none of them.  Null text counts as empty and has no spans; without
    ``ratios`` only known forms are found."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.select("doc_id", F.concat(*[_spans(F.col("text"), f, i) for i, f in enumerate(FORMS)]).alias("known"), _spans(F.col("text"), RANDOM, len(FORMS)).alias("runs"))
    if ratios is None:
        return rows.select("doc_id", F.array_sort("known").alias("spans"))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")  # folded to a constant

    def random(span: Column) -> Column:
        # A run is cut into characters once, so the work grows with its length alone.
        codes = F.transform(F.split(span["text"], "(?!^)(?!$)"), lambda c: F.ascii(c) - FIRST_CHAR)
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.get(table, a * CHARS + b))
        return F.aggregate(pairs, F.lit(0.0), lambda total, ratio: total + ratio) >= F.greatest(F.lit(LEAST_RATIO), LEAST_MEAN_RATIO * F.length(span["text"]))

    alone = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return rows.select("doc_id", F.array_sort(F.concat("known", F.filter("runs", lambda s: alone(s) & random(s)))).alias("spans"))
