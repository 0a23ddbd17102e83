"""Secrets in texts: known forms by pattern, unknown ones by how random their characters are.

Two Markov models give the odds of each character after the one before it, in random strings
and in ordinary words and identifiers.  A long string whose log-likelihood ratio speaks
clearly for random is a secret of kind ``random``.  Everything here is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvlforge.functions.numbers import let
from tvlforge.session import shared_dir

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
LONG = r"[A-Za-z0-9+/_=-]{20,}"
LEAST = {"assign": 6, "access": 20, "hex": 24}
#: Documents whose words, and random strings whose characters, the models are trained on.
SAMPLE_DOCS = 4_000
SAMPLE_STRINGS = 4_000
#: Natural log of the odds that a string needs, for and per character.
LEAST_ODDS = 12.0
LEAST_EACH = 0.5
CODES = 128
#: Numbers summed in one go; time per match stays about level up to the square of this many matches in a text.
BLOCK = 256


def short_totals(numbers: Column) -> Column:
    """For each number the sum of those before it.  Every step copies the list so far, so lists must be short."""
    empty = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before"))
    step = lambda a, n: F.struct((a["sum"] + n).alias("sum"), F.concat(a["before"], F.array(a["sum"])).alias("before"))
    return F.aggregate(numbers, empty, step, lambda a: a["before"])


def running_totals(numbers: Column) -> Column:
    """For each number the sum of those before it: within blocks of ``BLOCK``, plus what the earlier blocks hold."""
    total = lambda block: F.aggregate(block, F.lit(0), lambda a, n: a + n)
    starts = lambda v: F.filter(F.sequence(F.lit(1), F.size(v) + 1, F.lit(BLOCK)), lambda i: i <= F.size(v))
    blocks = let(numbers, lambda v: F.transform(starts(v), lambda i: F.slice(v, i, F.lit(BLOCK))))
    return let(blocks, lambda b: F.flatten(F.zip_with(b, short_totals(F.transform(b, total)), lambda x, low: F.transform(short_totals(x), lambda n: n + low))))


def spans(text: Column, pattern: str, matches: Column, good: Column) -> Column:
    """``start, end`` in characters of the matches whose entry in ``good`` is true.

    The text between matches comes from splitting at the same pattern, so lengths add up to positions.
    """
    gaps = F.split(text, pattern, -1)
    steps = F.arrays_zip(F.transform(F.slice(gaps, 1, F.size(matches)), F.length).alias("gap"), F.transform(matches, F.length).alias("size"), good.alias("good"))

    def placed(s: Column) -> Column:
        before = running_totals(F.transform(s, lambda m: m["gap"] + m["size"]))
        start = lambda m, low: low + m["gap"]
        return F.zip_with(s, before, lambda m, low: F.struct(m["good"].alias("good"), start(m, low).alias("start"), (start(m, low) + m["size"]).alias("end")))

    return F.transform(F.filter(let(steps, placed), lambda m: m["good"]), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))


def apart(random: Column, base: Column) -> Column:
    """The ``random`` spans, in order and disjoint, that overlap no ``base`` span.

    All edges are sorted once.  A span is free if as many base spans end before it as begin before its end.
    """
    edge = lambda at, rank, begins, ends: F.struct(at.alias("at"), F.lit(rank).alias("rank"), F.lit(begins).alias("begins"), F.lit(ends).alias("ends"))
    edges = F.concat(
        F.transform(base, lambda s: edge(s["end"], 0, 0, 1)), F.transform(random, lambda s: edge(s["start"], 1, 0, 0)),
        F.transform(random, lambda s: edge(s["end"], 1, 0, 0)), F.transform(base, lambda s: edge(s["start"], 2, 1, 0)),
    )

    def counted(e: Column) -> Column:
        zipped = F.arrays_zip(
            F.transform(e, lambda x: x["rank"]).alias("rank"), running_totals(F.transform(e, lambda x: x["begins"])).alias("begun"),
            running_totals(F.transform(e, lambda x: x["ends"])).alias("ended"),
        )
        return F.filter(zipped, lambda x: x["rank"] == 1)

    free = lambda c: F.filter(random, lambda _, i: F.get(c, i * 2 + 1)["begun"] == F.get(c, i * 2)["ended"])
    return let(let(F.sort_array(edges), counted), free)


def sample_strings(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_strings: int = SAMPLE_STRINGS) -> DataFrame:
    """Labelled training rows ``value, random``: words of some documents, and random strings in three common alphabets.

    The random strings are digests of running numbers, made up for training.
    """
    order = F.xxhash64("doc_id")
    chosen = docs.where("text is not null").select(order.alias("chosen")).distinct().orderBy("chosen").limit(sample_docs)
    first = docs.join(F.broadcast(chosen), order == F.col("chosen"), "left_semi")  # at most sample_docs rows
    words = first.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9_+/=-]+"), F.lit(0))).alias("value"), F.lit(False).alias("random"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    plain = F.base64(F.unhex(digest))
    alphabets = F.array(digest, plain, F.upper(F.regexp_replace(plain, "[^A-Za-z0-9]", "")))
    made = docs.sparkSession.range(sample_strings).select(F.explode(alphabets).alias("value"), F.lit(True).alias("random"))
    return words.where(F.length("value") >= 4).unionByName(made)


def train_odds(labelled: DataFrame) -> Column:
    """The log ratio of both models for each pair of ASCII characters, as one constant array of ``CODES`` squared numbers."""
    letters = F.transform(F.split("value", ""), F.ascii)
    pairs = F.zip_with(F.concat(F.array(F.lit(0)), letters), letters, lambda a, b: a * CODES + b)
    rows = labelled.select("random", F.explode(pairs).alias("pair")).where("pair is not null").groupBy("random", "pair").count().collect()
    counts = {True: [0.0] * CODES**2, False: [0.0] * CODES**2}
    for r in rows:
        if 0 <= r.pair < CODES**2:
            counts[r.random][r.pair] += r["count"]
    odds = []
    for a in range(CODES):
        both = [counts[k][a * CODES : (a + 1) * CODES] for k in (True, False)]
        rates = [[(n + 0.5) / (sum(row) + 0.5 * 66) for n in row] for row in both]
        odds += [math.log(x / y) for x, y in zip(*rates, strict=True)]
    return F.split(F.lit(",".join(f"{x:.4f}" for x in odds)), ",").cast("array<double>")


def log_odds(value: Column, odds: Column) -> Column:
    """Log-likelihood ratio of a string, random against ordinary, in one pass over its characters."""
    return F.aggregate(
        F.split(value, ""), F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last")),
        lambda a, c: F.struct((a["sum"] + F.coalesce(F.get(odds, a["last"] * CODES + F.ascii(c)), F.lit(0.0))).alias("sum"), F.ascii(c).alias("last")),
        lambda a: a["sum"],
    )


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """One row per document row: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random``.

    Spans are ``kind:start:end`` in characters, end exclusive, in order of start and then
    assign, access, hex, random, joined by commas.  ``base_sha256`` hashes the first three kinds,
    which are found by pattern.  A random string counts only where no pattern matched; digits alone
    are numbers, not secrets.  Null and empty texts have no spans.  Every whole text is searched,
    and other columns are ignored.  ``labelled`` (``value, random``) replaces the default training rows.
    """
    shared_dir(docs.sparkSession)
    odds = train_odds(labelled if labelled is not None else sample_strings(docs))
    text = F.col("text")
    rows = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX[:-1] + "{24,}", "long": LONG}
    # A run of hex digits is matched as a whole or not at all, so its least length can be in the pattern.
    rows = rows.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()))
    none = F.array().cast("array<struct<start: int, end: int>>")
    value_size = F.transform(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= LEAST["assign"])
    long_enough = lambda k: F.transform(k, lambda m: F.length(m) >= LEAST[k])
    good = {"assign": value_size, "access": long_enough("access"), "hex": long_enough("hex")}
    random = lambda m: F.when(m.rlike("[A-Za-z]"), log_odds(m, odds) >= F.greatest(F.lit(LEAST_ODDS), LEAST_EACH * F.length(m))).otherwise(False)
    rows = rows.withColumn("is_random", F.transform("long", random))
    found = {k: F.when(F.size(k) > 0, spans(text, patterns[k], F.col(k), good[k])).otherwise(none) for k in good}
    found["random"] = F.when(F.exists("is_random", lambda x: x), spans(text, LONG, F.col("long"), F.col("is_random"))).otherwise(none)
    rows = rows.select("doc_id", *(v.alias(k) for k, v in found.items()))
    tagged = lambda k, i: F.transform(k, lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("rank"), s["end"].alias("end"), F.lit(k).alias("kind")))
    rows = rows.withColumn("base", F.array_sort(F.concat(*(tagged(k, i) for i, k in enumerate(good)))))
    rows = rows.withColumn("random", F.when(F.size("random") > 0, apart(F.col("random"), F.col("base"))).otherwise(none))
    joined = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    size = lambda k: F.size(k).cast("long").alias(f"n_{k}")
    return rows.select(
        "doc_id", *(size(k) for k in good), F.sha2(joined("base"), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("base", tagged("random", 3)))).alias("spans"), size("random"),
    )
