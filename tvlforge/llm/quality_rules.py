"""Quality rules: a table of thresholds on text measures, compiled into one projection.

Every measure and every threshold is a column expression, so Spark judges a text where it
is read, without shuffles or user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
ELLIPSIS = r"(\.\.\.|…)[\x20\x09-\x0D]*$"
#: Words in a run that counts as repeated when the text has it twice.
WINDOW = 5
#: Frequent function words of English, German, Spanish and French.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from or an not have "
    "der die das und ist von zu den mit dem ein eine im für auf sich nicht auch es "
    "el la los las de que y en un una por con no para su al del se lo como "
    "le les et est dans des du une pour par sur au ne pas qui plus ce il"
).split()


class Rule(NamedTuple):
    """A text passes while ``least <= measure <= most``.  A bound of None is open, and an undefined ratio passes."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: What every text must meet.
BASE_RULES = (Rule("too short", "n_words", least=10), Rule("repeats itself", "repeated_word_share", most=0.2))
#: The default table: the base rules and what else marks a text as junk.
RULES = (
    *BASE_RULES,
    Rule("odd word length", "mean_word_chars", least=2, most=15),
    Rule("mostly symbols", "symbols_per_word", most=0.3),
    Rule("no function words", "stop_word_share", least=0.02),
    Rule("repeated lines", "repeated_line_share", most=0.4),
    Rule("cut lines", "ellipsis_line_share", most=0.5),
)


def failed_rules(rules: Sequence[Rule]) -> Column:
    """The names of the rules that a row of measures breaks, as one array expression."""
    broken = []
    for r in rules:
        value = F.col(r.measure)
        outside = [value < r.least] if r.least is not None else []
        outside += [value > r.most] if r.most is not None else []
        broken += [F.when(o, F.lit(r.name)) for o in outside]
    return F.array_distinct(F.array_compact(F.array(*broken))) if broken else F.array().cast("array<string>")


def measure(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the counts and ratios that rules can name, one row per document row.

    Counts: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (lines with
    a word), ``n_dup_lines`` (equal to an earlier line), ``n_repeat_words`` (words in five-word runs that
    occur at least twice) and ``n_stop_words``.  Ratios are null where they would divide by zero.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*keep, text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    rows = rows.select("*", lines.alias("lines"), hashes.alias("hashes"))
    run = lambda h, i: F.xxhash64(h, *(F.get("hashes", i + j) for j in range(1, WINDOW)))
    runs = F.slice(F.transform("hashes", run), F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    rows = rows.select("*", runs.alias("runs"))
    # Distinct hashes prove that no run repeats.  Other texts sort their runs by the words themselves:
    # equal ones become neighbours, and their places add up to the words they cover.
    place = lambda h, i: F.struct(F.slice("words", i + 1, F.lit(WINDOW)).alias("run"), i.alias("at"))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    rows = rows.select("*", F.when(repeats, F.sort_array(F.transform("runs", place))).alias("placed"))
    same = lambda p, i: F.coalesce(p["run"] == F.get("placed", i)["run"], F.lit(False))
    twins = F.filter("placed", lambda p, i: same(p, i + 1) | ((i > 0) & same(p, F.greatest(i - 1, F.lit(0)))))
    rows = rows.select("*", F.sort_array(F.transform(twins, lambda p: p["at"])).alias("at"))
    steps = F.zip_with("at", F.slice("at", F.lit(2), F.greatest(F.size("at"), F.lit(0))), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    count = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.aggregate(steps, F.lit(0), lambda a, b: a + b), F.lit(0)),
        "n_stop_words": F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_cut_lines": F.size(F.filter("lines", lambda line: line.rlike(ELLIPSIS))),
    }
    rows = rows.select(*keep, *(c.cast("long").alias(k) for k, c in count.items()))
    ratio = lambda a, b: F.try_divide(F.col(a), F.col(b))
    return rows.select(
        "*", ratio("word_chars", "n_words").alias("mean_word_chars"), ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_repeat_words", "n_words").alias("repeated_word_share"), ratio("n_stop_words", "n_words").alias("stop_word_share"),
        ratio("n_dup_lines", "n_lines").alias("repeated_line_share"), ratio("n_cut_lines", "n_lines").alias("ellipsis_line_share"),
    )


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document row: ``doc_id``, all measures, ``base_failed``, ``kept`` and ``failed`` (names of broken rules).

    Words are runs of anything but ASCII white space, and lines end at line feeds.  ``base_failed``
    tells whether a base rule is broken, and ``kept`` whether no rule at all is.  Null and empty texts
    have no words, so they are too short.  Repeated rows are judged one by one, an empty table gives
    no rows, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    own = [r for r in rules if r not in BASE_RULES]
    base, more = failed_rules(BASE_RULES), failed_rules(own)
    rows = measure(docs).select("*", base.alias("base"), F.concat(base, more).alias("failed"))
    return rows.select("*", (F.size("base") > 0).alias("base_failed"), (F.size("failed") == 0).alias("kept")).drop("base")
