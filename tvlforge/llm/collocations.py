"""Frequent phrases by multikey quicksort of suffixes, scored by how tightly their words belong together.

A phrase can only be frequent when its words, word pairs and triples are.  Three counting passes
find those, each with the help of the one before, and leave tables of hash bits, which let the last
pass send only suffixes that can matter, cut at the first triple that can't.  Equal suffixes are summed, then routed by their
three leading words, so a task holds every suffix of the phrases it counts.  There a
three-way quicksort by one word after another puts equal phrases into one partition: its
size is the phrase's count, and a partition below the wanted count is abandoned.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvlforge.llm.words import Words, mix, slices
from tvlforge.session import shared_dir

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
#: A shorter phrase is dropped when a longer one around it has at least this share of its count, in percent.
ABSORBED = 100
#: Products of counts can pass 64 bits, but not 38 digits.
SCORE = "cast(1000 * a as decimal(20)) * cast(n as decimal(18)) div (cast(l as decimal(19)) * cast(r as decimal(19)))"
#: Bits of the tables that tell which words, pairs and triples may be frequent: 8 MB each, whatever the corpus.
TABLE_BITS = 26
#: Bits of a hashed pair or triple that are counted: enough to tell them apart, few enough to shuffle cheaply.
GRAM_BITS = 40
#: Suffixes that are sorted at once, more only if one leading triple has more.
SORT_ROWS = 500_000
#: Suffixes that a task holds to sum equal ones before they leave it.
SUM_ROWS = 300_000

BREAKS = np.isin(np.arange(256), [10, 11, 12, 13, *b".,;:!?"])
SEPARATORS = BREAKS | np.isin(np.arange(256), [9, 32])
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Suffixes:
    """Words of a slice of texts with, for each, a hash of language and word and whether the next word is in the same piece."""

    def __init__(self, part: pa.RecordBatch):
        self.words = Words(part.column("text"), SEPARATORS)
        langs = part.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(self.words.first))
        salt = np.array([zlib.crc32(x.encode()) for x in self.langs], dtype=np.uint64) * _ODD
        self.key = mix(self.words.hashes() + salt[self.lang])
        breaks = np.cumsum(BREAKS[self.words.data], dtype=np.int32)[self.words.start]
        text = np.repeat(np.arange(part.num_rows), np.diff(self.words.first))
        self.joined = (breaks[1:] == breaks[:-1]) & (text[1:] == text[:-1])

    def pair_keys(self) -> np.ndarray:
        return mix(self.key[:-1] * _ODD + self.key[1:])

    def frequent_pairs(self, pair_table: np.ndarray) -> np.ndarray:
        """For each word, whether it may start a frequent pair."""
        return np.append(self.joined & may_hold(pair_table, self.pair_keys()), False)

    def triple_keys(self) -> np.ndarray:
        return mix(self.pair_keys()[:-1] * _ODD + self.key[2:])


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - TABLE_BITS)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_table(slots: DataFrame) -> np.ndarray:
    """A table with one bit set per value of ``slot``; it is as large for any number of rows."""
    rows = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.uint64)
    table[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return table


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: ``lang, phrase, n`` of each word of a slice, and the number of all words under a null phrase."""
    for part in slices(batches):
        s = Suffixes(part)
        _, at, n = np.unique(s.key, return_index=True, return_counts=True)
        totals = np.bincount(s.lang, minlength=len(s.langs))
        langs = [s.langs[i] for i in s.lang[at].tolist()] + s.langs
        phrases = [s.words.bytes[a:b].decode() for a, b in zip(s.words.start[at].tolist(), s.words.end[at].tolist(), strict=True)]
        arrays = [pa.array(langs, pa.string()), pa.array(phrases + [None] * len(totals), pa.string()), pa.array(np.concatenate([n, totals]), pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["lang", "phrase", "n"])


def word_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: the table slot of each single word, given as ``lang, text``."""
    for part in slices(batches):
        yield pa.RecordBatch.from_arrays([pa.array((Suffixes(part).key >> np.uint64(64 - TABLE_BITS)).view(np.int64))], ["slot"])


def gram_counts(keys: np.ndarray) -> pa.RecordBatch:
    """``gram, n``: how often each hash occurs, by its leading bits."""
    grams, n = np.unique(keys >> np.uint64(64 - GRAM_BITS), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n, pa.int64())], ["gram", "n"])


def count_pairs(word_table: np.ndarray) -> Callable:
    """A task that counts pairs of possibly frequent words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            s = Suffixes(part)
            good = may_hold(word_table, s.key)
            yield gram_counts(s.pair_keys()[s.joined & good[1:] & good[:-1]])

    return run


def count_triples(pair_table: np.ndarray) -> Callable:
    """A task that counts triples of possibly frequent pairs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            s = Suffixes(part)
            good = s.frequent_pairs(pair_table)
            yield gram_counts(s.triple_keys()[good[:-2] & good[1:-1]])

    return run


def frequent_grams(texts: DataFrame, count: Callable, least: int) -> np.ndarray:
    """The table of the pairs or triples that ``count`` finds at least ``least`` times."""
    grams = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return bit_table(grams.where(F.col("n") >= least).select(F.shiftright("gram", GRAM_BITS - TABLE_BITS).alias("slot")))


def summed(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, n`` with equal phrases added up, about ``rows`` rows at a time.

    The more text a task reads, the more often it meets the same phrases, so it sends fewer rows for each megabyte.
    """

    def total() -> Iterator[pa.RecordBatch]:
        sums = pa.Table.from_batches(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return iter(sums.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"]).to_batches())

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield from total()
            held = []
    if held:
        yield from total()


def cut_suffixes(pair_table: np.ndarray, triple_table: np.ndarray, longest: int) -> Callable:
    """A task that sums equal suffixes of up to ``longest`` words, cut at the first pair or triple that can't be frequent.

    Gives ``lang, phrase, n``: every pair, and every suffix of three words or more.
    """

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            s = Suffixes(part)
            pairs = s.pair_keys()
            good = s.frequent_pairs(pair_table)
            ends = np.flatnonzero(~np.append(good[:-2] & good[1:-1] & may_hold(triple_table, s.triple_keys()), False))
            at = np.flatnonzero(good)
            size = np.minimum(ends[np.searchsorted(ends, at)] - at + 2, longest)
            key = pairs[at]
            for j in range(2, longest):
                more = size > j
                key[more] = mix(key[more] * _ODD + s.key[at[more] + j])
            long = size > 2
            at, size, key = np.concatenate([at, at[long]]), np.concatenate([np.full(len(at), 2), size[long]]), np.concatenate([pairs[at], key[long]])
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            at, size = at[first], size[first]
            phrases = [s.words.text(a, b).decode() for a, b in zip(at.tolist(), (at + size).tolist(), strict=True)]
            langs = pa.array(s.langs, pa.string()).take(pa.array(s.lang[at]))
            yield pa.RecordBatch.from_arrays([langs, pa.array(phrases, pa.string()), pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(suffixes(batches), SUM_ROWS)

    return run


def frequent_prefixes(words: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of weighted rows of word numbers (-1 after the last word): a row, a length and a count of
    each prefix that occurs at least ``least`` times."""
    todo = [(np.arange(len(words)), 0)]
    while todo:
        rows, depth = todo.pop()
        if depth == words.shape[1] or n[rows].sum() < least:
            continue
        key = words[rows, depth]
        pivot = key[len(key) // 2]
        equal = rows[key == pivot]
        todo += [(rows[key < pivot], depth), (rows[key > pivot], depth)]
        count = int(n[equal].sum())
        if pivot >= 0 and count >= least:
            yield int(equal[0]), depth + 1, count
            todo.append((equal, depth + 1))


def whole_leads(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches in order of ``lead``, never cut within one lead."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        lead = b.column("lead").to_numpy()
        if held and sum(h.num_rows for h in held) >= rows:
            new = np.flatnonzero(lead != held[-1].column("lead")[-1].as_py())
            if len(new):
                yield pa.Table.from_batches([*held, b.slice(0, int(new[0]))])
                held, b = [], b.slice(int(new[0]))
        if b.num_rows:
            held.append(b)
    if held:
        yield pa.Table.from_batches(held)


def count_phrases(least: int, longest: int) -> Callable:
    """A task that counts the phrases of three words or more that start its suffixes; whole pairs pass as they are."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_leads(batches, SORT_ROWS):
            part = part.combine_chunks()
            langs, phrases, n = (part.column(c).chunk(0) for c in ("lang", "phrase", "n"))
            split = pc.split_pattern(phrases, " ")
            size = pc.list_value_length(split).to_numpy()
            words = np.full((len(size), longest + 1), -1, dtype=np.int32)
            words[:, 0] = langs.dictionary_encode().indices.to_numpy()
            row = np.repeat(np.arange(len(size)), size)
            words[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + 1] = split.flatten().dictionary_encode().indices.to_numpy()
            pairs, suffixes = np.flatnonzero(size == 2), np.flatnonzero(size > 2)
            found = [(int(suffixes[r]), d - 1, c) for r, d, c in frequent_prefixes(words[suffixes], n.to_numpy()[suffixes], least) if d > 3]
            at = np.concatenate([pairs, np.array([r for r, _, _ in found], dtype=np.int64)])
            starts = [" ".join(w[:d]) for w, (_, d, _) in zip(split.take(pa.array(at[len(pairs):])).to_pylist(), found, strict=True)]
            counts = np.concatenate([n.to_numpy()[pairs], np.array([c for _, _, c in found], dtype=np.int64)])
            arrays = [langs.take(pa.array(at)), pa.array(phrases.take(pa.array(pairs)).to_pylist() + starts, pa.string()), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "phrase", "n"])

    return run


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, n`` of every phrase of up to ``longest`` words that a language has at least ``least`` times.

    A row with a null phrase holds the number of all words of a language.  See ``collocations`` for
    what words and phrases are.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = texts.mapInArrow(count_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = words.where((F.col("n") >= least) | F.col("phrase").isNull()).checkpoint()
    word_table = bit_table(words.where("phrase is not null").select("lang", F.col("phrase").alias("text")).mapInArrow(word_slots, "slot long"))
    pair_table = frequent_grams(texts, count_pairs(word_table), least)
    triple_table = frequent_grams(texts, count_triples(pair_table), least)
    suffixes = texts.mapInArrow(cut_suffixes(pair_table, triple_table, longest), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    # A pair's sum is its count already.
    useful = suffixes.where((F.size(F.split("phrase", " ")) > 2) | (F.col("n") >= least))
    lead = F.xxhash64("lang", F.substring_index("phrase", " ", 3)).alias("lead")
    routed = useful.select("lang", "phrase", "n", lead).repartition("lead").sortWithinPartitions("lead")
    phrases = routed.mapInArrow(count_phrases(least, longest), "lang string, phrase string, n long")
    return words.unionByName(phrases)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, absorbed: int = ABSORBED, top: int = TOP) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces and
    tabs, with A-Z in lower case.  A phrase is two to ``longest`` words in a row within a piece that
    the language has ``a >= least`` times.  Cut in two after any of its words, its parts occur ``l``
    and ``r`` times; among ``n`` words the score is ``1000 a n / (l r)``, rounded down, for the cut
    where it is lowest (the first such cut).  A phrase goes when a longer one around it occurs at
    least ``absorbed`` percent as often.  The first ``top`` of each language by score, count and text
    stay, ``rank`` counting from 1.  A null language is ``und``; null and empty texts have no words;
    repeated rows count each time; an empty table gives no rows, and other columns are ignored.
    """
    counts = phrase_counts(docs, least, longest).checkpoint()
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda a, n: F.array_join(F.slice("words", a, n), " ")
    size = F.size("words")
    inner = phrases.where(size > 2).select("lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"), F.col("a").alias("around"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = phrases.join(inner, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {absorbed} * a")
    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    known = lambda side, n: counts.where("phrase is not null").select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    totals = counts.where("phrase is null").select("lang", "n")
    cuts = cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"]).join(totals, "lang")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
