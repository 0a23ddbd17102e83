"""Find benchmark passages in documents by winnowing.

Both sides keep the smallest hash of every ``WINDOW - GRAM + 1`` consecutive word grams.
Equal passages of ``WINDOW`` words keep the same gram, so none is missed.  A kept gram
travels with the words around it; after the join these are compared word by word, and
runs of at least ``WINDOW`` equal words are hits.  Shorter benchmark items are looked up
whole, by every run of their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlforge.llm.words import NOT_ALNUM, SMALL_SLICE_BYTES, Words, grams, slices
from tvlforge.session import shared_dir

WINDOW = 10
GRAM = 5
#: Documents only send grams whose leading bits some item has too: a table of 2^22 bits, whatever the benchmark's size.
FILTER_BITS = 22
SALTS = 8
SEED = pa.struct([("length", pa.int32()), ("gram", pa.int64()), ("at", pa.int32()), ("lead", pa.int32()), ("around", pa.binary())])
SEED_SQL = "array<struct<length: int, gram: long, at: int, lead: int, around: binary>>"


def kept_grams(g: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest of each ``width`` consecutive grams, the last one on a tie."""
    m = len(g) - width + 1
    if m <= 0:
        return np.empty(0, dtype=np.int64)
    low, at = g[width - 1 :].copy(), np.full(m, width - 1, dtype=np.int8)
    for j in range(width - 2, -1, -1):
        less = g[j : j + m] < low
        low[less], at[less] = g[j : j + m][less], j
    chosen = np.zeros(len(g), dtype=bool)
    chosen[np.arange(m) + at] = True
    return np.flatnonzero(chosen)


def seeds(words: Words, lengths: Iterable[int], window: int, gram: int, found: Callable[[np.ndarray], np.ndarray]) -> list[list[dict]]:
    """For each text the grams that ``found`` lets through: winnowed ones (length 0) and whole runs of ``lengths`` words."""
    out: list[list[dict]] = [[] for _ in words.first[1:]]
    h = words.hashes()
    for length in [0, *lengths]:
        size = length or gram
        g = grams(h, size)
        at = np.arange(len(g)) if length else kept_grams(g, window - gram + 1)
        at = at[found(g[at])]
        doc = np.searchsorted(words.first, at, side="right") - 1
        for p, d, v in zip(at.tolist(), doc.tolist(), g[at].view(np.int64).tolist(), strict=True):
            a, b = int(words.first[d]), int(words.first[d + 1])
            if p + size <= b:
                low, high = (p, p + size) if length else (max(a, p - window + gram), min(b, p + window))
                out[d].append({"length": length, "gram": v, "at": p - a, "lead": p - low, "around": words.text(low, high)})
    return out


def find_seeds(filter_bits: bytes | None, lengths: list[int], window: int, gram: int) -> Callable:
    """A task that adds word counts and seeds to rows of (id columns, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if filter_bits is None else np.unpackbits(np.frombuffer(filter_bits, dtype=np.uint8)).astype(bool)

        def found(g: np.ndarray) -> np.ndarray:
            return np.ones(len(g), dtype=bool) if table is None else table[g >> np.uint64(64 - FILTER_BITS)]

        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            words = Words(part.column("text"), NOT_ALNUM)
            counts = np.diff(words.first)
            if table is None:  # items: a short one is a single run of all its words
                rows = [[] for _ in counts]
                for i, n in enumerate(counts.tolist()):
                    if n:
                        own = Words([words.text(int(words.first[i]), int(words.first[i + 1]))], NOT_ALNUM)
                        rows[i] = [s for s in seeds(own, [n] if n < window else [], window, gram, found)[0] if bool(s["length"]) == (n < window)]
            else:
                rows = seeds(words, lengths, window, gram, found)
            kept = [part.column(c) for c in part.schema.names if c != "text"]
            names = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(counts, pa.int64()), pa.array(rows, pa.list_(SEED))], [*names, "n_words", "seeds"])

    return run


def extend(window: int) -> Callable:
    """A task that compares the words around equal grams and returns the hit range of each pair."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for row, item, length, at, lead, around, item_lead, item_around in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a, b = around.split(b" "), item_around.split(b" ")
                if length:
                    if a == b:
                        out.append((row, item, at, at + length))
                    continue
                left = right = 0
                while left < min(lead, item_lead) and a[lead - left - 1] == b[item_lead - left - 1]:
                    left += 1
                while lead + right < len(a) and item_lead + right < len(b) and a[lead + right] == b[item_lead + right]:
                    right += 1
                if right and left + right >= window:
                    out.append((row, item, at - left, at + right))
            columns = list(zip(*out, strict=True)) or [[], [], [], []]
            types = (pa.int64(), pa.string(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["row", "item", "start", "stop"])

    return run


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per document row: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, text_hash``.

    Words are runs of letters and digits, A-Z in lower case.  A word is hit when it lies in a
    run of ``window`` words that an item has too; an item with fewer words must occur whole.
    ``n_items`` counts items with a hit, and ``items_sha256`` hashes their ids, sorted as text
    and joined by commas (an item without an id has the empty id).  Null and empty texts have no
    words; empty items match nothing; an empty benchmark or table of documents gives no hits or
    no rows.  Rows that repeat an id are judged one by one, and other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    item_rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text"))
    items = item_rows.mapInArrow(find_seeds(None, [], window, gram), f"item string, n_words long, seeds {SEED_SQL}")
    items = items.select("item", F.inline("seeds")).drop("at").distinct().checkpoint()
    slots = items.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("slot")).distinct().toArrow().column("slot").to_numpy()
    table = np.zeros(1 << FILTER_BITS, dtype=bool)
    table[slots.astype(np.int64)] = True
    lengths = sorted(r[0] for r in items.where("length > 0").select("length").distinct().collect())

    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        find_seeds(np.packbits(table).tobytes(), lengths, window, gram),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, row long, n_words long, seeds {SEED_SQL}",
    ).checkpoint()
    # A passage can be in many documents: its gram is dealt to several tasks, with the items' side copied to each.
    mine = found.select("row", F.inline("seeds")).withColumn("salt", F.pmod("row", F.lit(SALTS)))
    theirs = items.select("item", "length", "gram", F.col("lead").alias("item_lead"), F.col("around").alias("item_around"))
    theirs = theirs.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    pairs = mine.join(theirs, ["length", "gram", "salt"]).select("row", "item", "length", "at", "lead", "around", "item_lead", "item_around")
    hits = pairs.mapInArrow(extend(window), "row long, item string, start int, stop int").distinct()
    hit = F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("stop") - 1))))
    by_row = hits.groupBy("row").agg(F.size(hit).cast("long").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    out = found.drop("seeds").join(by_row, "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "text_hash",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """The documents, with all their columns, that share no run of ``window`` words with an item."""
    bad = find_overlaps(docs, benchmark, window, gram).where("contaminated").select(F.struct("doc_id", "text_hash").alias("bad_key")).distinct()
    key = F.struct("docs.doc_id", F.xxhash64("docs.text").alias("text_hash"))
    return docs.alias("docs").join(bad.alias("bad"), key == F.col("bad.bad_key"), "left_anti")
