"""Toxicity from a learned lexicon, matched with misspellings and read in context.

The lexicon holds words that toxic training documents use and others don't, and stems
whose many endings do.  Its trie is intersected with a Levenshtein automaton into one
state table, which all words of a slice walk together.  Terms inside quotation marks or
beside a reporting word count separately from plain ones, so a document that quotes
abuse isn't scored like one that utters it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlforge.llm.labelled import SAMPLE_ROWS, held_out, training_texts
from tvlforge.llm.words import NOT_ALNUM, Words, raw, slices
from tvlforge.session import shared_dir

FLAG_FROM = 0.7
STEM_SIZES = range(4, 11)
FUZZY_FROM = 5
LEAST_DOCS = 3
LEAST_LIFT = 20
#: What the lift must exceed at the lower end of its confidence interval, ``DEVIATIONS`` standard deviations wide on each side.
SURE_LIFT, DEVIATIONS = 7, 2
CONTEXT = 3
MOST_HITS = 3
END = b"\0"

NONE, NEAR, EXACT = 0, 1, 2
MARKS = [q.encode() for q in ('"', "“", "”", "„", "«", "»")]
REPORTING = {w.encode() for w in ("said", "says", "called", "word", "term", "quote", "quoted", "insult", "slur", "wort", "mot", "palabra")}


@dataclass
class Automaton:
    """States by byte class; ``accept`` says what a word that ends in a state is."""

    table: np.ndarray
    classes: np.ndarray
    accept: np.ndarray

    def match(self, words: Words) -> np.ndarray:
        """NONE, NEAR or EXACT for each word."""
        size = words.end - words.start
        state = np.zeros(len(size), dtype=np.int32)
        live, j = np.arange(len(size)), 0
        while len(live):
            state[live] = self.table[state[live], self.classes[words.data[words.start[live] + j]]]
            j += 1
            # State 1 has no way on and state 2 accepts whatever follows.
            live = live[(state[live] > 2) & (size[live] > j)]
        return self.accept[state]


def build_automaton(terms: list[bytes], stems: list[bytes]) -> Automaton:
    """Words within one edit of a term of ``FUZZY_FROM`` bytes or more, equal to a shorter term, or beginning with a stem; a stem of that length may have one edit, too."""
    children: list[dict[int, int]] = [{}]
    ends: dict[int, bytes] = {}
    sticky: set[int] = set()
    fuzzy: set[int] = set()
    begun = -1  # stands for the trie nodes of a word that begins with nearly a stem

    def insert(text: bytes) -> int:
        at = 0
        for c in text:
            if c not in children[at]:
                children.append({})
                children[at][c] = len(children) - 1
            at = children[at][c]
        return at

    for term in terms:
        ends[insert(term)] = term
    for stem in stems:
        sticky.add(insert(stem))
        if len(stem) >= FUZZY_FROM:
            fuzzy.add(insert(stem))
    alphabet = sorted({c for t in (*terms, *stems) for c in t})
    classes = np.zeros(256, dtype=np.int64)
    classes[alphabet] = np.arange(1, len(alphabet) + 1)

    def close(places: Iterable[tuple[int, int]]) -> frozenset:
        """Add lexicon letters that the word leaves out; keep the fewest edits of each trie node."""
        best: dict[int, int] = {}
        for node, edits in places:
            best[node] = min(best.get(node, 2), edits)
        for node in [n for n, e in best.items() if not e]:
            for child in children[node].values():
                best[child] = min(best.get(child, 2), 1)
        if begun in best or any(e and n in fuzzy for n, e in best.items()):
            # The word is near whatever follows; only an exact term or stem can say more.
            best = {n: e for n, e in best.items() if not e} | {begun: 1}
        return frozenset(best.items())

    def step(places: frozenset, c: int) -> frozenset:
        out = []
        for node, edits in places:
            if node == begun:
                out.append((begun, 1))
                continue
            if c in children[node]:
                out.append((children[node][c], edits))
            if not edits:
                out += [(node, 1), *((child, 1) for child in children[node].values())]
        return close(out)

    def accepted(places: frozenset) -> int:
        found = [EXACT if not e else NEAR for n, e in places if n in ends and (not e or len(ends[n]) >= FUZZY_FROM)]
        found += [NEAR for n, _ in places if n == begun]
        return max(found, default=NONE)

    start = close([(0, 0)])
    numbers = {start: 0, frozenset(): 1, "stem": 2}
    queue, table, accept = [start], {1: [1] * (len(alphabet) + 1), 2: [2] * (len(alphabet) + 1)}, {1: NONE, 2: EXACT}
    while queue:
        places = queue.pop()
        row = []
        for c in (-1, *alphabet):
            to = step(places, c)
            key = "stem" if any(not e and n in sticky for n, e in to) else to
            if key not in numbers:
                numbers[key] = len(numbers)
                queue.append(key)
            row.append(numbers[key])
        table[numbers[places]], accept[numbers[places]] = row, accepted(places)
    order = range(len(numbers))
    return Automaton(np.array([table[i] for i in order], dtype=np.int32), classes, np.array([accept[i] for i in order], dtype=np.int8))


def quoted(words: Words, i: int, a: int, b: int) -> bool:
    """Whether word i of the text with words a to b is quoted: marks on both sides, or a reporting word, within ``CONTEXT`` words."""
    low, high = max(a, i - CONTEXT), min(b, i + CONTEXT + 1)
    before, after = words.bytes[words.start[low] - 1 : words.start[i]], words.bytes[words.end[i] : words.end[high - 1] + 2]
    if any(m in before for m in MARKS) and any(m in after for m in MARKS):
        return True
    return any(words.bytes[words.start[k] : words.end[k]] in REPORTING for k in range(low, high))


def count_hits(texts: list[bytes], automaton: Automaton) -> np.ndarray:
    """For each text: exact and near terms outside quotation, then both inside, each up to ``MOST_HITS``."""
    words = Words(texts, NOT_ALNUM)
    kinds = automaton.match(words)
    at = np.flatnonzero(kinds)
    out = np.zeros((len(texts), 4), dtype=np.int64)
    for i, d in zip(at.tolist(), (np.searchsorted(words.first, at, side="right") - 1).tolist(), strict=True):
        out[d, (kinds[i] == NEAR) + 2 * quoted(words, i, int(words.first[d]), int(words.first[d + 1]))] += 1
    return np.minimum(out, MOST_HITS)


def word_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents by label that hold each whole word (marked by a final zero byte) and each beginning of a word."""
    counts: dict[int, Counter] = defaultdict(Counter)
    for part in slices(batches):
        words = Words(part.column("text"), NOT_ALNUM)
        for i, label in enumerate(part.column("label").to_pylist()):
            own = set(words.text(int(words.first[i]), int(words.first[i + 1])).split())
            counts[label].update({w + END for w in own} | {w[:n] for w in own for n in STEM_SIZES if len(w) > n})
    for label, found in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array([label] * len(found), pa.int32()), pa.array(list(found.values()), pa.int64())],
            ["entry", "label", "n"],
        )


def learn_lexicon(sample: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Terms and stems that toxic documents hold ``LEAST_LIFT`` times as often as others, and surely ``SURE_LIFT`` times.

    A few documents are evidence enough however many others there are, so a language with few documents keeps its terms.
    """
    totals = {r.label: r.n for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return [], []
    counts = sample.mapInArrow(word_entries, "entry binary, label int, n long").groupBy("entry").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("good")
    )
    lift = F.col("bad") * (clean + 1) >= LEAST_LIFT * toxic * (F.col("good") + F.lit(0.5))
    # The lower end of Wilson's interval for the toxic share of an entry's documents.
    n, z = F.col("bad") + F.col("good"), DEVIATIONS**2
    low = (F.col("bad") + z / 2 - DEVIATIONS * F.sqrt(F.col("bad") * F.col("good") / n + z / 4)) / (n + z)
    sure = low * (clean + 1) >= SURE_LIFT * toxic * (1 - low)
    found = {bytes(r.entry): r.bad for r in counts.where((F.col("bad") >= LEAST_DOCS) & lift & sure).collect()}
    whole = {e[:-1]: n for e, n in found.items() if e.endswith(END)}
    stems: list[bytes] = []
    for entry in sorted((e for e in found if not e.endswith(END)), key=len):
        most = max((n for w, n in whole.items() if w.startswith(entry)), default=0)
        if 2 * most <= found[entry] and not entry.startswith(tuple(stems)):
            stems.append(entry)  # no single word stands for it: its endings vary
    return sorted(w for w in whole if not w.startswith(tuple(stems))), sorted(stems)


def fit_weights(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method on distinct rows with their counts; weights stay at 0 without evidence."""
    z = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        slope = z.T @ (n * (y - p)) - ridge * w
        move = np.linalg.solve((z * (n * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w)), slope)
        w += np.clip(move, -2, 2)
    return w


@dataclass
class ToxicityModel:
    automaton: Automaton
    weights: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + count_hits(texts, self.automaton) @ self.weights[1:])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, most: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Learn lexicon and weights from at most ``most`` labelled documents outside the held-out fold; None without toxic ones."""
    shared_dir(docs.sparkSession)
    # Copies of one text are one piece of evidence.
    sample = training_texts(docs, labels, "toxic", folds, fold, most).where("text is not null").dropDuplicates(["text"]).checkpoint()
    terms, stems = learn_lexicon(sample)
    if not terms and not stems:
        return None
    automaton = build_automaton(terms, stems)

    def hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(count_hits(raw(part.column("text")), automaton).tolist(), pa.list_(pa.int64()))], ["label", "x"])

    seen = sample.mapInArrow(hits, "label int, x array<long>").groupBy("label", "x").agg(F.count(F.lit(1)).alias("n")).collect()
    x, y, n = (np.array([r[k] for r in seen], dtype=float) for k in ("x", "label", "n"))
    return ToxicityModel(automaton, fit_weights(x, y, n))


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, flag_from: float = FLAG_FROM) -> DataFrame:
    """One row per document row: ``doc_id, held_out, score, predicted`` (1 from ``flag_from`` on).

    Every whole text is scored from its own words alone; null and empty texts get the score
    of a text without a term.  Without toxic training rows every score is 0.  An empty table
    gives an empty result, and other columns are ignored.
    """
    model = fit_toxicity(docs, labels, folds, fold)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = raw(part.column("text"))
            scores = model.score(texts) if model else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score", (F.col("score") >= flag_from).cast("int").alias("predicted")
    )
