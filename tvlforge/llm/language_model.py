"""Score texts with a small causal self-attention model over subword ids.

Texts are encoded once, in chunks that share a word list.  From all training documents come
the counts of words, of subwords and of subword pairs.  A one-layer attention model adds what
earlier subwords say about the next one; tasks train it side by side on their own documents
and their weights are averaged.

The next subword is predicted in three steps: its group of classes and its class, both by attention
and the last subword, and then the subword by its share of the class.  Frequent subwords are
classes of their own; the rest share classes by frequency.  No group or class mixes subwords
that begin a word with others.
Every document is read in overlapping windows that score each of its subwords once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvlforge.llm.labelled import held_out
from tvlforge.llm.records import encode_pieces, load
from tvlforge.llm.words import Words, slices
from tvlforge.session import shared_dir

CHUNK_BYTES = 2 << 20
#: Stands for the end mark among the words' hashes.
END_WORD = 0
#: Groups, and classes in each.  The second half of the groups begins words.
GROUPS, SLOTS = 32, 16
KINDS = GROUPS * SLOTS
#: Classes of several subwords, in each half.
SHARED = 32
INPUTS = 1024
WIDTH = 16
SPAN, CONTEXT = 32, 16
#: Each training round takes every ``ROUNDS``-th window, so that all rounds together learn from every window once.
ROUNDS = 2
#: Windows scored together, and in one training step.
BATCH, STEP = 192, 48
RATE = 0.03
#: Numbers in a piece of a sum.
PIECE = 2048
#: A word with more than one in ``COMMON`` of all training words is common, so there are fewer common words than this.
COMMON = 1 << 20
#: Weight of a word's share of the training words in the model's prediction; the rest is the attention model's.
COUNTED = 0.3

CHUNK = "chunk long, doc_ids array<long>, held array<boolean>, sizes binary, words array<long>, counts array<long>, codes binary, units binary, unit_sizes binary"
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with all lowest bytes first, then the next ones, and so on."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def encode_chunks(path: str) -> Callable:
    """A task that turns texts into chunks: hashes of the distinct words with their subword ids and training counts, and word numbers per document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_id = np.uint32(len(load(path, plain=True)[1]) - 1)  # the end-of-text id, which no text encodes to
        for part in slices(batches, limit=CHUNK_BYTES):
            words = Words(part.column("text"))
            numbers, values = pd.factorize(words.hashes())
            first = np.zeros(len(values), dtype=np.int64)
            first[numbers[::-1]] = np.arange(len(numbers))[::-1]
            own = [words.bytes[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
            ids = [*encode_pieces([b" " + w for w in own], path, plain=True), end_id.tobytes()]
            codes = np.insert(numbers, words.first[1:], len(own))
            sizes = np.diff(words.first) + 1
            held = np.array(part.column("held").to_pylist(), dtype=bool)
            counts = np.bincount(codes[np.repeat(~held, sizes)], minlength=len(ids))
            row = [
                [uuid.uuid4().int >> 65], [part.column("doc_id").to_pylist()], [held.tolist()], [pack(sizes)], [[*values.view(np.int64).tolist(), END_WORD]], [counts.tolist()],
                [pack(codes)], [pack(np.frombuffer(b"".join(ids), dtype="<u4"))], [pack(np.array([len(i) // 4 for i in ids]))],
            ]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, kinds, strict=True)], [c.split()[0] for c in CHUNK.split(", ")])

    return run


@dataclass
class Chunk:
    """The subword ids of a chunk's documents, end to end; document i has those from ``first[i]`` to before ``first[i + 1]``, and ``words`` has where each word begins."""

    ids: np.ndarray
    first: np.ndarray
    held: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Chunk:
        codes, sizes, units, unit_sizes = (unpack(row[k]) for k in ("codes", "sizes", "units", "unit_sizes"))
        begin = np.cumsum(unit_sizes) - unit_sizes
        each = unit_sizes[codes].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(each)])
        ids = units[np.repeat(begin[codes] - total[:-1], each) + np.arange(total[-1])]
        return cls(ids, total[np.concatenate([[0], np.cumsum(sizes)])], np.array(row["held"], dtype=bool), codes, sizes, total)


@dataclass
class Model:
    """``kind`` and ``within``: class and log probability within it of each subword id; ``seen``: its number as an input;
    ``pairs`` and ``inner``: log probability of each group, and of each class within its group, after each input."""

    kind: np.ndarray
    within: np.ndarray
    seen: np.ndarray
    pairs: np.ndarray | None = None
    inner: np.ndarray | None = None
    weights: dict[str, np.ndarray] | None = None


def sums(chunks: DataFrame, columns: list[str], term: Callable[[dict], np.ndarray]) -> np.ndarray:
    """The sum of ``term`` over all chunks: in each task, then piece by piece over the tasks."""

    def local(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for i in range(batch.num_rows):
                part = term(batch.slice(i, 1).to_pylist()[0])
                total = part if total is None else total + part
        if total is not None:
            pieces = [total[i : i + PIECE].tobytes() for i in range(0, len(total), PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int64()), pa.array(pieces, pa.binary())], ["piece", "total"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, part in zip(batch.column("piece").to_pylist(), batch.column("total"), strict=True):
                found[piece] = found.get(piece, 0) + np.frombuffer(part.as_buffer())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array([x.tobytes() for x in found.values()], pa.binary())], ["piece", "total"])

    kind = "piece long, total binary"
    rows = chunks.select(*columns).mapInArrow(local, kind).repartition("piece").mapInArrow(merge, kind).collect()
    return np.concatenate([np.frombuffer(r.total) for r in sorted(rows)]) if rows else np.float64(0)


def subword_classes(counts: np.ndarray, begins: np.ndarray) -> Model:
    """Classes by frequency in the training texts; ``begins`` tells subwords that start a word."""
    counts = counts + 0.01
    order = np.argsort(-counts, kind="stable")
    kind = np.zeros(len(counts), dtype=np.int64)
    for side in (False, True):
        own = order[begins[order] == side]
        single = KINDS // 2 - SHARED
        share = np.cumsum(counts[own[single:]]) / counts[own[single:]].sum()
        kind[own] = side * KINDS // 2 + np.append(np.arange(single), single + np.minimum(share * SHARED, SHARED - 1).astype(int))
    seen = INPUTS - GROUPS + kind // SLOTS
    seen[order[: INPUTS - GROUPS]] = np.arange(INPUTS - GROUPS)
    return Model(kind, np.log(counts / np.bincount(kind, counts, KINDS)[kind]), seen)


def pair_model(model: Model, pairs: np.ndarray) -> None:
    """Set what the last subword says about the next one, from counts by input and class."""
    overall = (pairs.sum(0) + 1) / (pairs.sum() + KINDS)
    after = ((pairs + 2 * overall) / (pairs.sum(1, keepdims=True) + 2)).reshape(INPUTS, GROUPS, SLOTS)
    groups = after.sum(-1)
    model.pairs = np.log(groups).astype(np.float32)
    model.inner = np.log(after / groups[..., None]).astype(np.float32)


def inputs(model: Model, chunk: Chunk) -> np.ndarray:
    """The input number of the subword before each one.  Before a document stands an end mark: the last document's, or the chunk's own last."""
    return model.seen[np.roll(chunk.ids, 1)]


def flat(m: np.ndarray) -> np.ndarray:
    return m.reshape(-1, m.shape[-1])


def stacked(m: np.ndarray, n: int) -> np.ndarray:
    """The rows of ``n`` windows, window by window."""
    return m.reshape(n, -1, m.shape[-1])


def windows(length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and first scored position of every window; windows of ``SPAN`` scored subwords also see ``CONTEXT`` earlier ones."""
    n = -(-length // SPAN)
    doc = np.repeat(np.arange(len(length)), n)
    return doc, (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * SPAN


def capped(weights: np.ndarray) -> np.ndarray:
    """Log weights, in place, kept below what ``exp`` can take; they hardly ever come near it."""
    return np.minimum(weights, 60, out=weights) if weights.size and weights.max() > 60 else weights


def forward(model: Model, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Attention of the last ``SPAN`` positions of each window to all positions up to themselves, and the next group's log weights.

    ``v`` has a last column of ones, so the same product gives the sum of the weights.  Positions outside
    the document have only zeros in ``e`` and so in ``v``, and add nothing.
    """
    w = model.weights
    e = np.concatenate([w["embed"], np.zeros((1, WIDTH), w["embed"].dtype)]).take(np.where(mask, x, INPUTS), 0)
    both = flat(e) @ np.concatenate([w["key"], w["value"], np.zeros((WIDTH, 1), e.dtype)], 1)
    both[:, -1] = mask.ravel()
    q, both = stacked(flat(e[:, CONTEXT:]) @ w["query"], len(x)), stacked(both, len(x))
    k, v = both[..., :WIDTH], both[..., WIDTH:]
    a = capped(q @ k.transpose(0, 2, 1))
    np.exp(a, out=a)
    a *= np.exp(w["near"])[_BACK] * _CAUSAL
    h = a @ v
    total = h[..., -1:] + np.float32(1e-30)
    h = h[..., :-1] / total
    z = flat(h) @ w["out"]
    z += model.pairs.take(x[:, CONTEXT:].ravel(), 0)
    return e, q, k, v, a, total, h, stacked(capped(z), len(x))


def within_groups(model: Model, h: np.ndarray, x: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Positions ordered by group, the log weights of their group's classes in that order, and each group's part of it."""
    order = np.argsort(group.astype(np.int16), kind="stable")
    edges = np.cumsum([0, *np.bincount(group, minlength=GROUPS)]).tolist()
    parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    y = by_part(h.take(order, 0), parts, model.weights["slots"])
    y += model.inner.reshape(-1, SLOTS).take((x * GROUPS + group)[order], 0)
    return order, capped(y), parts


def by_part(rows: np.ndarray, parts: list[slice], matrices: np.ndarray) -> np.ndarray:
    """Each part of the rows times its own matrix."""
    out = np.empty((len(rows), matrices.shape[-1]), np.result_type(rows, matrices))
    for part, m in zip(parts, matrices, strict=True):
        np.matmul(rows[part], m, out=out[part])
    return out


_BACK = np.clip(np.arange(CONTEXT, CONTEXT + SPAN)[:, None] - np.arange(CONTEXT + SPAN), 0, None)
_CAUSAL = np.arange(CONTEXT, CONTEXT + SPAN)[:, None] >= np.arange(CONTEXT + SPAN)
#: Where the numbers of each input's embedding lie.
_CELLS = np.arange((INPUTS + 1) * WIDTH).reshape(-1, WIDTH)


def batches_of(model: Model, chunk: Chunk, doc: np.ndarray, at: np.ndarray, most: int = BATCH) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows in batches: which, inputs, valid inputs, classes to predict and which of them count."""
    before, kinds = inputs(model, chunk), model.kind[chunk.ids]
    low, high = chunk.first[doc] + at, chunk.first[doc + 1]
    for i in range(0, len(doc), most):
        place = low[i : i + most, None] + np.arange(-CONTEXT, SPAN)
        valid = (place >= chunk.first[doc[i : i + most]][:, None]) & (place < high[i : i + most, None])
        place = np.where(valid, place, low[i : i + most, None])
        yield slice(i, i + most), before[place], valid, kinds[place[:, CONTEXT:]], valid[:, CONTEXT:]


def word_probability(model: Model, chunk: Chunk) -> np.ndarray:
    """Natural log of the model's probability of each word after what precedes it.

    A word's subwords count with the chance that the word then ends, which the model gives as
    the chance that a new word begins.  So the probabilities of all words add up to one.
    """
    doc, at = windows(np.diff(chunk.first))
    own, start = (np.zeros(len(chunk.ids) + 1) for _ in range(2))
    halves = np.repeat(np.eye(2, dtype=np.float32), GROUPS // 2, 0)
    for which, x, valid, kind, scored in batches_of(model, chunk, doc, at):
        h, z = (flat(m) for m in forward(model, x, valid)[-2:])
        group, slot = np.divmod(kind.ravel(), SLOTS)
        order, y, _ = within_groups(model, h, x[:, CONTEXT:].ravel(), group)
        rows, p = np.arange(len(h)), z[np.arange(len(h)), group]
        inside, opens = (np.exp(z, out=z) @ halves).T
        total = inside + opens
        p -= np.log(total)
        p[order] += y[rows, slot[order]] - np.log(np.exp(y, out=y) @ np.ones(SLOTS, np.float32))
        use = scored.ravel()
        place = ((chunk.first[doc[which]] + at[which])[:, None] + np.arange(SPAN)).ravel()[use]
        own[place], start[place] = p[use], np.log(opens / total + np.float32(1e-9))[use]
    own[:-1] += model.within[chunk.ids]
    out = np.add.reduceat(own, chunk.words[:-1]) - start[chunk.words[:-1]] + start[chunk.words[1:]]
    last = np.cumsum(chunk.sizes) - 1
    out[last] -= start[chunk.words[1:]][last]  # nothing follows the end mark
    return out


def missed(weights: np.ndarray, hit: np.ndarray, each: np.ndarray) -> np.ndarray:
    """Predicted less true probabilities, from log weights, times ``each`` row's share."""
    p = np.exp(weights, out=weights)
    p *= (each / (p @ np.ones(p.shape[-1], p.dtype)))[:, None]
    p[np.arange(len(p)), hit] -= each
    return p


def gradients(model: Model, x: np.ndarray, valid: np.ndarray, kind: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
    """How the mean loss of the scored positions changes with each weight.

    The weights of attention are never normalised: their sums divide the much smaller changes of its outputs.
    """
    w = model.weights
    e, q, k, v, a, total, h, z = forward(model, x, valid)
    h, total = flat(h), flat(total)
    group, slot = np.divmod(kind.ravel(), SLOTS)
    order, y, parts = within_groups(model, h, x[:, CONTEXT:].ravel(), group)
    each = (scored.ravel() / max(1, scored.sum())).astype(np.float32)
    dz, dy = missed(flat(z), group, each), missed(y, slot[order], each[order])
    sorted_h = h.take(order, 0)
    slots = np.stack([sorted_h[part].T @ dy[part] for part in parts])
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    dh = dz @ w["out"].T
    dh += by_part(dy, parts, w["slots"].transpose(0, 2, 1)).take(place, 0)
    # The last column takes off what all of a position's attention weights share.
    g = np.empty((len(dh), WIDTH + 1), dh.dtype)
    np.divide(dh, total, out=g[:, :-1])
    g[:, -1] = -np.einsum("ij,ij->i", g[:, :-1], h)
    g = stacked(g, len(x))
    ds = g @ v.transpose(0, 2, 1)
    ds *= a
    dq, both = flat(ds @ k), np.empty((*x.shape, 2 * WIDTH), e.dtype)
    np.matmul(ds.transpose(0, 2, 1), q, out=both[..., :WIDTH])
    np.matmul(a.transpose(0, 2, 1), g[..., :-1], out=both[..., WIDTH:])
    de = stacked(flat(both) @ np.concatenate([w["key"], w["value"]], 1).T, len(x))
    de[:, CONTEXT:] += stacked(dq @ w["query"].T, len(x))
    embed = np.zeros((INPUTS + 1) * WIDTH, np.float32)
    np.add.at(embed, _CELLS.take(np.where(valid, x, INPUTS).ravel(), 0).ravel(), de.ravel())  # much faster with single numbers than with rows
    key, value = np.split(flat(e).T @ flat(both), 2, 1)
    return {
        "embed": embed.reshape(-1, WIDTH)[:-1], "query": flat(e[:, CONTEXT:]).T @ dq, "key": key, "value": value,
        "near": np.bincount(_BACK.ravel(), ds.sum(0).ravel(), CONTEXT + SPAN).astype(np.float32), "out": h.T @ dz, "slots": slots,
    }


def start_weights(seed: int) -> dict[str, np.ndarray]:
    """Small random weights; ``out`` and ``slots`` are zero, so an untrained model predicts from subword pairs alone."""
    draw = np.random.default_rng(seed)
    shapes = {"embed": (INPUTS, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH)}
    weights = {k: draw.normal(0, WIDTH**-0.5, s).astype(np.float32) for k, s in shapes.items()}
    return weights | {"near": np.zeros(CONTEXT + SPAN, np.float32), "out": np.zeros((WIDTH, GROUPS), np.float32), "slots": np.zeros((GROUPS, WIDTH, SLOTS), np.float32)}


def train_on(model: Model, chunk: Chunk, turn: int) -> tuple[dict[str, np.ndarray], int]:
    """Adam steps over this turn's share of the windows of the chunk's training documents; the weights and how many windows they saw."""
    together = np.concatenate([v.ravel() for v in model.weights.values()])
    edges = np.cumsum([v.size for v in model.weights.values()])[:-1]
    weights = {k: part.reshape(v.shape) for (k, v), part in zip(model.weights.items(), np.split(together, edges), strict=True)}
    own = replace(model, weights=weights)
    doc, at = windows(np.diff(chunk.first))
    use = np.flatnonzero(~chunk.held[doc])[turn::ROUNDS]
    use = np.random.default_rng(turn).permutation(use)
    mean, square = np.zeros_like(together), np.zeros_like(together)
    for step, (_, x, valid, kind, scored) in enumerate(batches_of(own, chunk, doc[use], at[use], STEP), 1):
        found = gradients(own, x, valid, kind, scored)
        g = np.concatenate([found[k].ravel() for k in weights])
        mean += 0.1 * (g - mean)
        g *= g
        square += 0.01 * (g - square)
        size = np.sqrt(square / (1 - 0.99**step))
        size += 1e-8
        together -= RATE / (1 - 0.9**step) * mean / size  # the weights are parts of this array
    return weights, len(use)


def train(chunks: DataFrame, path: str, seed: int = 3) -> Model:
    """Fit the model on the chunks' training documents."""
    begins = load(path, plain=True)[1].copy()
    n = len(begins)

    def unit_counts(row: dict) -> np.ndarray:
        each = np.repeat(np.array(row["counts"], dtype=float), unpack(row["unit_sizes"]))
        return np.bincount(unpack(row["units"]), each, n)

    counts = sums(chunks, ["counts", "units", "unit_sizes"], unit_counts)
    begins[-1] = True  # the end mark
    model = subword_classes(counts if np.ndim(counts) else np.zeros(n), begins)
    texts = ["held", "codes", "sizes", "units", "unit_sizes"]

    def pair_counts(row: dict) -> np.ndarray:
        chunk = Chunk.read(row)
        use = np.repeat(~chunk.held, np.diff(chunk.first))
        return np.bincount((inputs(model, chunk) * KINDS + model.kind[chunk.ids])[use], minlength=INPUTS * KINDS).astype(float)

    pairs = sums(chunks, texts, pair_counts)
    pair_model(model, (pairs if np.ndim(pairs) else np.zeros(INPUTS * KINDS)).reshape(INPUTS, KINDS))
    model.weights = start_weights(seed)
    for turn in range(ROUNDS):

        def trained(row: dict, turn: int = turn) -> np.ndarray:
            weights, seen = train_on(model, Chunk.read(row), turn)
            return seen * np.concatenate([[1.0], *(w.ravel().astype(float) for w in weights.values())])

        total = sums(chunks, texts, trained)
        if not np.ndim(total) or not total[0]:
            break
        at, mean = 0, total[1:] / total[0]
        for k, w in model.weights.items():
            model.weights[k] = mean[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size
    return model


def word_places(common: np.ndarray) -> Callable:
    """A task that gives, instead of the hash of each word of a chunk, its place among the sorted common words, past the last for others.

    Places compress well, and hashes don't.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in (w.values.to_numpy() for w in batch.column("words")):
                place = np.searchsorted(common, words)
                found.append(pack(np.where(np.append(common, END_WORD)[place] == words, place, len(common))))
            kept = [c for c in batch.schema.names if c != "words"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.binary())], [*kept, "places"])

    return run


def score_texts(docs: DataFrame, tokenizer: str, folds: int = 7, fold: int = 2) -> DataFrame:
    """One row per document row: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are words (split at ASCII white space, A-Z in lower case) and one end mark for each
    text.  ``base_score`` is the log10 probability under add-one word counts, ``score`` under the
    attention model.  Both learn from all documents outside the held-out fold.  ``tokenizer`` is the
    path of a byte-level vocabulary.  Null and empty texts have only the end mark; an empty table
    gives an empty result; rows that repeat an id are scored one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    where = f"{shared_dir(spark)}/encoded-{uuid.uuid4().hex}"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id"), folds, fold).alias("held"), "text")
    rows.mapInArrow(encode_chunks(tokenizer), CHUNK).write.option("compression", "zstd").parquet(where)
    chunks = spark.read.schema(CHUNK).parquet(where)
    model = train(chunks, tokenizer)

    entries = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "entry")).select("chunk", "code", "entry.*")
    entries.groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("c")).where("c > 0").write.parquet(f"{where}-totals")
    totals = spark.read.schema("word long, c long").parquet(f"{where}-totals")
    distinct, train_tokens = totals.select(F.count("*"), F.coalesce(F.sum("c"), F.lit(0))).first()
    # Common words are looked up in each chunk; only the others, each in few chunks, travel as rows.
    is_common = F.col("c") > train_tokens / COMMON
    common = totals.where(is_common)
    sorted_words, sorted_counts = (x.to_numpy() for x in common.toArrow().sort_by("word").columns)
    rare = entries.join(F.broadcast(common), F.col("words") == F.col("word"), "left_anti")
    known = rare.join(totals.where(~is_common), F.col("words") == F.col("word")).select(F.col("chunk").alias("of"), "code", "c")

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        out = []
        for row in texts.to_pylist():
            chunk = Chunk.read(row)
            c = np.append(sorted_counts, 0)[unpack(row["places"])].astype(float)
            c[known.column("code").to_numpy()] = known.column("c").to_numpy()
            doc = np.repeat(np.arange(len(chunk.sizes)), chunk.sizes)
            n_known = np.bincount(doc, c[chunk.codes] > 0, len(chunk.sizes)).astype(int)
            logs = np.bincount(doc, np.log10(c + 1)[chunk.codes], len(chunk.sizes))
            counted = np.where(c > 0, np.log(COUNTED * np.maximum(c, 1) / max(1, train_tokens)), -np.inf)[chunk.codes]
            both = np.logaddexp(counted, np.log(1 - COUNTED) + word_probability(model, chunk))
            score = np.bincount(doc, both / np.log(10), len(chunk.sizes))
            columns = [row["doc_ids"], chunk.held, chunk.sizes, n_known, logs, score]
            kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            out.append(pa.table([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names=[c.split()[0] for c in RESULT.split(", ")]))
        return pa.concat_tables(out) if out else pa.table({c.split()[0]: [] for c in RESULT.split(", ")})

    texts = chunks.select("chunk", "doc_ids", "held", "codes", "sizes", "units", "unit_sizes", "words")
    texts = texts.mapInArrow(word_places(sorted_words), "chunk long, doc_ids array<long>, held array<boolean>, codes binary, sizes binary, units binary, unit_sizes binary, places binary")
    texts.groupBy("chunk").cogroup(known.groupBy("of")).applyInArrow(score, RESULT).write.parquet(f"{where}-scored")
    scored = spark.read.schema(RESULT).parquet(f"{where}-scored")
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + distinct + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
