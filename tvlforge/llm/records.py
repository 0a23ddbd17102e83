"""Token ids in length-delimited binary records, with an offset index for shuffled reads.

A record is: payload length (unsigned 64 bits), masked checksum of those 8 bytes, payload,
masked checksum of the payload, all little-endian.  The payload is the document's token ids
in 16 bits each, or 32 where the vocabulary needs them.  The checksum is zlib's crc32,
rotated and shifted so that a record can hold other records.  Files follow one another in
ascending ``doc_id`` order; the index, a Parquet table, says where each record lies.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tvlforge.llm.words import mix, raw, slices
from tvlforge.session import shared_dir

END_ID = 2
CACHE_PIECES = 250_000
WRITE_BYTES = 2 << 20
HEAD_BYTES = 12
INDEX = "doc_id long, file_no int, file string, at long, size long, n_tokens long, before long"

#: Pieces that one call of the tokenizer takes.
JOINED = 2000

_CACHE: dict[tuple[str, bool], tuple[Tokenizer, np.ndarray, dict[bytes, bytes]]] = {}


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def load(path: str, plain: bool = False) -> tuple[Tokenizer, np.ndarray, dict[bytes, bytes]]:
    """The tokenizer, for which special tokens written out in a text are ordinary text if ``plain``, which ids begin with a space, and the pieces encoded so far, kept for the life of a worker."""
    if (path, plain) not in _CACHE:
        # A task has one core; threads of the tokenizer's own would only hold memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = plain
        spaced = np.array([(tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(tokenizer.get_vocab_size())])
        _CACHE[path, plain] = (tokenizer, spaced, {})
    return _CACHE[path, plain]


def encode_pieces(pieces: list[bytes], path: str, plain: bool = False) -> list[bytes]:
    """The token ids of each piece as 32-bit numbers; those a worker has met before come from its cache.

    A piece whose only space comes first, and which ends in a visible ASCII character, can be
    encoded in one text with others like it: its ids are those from one beginning with a space
    to the next.
    """
    tokenizer, spaced, known = load(path, plain)
    found = [known.get(p) for p in pieces]
    new = [i for i, x in enumerate(found) if x is None]
    plain, other = [], []
    for i in new:
        p = pieces[i]
        (plain if p[0] == 32 < p[-1] < 127 and p.count(b" ") == 1 else other).append(i)
    for low in range(0, len(plain), JOINED):
        part = plain[low : low + JOINED]
        text = b"".join([pieces[i] for i in part]).decode()
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
        edges, data = [*(np.flatnonzero(spaced[ids]) * 4).tolist(), len(ids) * 4], ids.tobytes()
        for i, a, b in zip(part, edges[:-1], edges[1:], strict=True):
            found[i] = data[a:b]
    for low in range(0, len(other), JOINED):
        part = other[low : low + JOINED]
        for i, e in zip(part, tokenizer.encode_batch_fast([pieces[i].decode() for i in part], add_special_tokens=False), strict=True):
            found[i] = np.array(e.ids, dtype=np.uint32).tobytes()
    known.update((pieces[i], found[i]) for i in new[: max(0, CACHE_PIECES - len(known))])
    return found


def piece_starts(data: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens: at each text, and at each space after a character that isn't white space.

    Byte-level BPE never joins such a space to what precedes it.  After some non-ASCII
    characters, white space among them, there is no cut, which is safe too.
    """
    at = np.flatnonzero(data == 32)
    at = at[at > 2]
    last, second, third = data[at - 1], data[at - 2], data[at - 3]
    ascii_ok = (last > 32) & (last < 127)
    wide = (last > 127) & (second != 0xC2) & ~((third >= 0xE1) & (third <= 0xE3))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[at[ascii_ok | wide]] = cut[offset] = True
    return np.flatnonzero(cut)


def encode(texts: list[bytes], path: str) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the texts, end to end, and how many each text has; each distinct piece is encoded once."""
    offset = np.cumsum([0, *map(len, texts)])
    joined = b"".join(texts) + b"\0" * 8
    data = np.frombuffer(joined, dtype=np.uint8)
    start = piece_starts(data[:-8], offset[:-1])
    start = start[start < offset[-1]]
    if not len(start):
        return np.empty(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
    end = np.append(start[1:], offset[-1])
    codes, first = distinct(joined, start, end)
    pieces = [joined[a:b] for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
    found = encode_pieces(pieces, path)
    size = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
    flat, begin = np.frombuffer(b"".join(found), dtype=np.uint32), np.cumsum(size) - size
    each = size[codes]
    total = np.concatenate([[0], np.cumsum(each)])
    ids = flat[np.repeat(begin[codes] - total[:-1], each) + np.arange(total[-1])]
    return ids, np.diff(total[np.searchsorted(start, offset)])


def distinct(joined: bytes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each piece, equal pieces sharing one, and the position of each number's first piece."""
    size = end - start
    eight = np.ndarray((len(joined) - 7,), dtype="<u8", buffer=joined, strides=(1,))
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
    h = mix((eight[start] & keep[np.minimum(size, 8)]) + size.astype(np.uint64))
    live, done = np.flatnonzero(size > 8), 8
    while len(live):
        h[live] = mix(h[live] * np.uint64(3) + (eight[start[live] + done] & keep[np.minimum(size[live] - done, 8)]))
        done += 8
        live = live[size[live] > done]
    codes, values = pd.factorize(h)
    first = np.zeros(len(values), dtype=np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return codes, first


def writer(root: str, path: str, end_id: int) -> Callable:
    """A task that writes its documents to one new file and returns their index rows.

    The name is new on every attempt, so a task that runs again never touches a file that the index may name.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        name = f"{number:06d}-{uuid.uuid4().hex}.records"
        kind = id_type(path)
        where, folder = fs.FileSystem.from_uri(root)
        out, at, before = None, 0, 0
        for part in slices(batches, limit=WRITE_BYTES):
            out = out or where.open_output_stream(f"{folder}/{name}")
            ids, counts = encode(raw(part.column("text")), path)
            rows, low = [], 0
            for doc_id, n in zip(part.column("doc_id").to_pylist(), counts.tolist(), strict=True):
                payload = np.append(ids[low : low + n], end_id).astype(kind).tobytes()
                head = struct.pack("<Q", len(payload))
                record = head + struct.pack("<I", masked(head)) + payload + struct.pack("<I", masked(payload))
                out.write(record)
                rows.append((doc_id, number, name, at, len(record), n + 1, before))
                low, at, before = low + n, at + len(record), before + n + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), INDEX_TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, INDEX_NAMES)
        if out:
            out.close()

    return run


INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
INDEX_TYPES = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[c.split()[1]] for c in INDEX.split(", ")]


def id_type(path: str) -> str:
    return "<u2" if load(path)[0].get_vocab_size() <= 1 << 16 else "<u4"


def write_records(docs: DataFrame, root: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write every document's ids, closed by ``end_id``, to record files below ``root``, with their index in ``root/index``.

    ``root`` is a URI or path that all executors reach.  Null and empty texts give a record with
    only the end id.  Documents without an id come first, and repeated rows get a record each.
    """
    root = root if "://" in root else "file://" + os.path.abspath(root)
    where, folder = fs.FileSystem.from_uri(root)
    where.create_dir(folder, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(writer(root, tokenizer, end_id), INDEX).write.parquet(f"{root}/index")


def read_records(spark: SparkSession, root: str, tokenizer: str) -> DataFrame:
    """``doc_id, start, ids`` of every record, checked against its checksums.  ``start`` counts the ids in all records before it.

    Records are found by the index alone, so a filter or a shuffle of the index rows reads just those records.
    """
    root = root if "://" in root else "file://" + os.path.abspath(root)
    index = spark.read.schema(INDEX).parquet(f"{root}/index")
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = files.select("file_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("files_before"))
    rows = index.join(F.broadcast(files), "file_no").select("doc_id", (F.col("files_before") + F.col("before")).alias("start"), "file", "at", "size")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, folder = fs.FileSystem.from_uri(root)
        kind, name, source = id_type(tokenizer), None, None
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part, found = batch.slice(low, 1000), []
                for file, at, size in zip(*(part.column(c).to_pylist() for c in ("file", "at", "size")), strict=True):
                    if file != name:
                        name, source = file, where.open_input_file(f"{folder}/{file}")
                    source.seek(at)
                    found.append(np.frombuffer(unframe(source.read(size)), dtype=kind).astype("<u4"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("start"), pa.array([x.tobytes() for x in found], pa.binary())], ["doc_id", "start", "ids"])

    return rows.mapInArrow(run, "doc_id long, start long, ids binary")


def unframe(record: bytes) -> bytes:
    """The payload of one record; a damaged record is an error."""
    size, check = struct.unpack_from("<QI", record)
    payload, last = record[HEAD_BYTES : HEAD_BYTES + size], record[HEAD_BYTES + size :]
    if check != masked(record[:8]) or len(payload) != size or last != struct.pack("<I", masked(payload)):
        raise ValueError("damaged record")
    return payload


def token_records(docs: DataFrame, tokenizer: str, root: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write the records and describe what the files hold: ``doc_id, start, n_tokens, ids_crc32``.

    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit numbers.  Without
    ``root``, files go to a new folder below the cluster's shared folder.  Columns of
    ``docs`` other than ``doc_id`` and ``text`` are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    root = root or f"{shared_dir(spark)}/records-{uuid.uuid4().hex}"
    write_records(docs, root, tokenizer, end_id)
    found = read_records(spark, root, tokenizer)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
