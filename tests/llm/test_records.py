from __future__ import annotations

import os
import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, odd_texts
from tvlforge.llm.records import read_records, token_records, unframe, write_records


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_the_library_s_ids(spark, path, tmp_path):
    texts = odd_texts() + ["Hello there,  two spaces\n new line", "é wide space", "tab\t x 's it's", "<|endoftext|> <|endoftext|>", "a <|endoftext|> b", "x<|endoftext|>  y", "z  <|endoftext|>", "日本 語 　 x", " lead", "a\u0085 b   c", "many   spaces "] * 3
    ids = [3 * ((i * 7) % len(texts)) for i in range(len(texts))]
    tokenizer = Tokenizer.from_file(path)
    want, start = [], 0
    for i, t in sorted(zip(ids, texts, strict=True)  , key=lambda x: x[0]):
        own = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4")
        want.append((i, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    docs = documents(spark, texts, ids=ids).repartition(4)
    assert sorted(tuple(r) for r in token_records(docs, path).collect()) == want
    write_records(docs, str(tmp_path / "out"), path)
    one = read_records(spark, str(tmp_path / "out"), path).where(f"doc_id = {want[5][0]}").collect()
    assert [(r.doc_id, r.start, zlib.crc32(r.ids)) for r in one] == [(want[5][0], want[5][1], want[5][3])]


def test_damage_is_noticed_and_empty_tables_work(spark, path, tmp_path):
    assert token_records(documents(spark, []), path).count() == 0
    write_records(documents(spark, ["some text"]), str(tmp_path / "out"), path)
    file = next((tmp_path / "out").glob("*.records"))
    record = file.read_bytes()
    assert len(unframe(record)) == 2 * 3
    for i in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :])


def test_encoding_starts_no_threads(path):
    script = "import os, sys; from tvlforge.llm.records import encode, load; load(sys.argv[1]); n = len(os.listdir('/proc/self/task')); encode([b'some words', b'and more'], sys.argv[1]); print(len(os.listdir('/proc/self/task')) - n)"
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    assert subprocess.run([sys.executable, "-c", script, path], env=env | {"PYTHONPATH": str(Path(__file__).parents[2])}, capture_output=True, text=True, check=True).stdout.strip() == "0"
