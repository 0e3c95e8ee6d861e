import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import bpe
from tessera.llm.bpe import Codec, cut, decode_ids, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# made-up texts: control strings, white space of all kinds, other scripts, long runs
PARTS = ["the ", "hen's", " don't", "  ", "\n\n", " \n ", "<|endoftext|>", "<|endo", "ftext|>", " ", "　", "  ",
         "über ", "лиса ", "狐狸和母鸡", "。", "🦊🐔", "é", "123 456", "?!...", "\t\t", "a" * 50, "\x00\x7f", "\r\n", "​", "x"]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(PATH)


def made_up(count, seed):
    rng = random.Random(seed)
    shared = ["".join(rng.choices(PARTS, k=200)) for _ in range(5)]
    return ["".join(rng.choice([*PARTS, *shared[:1]] if rng.random() < 0.05 else PARTS) for _ in range(rng.randrange(120)))
            + rng.choice(["", "", *shared]) for _ in range(count)]


@pytest.mark.parametrize("size", [8, 64, 1024])
def test_chunks_give_the_tokens_of_the_whole_text(reference, monkeypatch, size):
    monkeypatch.setattr(bpe, "CHUNK", size)
    with open(PATH, encoding="utf-8") as file:
        codec = Codec(file.read())
    texts = made_up(400, size) + ["", " ", "狐" * 3000, " " * 3000 + "x"]
    chunks = cut(pa.array(texts))
    assert [b"".join(c).decode() for c in chunks] == texts
    assert size == 1024 or max(map(len, chunks)) > 20
    for text, its in zip(texts, chunks):
        ids = codec.encode_chunks(its)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == reference.decode(ids.tolist(), skip_special_tokens=False) == text


def test_shared_passages_are_encoded_once(monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK", 128)
    with open(PATH, encoding="utf-8") as file:
        codec = Codec(file.read())
    rng = random.Random(4)
    passage = "".join(f"{rng.randrange(10 ** 6)} hens. " for _ in range(500))
    first, second = cut(pa.array(["one " + passage, "another start " + passage]))
    codec.encode_chunks(first)
    known = set(codec._chunks)
    assert sum(c not in known for c in second) <= 1


def test_memory_is_bounded(reference, monkeypatch):
    monkeypatch.setattr(bpe, "MEMORY", 2000)
    with open(PATH, encoding="utf-8") as file:
        codec = Codec(file.read())
    for text, its in zip(texts := made_up(50, 9), cut(pa.array(texts))):
        assert codec.encode_chunks(its).tolist() == reference.encode(text, add_special_tokens=False).ids
    assert len(codec._chunks) < 20


def test_table_round_trip(spark, reference):
    texts = [*made_up(60, 2), None, "", "same", "same"]
    docs = spark.createDataFrame([(k, t, [k]) for k, t in enumerate(texts)], "doc_id bigint, text string, ids array<int>")
    encoded = encode_texts(docs.withColumnRenamed("doc_id", "_least"), PATH)
    assert encoded.columns == ["_least", "ids"]
    found = {r["_least"]: r for r in decode_ids(encoded, PATH).collect()}
    for k, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert found[k]["ids"] == ids and found[k]["text"] == (text or "")
        assert found[k]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert encode_texts(docs.limit(0), PATH).count() == 0


def test_odd_ids_decode_like_the_reference(spark, reference):
    rows = [([50256, 220],), ([1, 99999, 2],), ([163, 254],), (None,), ([],)]
    found = decode_ids(spark.createDataFrame(rows, "ids array<int>"), PATH).collect()
    assert [r["text"] for r in found] == [reference.decode(i or [], skip_special_tokens=False) for (i,) in rows]


def test_other_tokenizers_are_refused(spark):
    other = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError):
        encode_texts(spark.createDataFrame([], "text string"), other)
