"""Corpus jobs over whole tables against plain Python."""

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import queries
from tests.llm.test_lexical import plain_ranking


@pytest.fixture(params=["sf0.01", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def texts(spark, folder, table, key):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()]


def test_benchmark_matches(spark, folder):
    found = sorted((tuple(r) for r in queries.benchmark_matches(spark, folder).collect()), key=str)
    assert found == plain_ranking(texts(spark, folder, "documents", "doc_id"), texts(spark, folder, "benchmark", "item_id"), 10)


def test_document_tokens(spark, folder):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for doc_id, text in texts(spark, folder, "documents", "doc_id"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    found = [tuple(r) for r in queries.document_tokens(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
