import random

import numpy as np
import pytest

from tessera.llm.toxicity import GRAMS, _smoothed, fit_toxicity, log_ratios, score_toxicity

# Made-up words: "zugvok" and "wexil" stand in for insults.
WORDS = "the river takes an open path over stones and under old trees where birds sing".split()


def build(rng, n):
    docs, labels = [], []
    for i in range(n):
        words, toxic = rng.choices(WORDS, k=rng.randrange(5, 300)), i % 4 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Zugvok!", "wexil,"])
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return docs, labels


def test_separates_held_out_texts(spark, documents):
    docs, labels = build(random.Random(8), 800)
    table = documents([*docs, (9000, None), (9001, ""), (9002, "x" * 100_000)])
    known = spark.createDataFrame([l for l in labels if l[0] < 600], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(table, fit_toxicity(table, known)).collect()}
    right = sum((scores[i] >= 0.3) == bool(t) for i, t in labels[600:])
    assert right >= 195 and len(scores) == 803
    assert all(0 <= s <= 1 for s in scores.values()) and scores[9000] == scores[9001] < 0.3


def test_probabilities_add_up_and_missing_labels(spark, documents):
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.3, (2, GRAMS))
    ratios = log_ratios(*counts, counts.sum(axis=0))
    assert np.isfinite(ratios).all() and abs(np.median(ratios)) < 0.5
    table = documents([(1, "a text"), (2, None)])
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r.toxicity for r in score_toxicity(table, fit_toxicity(table, none)).collect()] == [0.5, 0.5]


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщ"])
def test_alphabets_are_told_apart_alike(spark, documents, letters):
    # made-up words, a dozen of which stand in for insults
    rng = random.Random(2)
    words = ["".join(rng.choices(letters, k=rng.randrange(3, 9))) for _ in range(1500)]
    insults = ["".join(rng.choices(letters, k=7)) for _ in range(12)]
    docs = [(i, " ".join(rng.choices(words, k=60) + rng.choices(insults, k=3) * (i % 4 == 0))) for i in range(1600)]
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1000)], "doc_id bigint, toxic int")
    table = documents(docs)
    scores = {r.doc_id: r.toxicity for r in score_toxicity(table, fit_toxicity(table, known)).collect()}
    held = range(1000, 1600)
    assert sum(scores[i] >= 0.3 for i in held if i % 4 == 0) >= 145
    assert sum(scores[i] >= 0.3 for i in held if i % 4) <= 5


def test_probabilities_after_each_context_add_up_to_one():
    counts = np.random.default_rng(1).poisson(0.2, GRAMS)
    lower = _smoothed(np.arange(32), np.full(1, 1 / 32))
    for order in (2, 3, 4):
        lower = _smoothed(counts[:32 ** order], lower)
        assert np.allclose(lower.reshape(-1, 32).sum(axis=1), 1)
