import math
import re
from collections import Counter

import pytest

from tessera.llm import lexical
from tessera.llm.lexical import rank_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    """The same scores, one document and term at a time."""
    counted = [(doc, Counter(words(text))) for doc, text in docs]
    n_docs, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(words(text))
    out = []
    for item, its in asked.items():
        scores = []
        for doc, c in counted:
            m = 100 - 90 + (90 * sum(c.values()) * n_docs) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in its if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(scores[:k])]
    return sorted(out, key=str)


# made-up texts: repeats, ties, other scripts, control characters and empty rows
DOCS = [
    (1, "Red fox, red fox; blue hen"), (2, "red FOX_blue\x00hen"), (3, "blue hen"), (4, "blue hen"),
    (5, None), (6, ""), (7, "Ünder Über über 42 4-2"), (8, "лиса и курица, лиса"), (9, "fox " * 300),
    (None, "blue hen"), (3, "blue hen"), (10, "... !!"), (11, "hen"),
]
ITEMS = [(1, "Fox? HEN!"), (2, "blue"), (3, "über 42 nothing"), (4, None), (5, "-"), (6, "Лиса лиса"),
         (1, "red"), (2, "blue"), (None, "hen"), (7, "absent")]


@pytest.mark.parametrize("k", [1, 2, 10])
def test_equals_plain_ranking(spark, k):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = [tuple(r) for r in rank_documents(docs, items, k).collect()]
    assert sorted(found, key=str) == plain_ranking(DOCS, ITEMS, k)


def test_narrow_tiles_and_several_passes_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(lexical, "TILE_ITEMS", 2)
    monkeypatch.setattr(lexical, "PASS_BYTES", 16)
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = [tuple(r) for r in rank_documents(docs, items, 3).collect()]
    assert sorted(found, key=str) == plain_ranking(DOCS, ITEMS, 3)


def test_products_over_many_terms_are_exact():
    import numpy as np
    rng = np.random.default_rng(1)
    size = 3 * lexical.TILE_TERMS + 5
    weights = rng.integers(0, 50_000, size).astype(float)
    tile = lexical._Tile([0], [np.arange(size)], weights)
    impact = rng.integers(900_000, 1_000_000, size)
    scores = tile.scores(1, np.zeros(size, int), np.arange(size), impact)
    assert int(scores[0, 0]) == sum(int(w) * int(i) for w, i in zip(weights, impact))


def test_empty_tables_and_extra_columns(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    more = docs.selectExpr("*", "'x' as item_id", "1 as rank", "2 as score")
    assert rank_documents(more, items).exceptAll(rank_documents(docs, items)).count() == 0
