import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import mixing
from tessera.llm.mixing import _ranks, _reversed, mix_sources, mixed_documents


def targets(sizes, weights=(1, 2, 3), most=3):
    """Share all words by weight, holding back what exceeds each source's limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, left, open_ = {}, sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        for s in full or open_:
            out[s] = most * sizes[s] if full else level * weight[s]
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(0.9) * 8)), s)
            for i, s in enumerate(rng.choices(["a", "é", "b", "z", None, "rare"], [50, 9, 9, 3, 9, 1], k=700))]
    return [*rows, (9001, None, "a"), (9002, "", "empty"), (9003, "one", "tiny")]


def test_targets_limits_and_repeatable(documents, corpus):
    docs = documents(corpus, source="string")
    sizes = {}
    for _, text, source in corpus:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = targets(sizes)
    plans = []
    for _ in range(2):
        info, pieces = mix_sources(docs)
        taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
        rows = info.join(taken, "doc_id", "left").fillna(0, ["taken"]).collect()
        plans.append(sorted((r.doc_id, r.taken) for r in rows))
        source_of = {i: s for i, _, s in corpus}
        got = {}
        for r in rows:
            source = source_of[r.doc_id]
            assert r.target == pytest.approx(want[source]) and r.source_size == sizes[source]
            assert r.taken <= 3 * r.size
            got[source] = got.get(source, 0) + r.taken
        block = sum(sizes.values()) / (1 << 14)
        assert all(abs(got[s] - want[s]) <= 2 * block + 1 for s in want)
    assert plans[0] == plans[1] and len(plans[0]) == len(corpus)


def test_prefixes_of_the_mix_hold_the_weights(documents, corpus):
    info, pieces = mix_sources(documents(corpus, source="string"))
    source_of = {i: s for i, _, s in corpus}
    rows = sorted((r.slot, source_of[r.doc_id], r.words) for r in pieces.collect())
    total = sum(r[2] for r in rows)
    share = {s: sum(w for _, t, w in rows if t == s) / total for s in set(source_of.values())}
    head = [r for r in rows if r[0] < (1 << 14) // 8]
    for s, part in share.items():
        assert abs(sum(w for _, t, w in head if t == s) / sum(r[2] for r in head) - part) < 0.02


def test_ranks_count_earlier_slots():
    slots = np.arange(64)
    points = _reversed(slots, 6)
    for low, high in [(0, 64), (5, 9), (17, 50), (63, 64)]:
        inside = (points >= low) & (points < high)
        want = np.cumsum(inside) - inside
        assert (_ranks(slots, low, high, 6) == want).all()


def test_mixed_texts(documents):
    docs = documents([(1, "a b\nc", "x", 5), (2, None, "x", 6), (3, "d e f g h i j k", "y", 7)],
                     source="string", size="int")
    out = mixed_documents(docs, weights=[1, 1]).collect()
    assert all(r.asDict().keys() == {"doc_id", "text", "source", "size"} for r in out)
    words = [len(r.text.split()) for r in out if r.source == "x"]
    assert sum(words) in (5, 6) and max(words) == 3
    assert mixed_documents(docs.limit(0)).count() == 0


def test_sources_smaller_than_a_slot_are_in_the_mix(documents, monkeypatch):
    monkeypatch.setattr(mixing, "MIN_SLOTS", 2)
    rows = [(i, " ".join(["w"] * 100), "large") for i in range(200)]
    rows += [(1000 + i, "a b c", f"tiny {i}") for i in range(40)]
    info, pieces = mix_sources(documents(rows, source="string"), weights=[1])
    taken = {r.doc_id: r.words for r in pieces.groupBy("doc_id").agg(F.sum("words").alias("words")).collect()}
    assert all(taken[1000 + i] == 9 for i in range(40))
    assert sum(taken.values()) == 200 * 100 + 40 * 3
    assert len({r.slot for r in pieces.collect()}) < 200
