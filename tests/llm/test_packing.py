import random

import numpy as np

from tessera.llm.packing import best_fit, pack_documents


def slow_best_fit(sizes, sources, copies, capacity):
    """Largest first into the least sufficient room without a conflict; returns sorted bin contents."""
    bins = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [b for b in bins if b[0] >= sizes[i]
                and not any(sources[i] == sources[j] or copies[i] == copies[j] for j in b[1])]
        if not fits:
            bins.append(fits := [capacity, []])
            fits = [fits]
        best = min(fits, key=lambda b: b[0])
        best[0] -= sizes[i]
        best[1].append(i)
    return bins


def test_best_fit_matches_a_plain_search():
    rng = np.random.default_rng(4)
    for sources in (3, 200):
        sizes = rng.integers(1, 60, 300)
        source, copies = rng.integers(0, sources, 300), rng.integers(0, 150, 300)
        bins = best_fit(sizes, [source, copies], 100)
        want = slow_best_fit(sizes, source, copies, 100)
        assert abs(len(set(bins)) - len(want)) <= 3
        for b in set(bins):
            inside = bins == b
            assert sizes[inside].sum() <= 100
            assert len(set(source[inside])) == len(set(copies[inside])) == inside.sum()


def test_round_trip_and_conflicts(documents):
    rng = random.Random(6)
    rows = [(i, rng.choice(["", " ", "\n"]) + " \t".join(rng.choices(["a", "bé", "c"], k=rng.choice([1, 9, 70]))),
             rng.choice(["s", "t", "u", None])) for i in range(200)]
    rows += [(500, None, "s"), (501, "", "s"), (502, " \n", None), (503, "same text", None), (504, "same text", None)]
    out = pack_documents(documents(rows, source="string"), 16).collect()
    assert len({r.bin_id for r in out}) == len(out)
    texts, source = {}, {i: s for i, _, s in rows}
    for r in out:
        assert r.words == sum(p.words for p in r.pieces) <= 16
        held = [source[p.doc_id] for p in r.pieces if source[p.doc_id]]
        assert len(held) == len(set(held))
        assert not {503, 504} <= {p.doc_id for p in r.pieces}
        for p in r.pieces:
            assert len(p.text.split()) == p.words
            texts.setdefault(p.doc_id, []).append((p.first_word, p.text))
    assert {i: "".join(t for _, t in sorted(p)) for i, p in texts.items()} == {
        i: t for i, t, _ in rows if t and t.split()}


def test_empty_table(documents):
    assert pack_documents(documents([], source="string")).count() == 0


def test_near_copies_never_share_a_bin(documents):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words), "s"), (2, " ".join([*words[:-1], "other"]), "t"),
            (3, " ".join(["first", *words[1:]]), None), (4, " ".join(reversed(words)), None)]
    bins = [{p.doc_id for p in r.pieces} for r in pack_documents(documents(rows, source="string")).collect()]
    assert len(bins) == 3 and all(len(b & {1, 2, 3}) == 1 for b in bins)


def test_repeated_rows_and_missing_ids_are_all_packed(documents):
    rows = [(None, "a text without an id", "s"), (None, "another one", "s"), (7, "twice the same", "t"),
            (7, "twice the same", "t"), (7, "and other words", None)]
    bins = pack_documents(documents(rows, source="string")).collect()
    assert sorted(((p.doc_id, p.text) for r in bins for p in r.pieces), key=str) == sorted(
        ((i, t) for i, t, _ in rows), key=str)
    assert all(len({p.text for p in r.pieces}) == len(r.pieces) for r in bins)
