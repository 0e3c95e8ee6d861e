import random

import pytest

from tessera.llm import near_copies as module
from tessera.llm.near_copies import fewest_matches, near_copies


def grams(text, size=5):
    words = (text or "").encode().split()
    if not words:
        return set()
    if len(words) < size:
        return {tuple(words)}
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows):
    sets = {i: grams(t) for i, t in rows}
    near = {i: {j for j in sets if i != j and sets[i] and sets[j]
                and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    out = {}
    for i in sorted(sets):
        todo, seen = [i], {i}
        while todo:
            for j in near[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        out[i] = (min(seen), len(near[i]))
    return out


def corpus(rng, groups, copies):
    words = [f"w{i}" for i in range(300)]
    rows = []
    for g in range(groups):
        base = rng.choices(words, k=rng.choice([3, 8, 60, 150]))
        for _ in range(rng.randrange(1, copies)):
            text = base.copy()
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", "\n "]).join(text)))
    return rows


def result(documents, rows):
    return {r.doc_id: (r.class_id, r.links) for r in near_copies(documents(rows)).collect()}


@pytest.mark.parametrize("block", [module.BLOCK, 7])
def test_matches_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rows = corpus(random.Random(5), 40, 30)
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "one"), (1004, "one"), (1005, "two")]
    assert result(documents, rows) == brute_force(rows)


def test_no_documents_and_repeated_rows(documents):
    assert result(documents, []) == {}
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (9, "a b c d e f")]
    out = near_copies(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.links) for r in out) == [
        (0, 0, 0), (4, 4, 2), (4, 4, 2), (9, 4, 2)]


def test_pruning_keeps_pairs_at_the_threshold():
    rng = random.Random(1)
    fewest = fewest_matches()
    lost = 0
    for _ in range(2000):
        draws = [rng.random() < 0.8 for _ in range(module.BANDS * module.BAND_ROWS)]
        lost += any(sum(draws[:(k + 1) * module.STEP]) < m for k, m in enumerate(fewest))
    assert lost <= 2
