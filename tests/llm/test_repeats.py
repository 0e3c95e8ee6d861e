import random

from tessera.llm import repeats
from tessera.llm.repeats import remove_repeats


def brute_force(rows, size):
    """Kept words per document by looking every window up in a dictionary."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        kept[doc_id] = (len(words), sum(gone),
                        b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return kept


def run(documents, rows, size):
    out = remove_repeats(documents(rows), size)
    return {r.doc_id: (r.n_words, r.n_removed, b" ".join(r.kept.encode().split()).decode())
            for r in out.select("row.doc_id", "n_words", "n_removed", "kept").collect()}


def test_matches_brute_force(documents):
    rng = random.Random(3)
    words = ["a", "b", "été", "d e", "f"]
    passage = " ".join(rng.choices(words, k=40))
    rows = [(i, rng.choice([" ", "  ", "\n"]).join(rng.choices(words, k=rng.randrange(60))))
            for i in range(60)]
    rows += [(100 + i, f"{rows[i][1]}\t{passage} {i} {passage[3:]}") for i in range(30)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, passage), (204, passage), (205, "x " * 50)]
    for size in (4, 7, 20):
        assert run(documents, rows, size) == brute_force(rows, size)


def test_empty_table_and_clashing_columns(documents):
    assert run(documents, [], 20) == {}
    text = " ".join(map(str, range(30)))
    docs = documents([(1, text, "x"), (2, text, None)], kept="string")
    rows = remove_repeats(docs).orderBy("row.doc_id").collect()
    assert [(r.row.kept, r.n_removed, r.kept) for r in rows] == [("x", 0, text), (None, 30, "")]


def test_white_space_around_kept_words_stays(documents):
    docs = documents([(1, " a b c d\n"), (2, "\n x\ty b c d  z\n"), (3, " \n")])
    rows = remove_repeats(docs, 3).orderBy("row.doc_id").collect()
    assert [r.kept for r in rows] == [" a b c d\n", "\n x\ty z\n", " \n"]


def test_rows_without_an_id_are_spread_and_lose_all_but_one_copy(documents, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 2000)
    rng = random.Random(5)
    shared = " ".join(f"s{k}" for k in range(30))
    texts = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(20)) + " " + shared for _ in range(60)]
    found = repeats.remove_repeats(documents([(None, text) for text in [*texts, texts[0]]])).collect()
    assert sorted(r.n_removed for r in found) == [0, *[30] * 59, 50]


def test_rows_between_chunks_and_lookups_stay_filled():
    for total in (10 ** 9, 10 ** 11, 10 ** 12, 10 ** 13, 10 ** 14):
        chunks, bits = repeats.layout(total)
        # windows per chunk and lookup part: about one of 6 bytes begins a word
        assert total / 6 / chunks / 2 ** bits >= 1.3
        assert total / chunks <= repeats.GROWTH * repeats.CHUNK_BYTES
