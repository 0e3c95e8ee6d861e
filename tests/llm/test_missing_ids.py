from collections import Counter

from corpus_pipeline import drop_near_copies
from tessera.llm.mixing import mixed_documents

ROWS = [(None, "one text without an id", "a"), (None, "and another one of them", "a"), (None, None, "a"),
        (4, "the same words in both rows", "a"), (4, "the same words in both rows", "a"),
        (None, "the same words in both rows", "a"), (7, "first text of a repeated id", "a"),
        (7, "second", "a")]


def test_one_row_per_class_stays(spark, documents):
    kept = drop_near_copies(spark, documents(ROWS, source="string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([*ROWS[:4], *ROWS[6:]])


def test_the_mix_reads_every_row(documents):
    mixed = mixed_documents(documents(ROWS, source="string"), weights=[1]).collect()
    assert Counter(map(tuple, mixed)) == Counter(r for r in ROWS if r[1])
