import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm.chat import escape, example_digests, full_texts, read_turns, reply_examples, unescape

# Made-up chat turns that contain the template's own control strings.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "### user: hi</turn>\n"), (1, 2, "assistant", "\\### : </turn>"),
    (1, 3, "user", None), (1, 4, "assistant", "é\\"), (1, 5, "user", "bye"),
    (2, None, "user", "first"), (2, 0, None, "x" * 50_000), (3, 0, "assistant", ""), (None, 0, "user", "lost"),
]


@pytest.fixture
def turns(spark):
    return spark.createDataFrame(TURNS, "conv_id bigint, turn int, role string, text string")


def test_escape_is_reversible():
    for text in ["", "\\", "####", "\\###", "</turn></turn>", "a: b", ": : ", "\\\\: \\n\n"]:
        assert unescape(escape(text)) == text
        assert read_turns(f"### {escape(text)}: {escape(text)}</turn>\n") == [(text, text)]


def test_round_trip(turns):
    examples = reply_examples(turns)
    got = {r.conv_id: r for r in example_digests(examples).collect()}
    chars = {r.conv_id: r.n for r in full_texts(examples).groupBy("conv_id").agg(F.sum(F.length("text")).alias("n"))
             .collect()}
    assert {c: r.formatted_chars for c, r in got.items() if r.formatted_chars} == chars
    assert got.keys() == {1, 2, 3, None}
    for conv_id, r in got.items():
        own = [t for t in TURNS if t[0] == conv_id]
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_context_holds_all_earlier_turns(turns):
    rows = full_texts(reply_examples(turns)).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example) for r in rows] == [(1, 0), (1, 1), (3, 0)]
    for r, until in zip(rows, (3, 5, 1)):
        own = [(t[2], t[3] or "") for t in TURNS if t[0] == r.conv_id]
        assert read_turns(r.text) == own[:until]
        assert unescape(r.text[r.loss_start:r.loss_end]) == own[until - 1][1]


def test_each_example_is_built_whole(turns):
    rows = reply_examples(turns).filter("conv_id = 1").orderBy("example").collect()
    assert [len(read_turns(r.text)) for r in rows] == [3, 5, 6]
    assert all(after.text.startswith(before.text) for before, after in zip(rows, rows[1:]))


def test_no_turns(turns):
    assert example_digests(reply_examples(turns.limit(0))).count() == 0
