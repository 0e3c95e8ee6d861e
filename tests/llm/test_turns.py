import hashlib
import heapq
import random
import re

import pytest

from tessera.llm.turns import repair_reports, repair_turns

SPACE = " \t\n\x0b\f\r"
PATTERN = re.compile("(s?(ua)+)?")
STATES = {"": 0, "s": 1, "u": 2, "a": 3}
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        said = text.rstrip(SPACE)
        out.append("blank" if not said else "duplicate" if (role, text) in seen
                   else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def plain_repair(rows):
    """Cheapest edits, then the least audit, by a search through all edits in order of (cost, audit)."""
    marks = faults(rows)
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, at, state, left = heapq.heappop(heap)
        if at == len(rows) and state in (0, 3):
            return cost, audit, left
        if (at, state) in done:
            continue
        done.add((at, state))
        steps = [(2, "I", at, "user", ""), (2, "I", at, "assistant", "")]
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, left))
            if marks[at] not in ("blank", "duplicate"):
                late = marks[at] == "truncated"
                steps += [(late, "K", at + 1, role, text)]
                steps += [(2 + late, "R", at + 1, new, text) for new in ("user", "assistant")]
        for price, edit, to, role, text in steps:
            follows = FOLLOWS.get((state, role[:1]))
            if follows is not None:
                heapq.heappush(heap, (cost + price, audit + edit, to, follows, (*left, f"{role}:{text}")))


def plain_report(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    marks, turns = faults(rows), {t for t, _, _ in rows if t is not None}
    cost, audit, left = plain_repair(rows)
    assert PATTERN.fullmatch("".join(line[0] for line in left))
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(marks.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(left).encode()).hexdigest())


def made_up(count, longest, seed):
    """Made-up conversations with every kind of fault, null and repeated rows among them."""
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None]
    texts = ["Hi.", "Yes!", "So?", "and then", "ok. ", " \n", "", None, "Löwe.\x0b"]
    return {c: [(rng.choice([k, k, k, k, rng.randrange(9), None]), rng.choice(roles),
                 rng.choice(texts) if rng.random() < 0.4 else f"Line {rng.randrange(99)}{rng.choice('.!?x')}")
                for k in range(rng.randrange(1, longest))] for c in range(count)}


def reported(spark, conversations):
    rows = [(c, *row) for c, its in conversations.items() for row in its]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    return {r[0]: tuple(r[1:]) for r in repair_reports(repair_turns(turns.repartition(3))).collect()}


@pytest.mark.parametrize("batch", [10_000, 3])
def test_equals_a_search_through_all_edits(spark, batch):
    conversations = made_up(300, 9, 1) | {1000 + c: rows for c, rows in made_up(4, 60, 2).items()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = reported(spark, conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {c: plain_report(rows) for c, rows in conversations.items()}


def test_edits_lead_to_the_repaired_turns(spark):
    # a made-up conversation: no first question, a repeated reply, an empty turn
    turns = spark.createDataFrame([(1, 0, "assistant", "Hello."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
                                   (1, 2, "assistant", "So."), (1, 3, "user", " ")],
                                  "conv_id bigint, turn bigint, role string, text string")
    edits = repair_turns(turns).collect()
    assert [r["edit"] for r in edits] == ["I", "K", "K", "K", "D", "D"]
    assert [r["step"] for r in edits] == list(range(6))
    left = [(r["role"], r["text"]) for r in edits if r["edit"] != "D"]
    assert left == [("user", ""), ("assistant", "Hello."), ("user", "Why?"), ("assistant", "So.")]


def test_empty_table_missing_ids_and_extra_columns(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    assert repair_reports(repair_turns(spark.createDataFrame([], schema))).count() == 0
    turns = spark.createDataFrame([(None, 0, "user", "Hi."), (None, 1, "assistant", "Yes."), (2, None, None, None)],
                                  schema).selectExpr("*", "1 as copy", "'x' as fault", "2 as behind")
    found = {r["conv_id"]: r["audit"] for r in repair_reports(repair_turns(turns)).collect()}
    assert found == {None: "KK", 2: "D"}
