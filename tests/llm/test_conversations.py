"""Repairs against a plain search over all edits. All turns are made up for the test."""

import hashlib
import random
import re

from tessera.llm import conversations

BLANK = " \t\n\v\f\r"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def plain_repair(rows):
    """The report and the lines of one conversation, whose rows are (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        full = text.rstrip(BLANK)
        faults.append("blank" if not full else "duplicate" if (role, text) in seen else "" if full[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = {}
    for k in range(len(rows), -1, -1):
        for inserts in range(3):
            for state in NEXT:
                options = [best[k, state]] if (k, state) in best else []
                if k == len(rows) and state in ("", "a"):
                    options.append((0, "", ()))
                if k < len(rows):
                    _, role, text = rows[k]
                    more = faults[k] == "truncated"
                    steps = [(3, "D", None, state)]
                    if faults[k] in ("", "truncated"):
                        steps.append((2 + more, "R", {"u": "user", "a": "assistant"}[NEXT[state]] + ":" + text, NEXT[state]))
                        if role[:1] == NEXT[state] or role[:1] == "s" and state == "":
                            steps.append((0 + more, "K", f"{role}:{text}", role[:1]))
                    for cost, edit, line, to in steps:
                        c, e, lines = best[k + 1, to]
                        options.append((cost + c, edit + e, lines if line is None else (line, *lines)))
                if (k, NEXT[state]) in best:
                    c, e, lines = best[k, NEXT[state]]
                    options.append((2 + c, "I" + e, ({"u": "user:", "a": "assistant:"}[NEXT[state]], *lines)))
                if options:
                    best[k, state] = min(options)
    cost, audit, lines = best[0, ""]
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    report = {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
              "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit}
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    return report, "\n".join(lines)


def made_up_conversations():
    r = random.Random(8)
    rows = []
    for conv in range(300):
        for turn in range(r.randint(1, 9)):
            role = r.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            rows.append((conv, None if r.random() < 0.05 else turn * r.choice([1, 1, 2]), role, r.choice(["Hi.", "No", "Why? \n", " \t", "", "Ok!", f"Text {turn}"])))
    rows += [(1000, k, "user" if k % 2 else "assistant", f"Turn {k}{'.' * (k % 3)}") for k in range(2000)]
    return rows


def in_order(rows):
    key = lambda r: (r[1] is not None, r[1] or 0, r[2], hashlib.sha256(r[3].encode()).digest())
    return [r[1:] for r in sorted(rows, key=key)]


def check(spark, rows):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, first int").repartition(3)
    repair = conversations.repair_conversations(docs)
    got = {r.conv_id: r for r in repair.report.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.digest_turns(repair.turns).collect()}
    for conv in {r[0] for r in rows}:
        report, lines = plain_repair(in_order([r for r in rows if r[0] == conv]))
        assert {c: got[conv][c] for c in COUNTS} == report, conv
        assert digests.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(lines.encode()).hexdigest()
    assert len(got) == len({r[0] for r in rows})


def test_repairs_against_a_plain_search(spark):
    check(spark, made_up_conversations())


def test_conversations_over_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(conversations, "STRETCH_BITS", 2)
    check(spark, made_up_conversations())


def test_nulls_and_empty_table(spark):
    rows = [(1, None, None, None), (1, 2, None, "What?"), (1, 3, "assistant", "That."), (None, 1, "user", "Lost."), (2, 1, None, None)]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repair = conversations.repair_conversations(docs)
    assert {r.conv_id: (r.blank, r.gaps, r.audit) for r in repair.report.collect()} == {1: (1, 0, "DRK"), 2: (1, 0, "D")}
    assert [(r.role, r.text) for r in repair.turns.orderBy("conv_id", "first", "step").collect()] == [("user", "What?"), ("assistant", "That.")]
    empty = conversations.repair_conversations(docs.where("turn > 9"))
    assert empty.report.count() == 0 and conversations.digest_turns(empty.turns).count() == 0
