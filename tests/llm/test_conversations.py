"""Conversation repair against a search over all edits; the turns are made up for the test."""

import hashlib
import heapq
import random
import re

from panelforge.llm.conversations import Repairer, learn_rules, repair_conversations, repaired_digests

LEGAL = re.compile(r"(s?(ua)+)?")


def plain_repair(turns):
    """Cheapest edits of ``(role, text, fault)`` by searching (cost, edits) in order."""
    queue = [(0, "", 0, ())]
    while queue:
        cost, edits, at, out = heapq.heappop(queue)
        initials = "".join(r[:1] or "?" for r, _ in out)  # no role is no legal one
        if at == len(turns) and LEGAL.fullmatch(initials):
            return cost, edits, out
        # A prefix is worth following if it can still become legal.
        if not any(LEGAL.fullmatch(initials + end) for end in ("", "a", "ua")):
            continue
        if edits.count("I") < 4 and not edits.endswith("II"):
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 2, edits + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                heapq.heappush(queue, (cost, edits + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2, edits + "R", at + 1, (*out, (new, text))))


def plain_report(turns):
    """Report of one conversation's ``(turn, role, text)`` in order."""
    seen, judged, numbers = set(), [], [t for t, _, _ in turns if t is not None]
    for _, role, text in turns:
        body = (text or "").strip(" \t\n\v\f\r")
        fault = ("blank" if not body else "duplicate" if (role, text) in seen else
                 "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
        judged.append((role or "", text or "", fault))
    initials = [role[:1] for role, _, _ in judged]
    cost, audit, out = plain_repair(judged)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def test_repairs_match_a_full_search(spark):
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Made up.", "Cut off", "Why? ", "", " \t", None, "Yes!\n", "Again."]
    rows, wanted = [], {}
    for conv in range(300):
        numbers = sorted(rng.sample(range(12), rng.randint(1, 7)))
        turns = [(n, rng.choice(roles), rng.choice(texts)) for n in numbers]
        if conv % 5 == 0:
            turns = [(None, *turns[0][1:]), *turns[1:]]
        if conv % 7 == 0:
            turns = [turns[0], *turns]
        wanted[conv] = plain_report(turns)
        rows += [(conv, n, r, t, 0) for n, r, t in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int")
    report, repaired = repair_conversations(df)
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(repaired).collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in report.collect()}
    assert got == wanted


def test_rules_change_no_repair(spark):
    rng = random.Random(6)
    strings = ["".join(rng.choices("uauauaxsoUA", k=rng.randint(0, 60))) for _ in range(300)] + ["ua" * 5000 + "u"]
    rules = learn_rules(spark.createDataFrame([(s, 3) for s in strings], "symbols string, n long"))
    with_rules, without = Repairer(rules), Repairer([])
    assert len(rules) > 20 and len(with_rules.compressed(strings[-1])) < 50
    assert [with_rules.audit(s) for s in strings] == [without.audit(s) for s in strings]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert [df.collect() for df in repair_conversations(empty)] == [[], []]
