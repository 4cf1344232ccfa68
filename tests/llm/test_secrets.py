"""The combined automaton against regular expressions; all credentials are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

from panelforge.llm import secrets
from panelforge.llm.automaton import compile_rules

BASE = {
    "assign": (re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I), lambda m: len(m[2]) >= 12),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}


def brute(text):
    data, found = text.encode(), []
    for k, (kind, (rx, long_enough)) in enumerate(BASE.items()):
        for m in rx.finditer(data):
            if long_enough(m):
                found.append((len(data[: m.start()].decode()), k, kind, len(data[: m.end()].decode())))
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found))


def made_up_texts(n=400, seed=2):
    rng = random.Random(seed)
    parts = ["token", "TOKEN", "api_key", "apikey", "password", "secret", "AKIA", "AKIA", "=", ":", " ", "  ", '"',
             "'", "é", "0123456789abcdef", "abcdef", "ABCDEFGH12", "xyzw-_./+=", "\n", "ffff", "K", "ſecret", "x"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(n)]


def test_base_spans_match_regular_expressions(spark):
    texts = [None, "", "token=secret = abcdefghijklmnop", "AKIA" * 30, "a" * 2000, 'token = "' + "b" * 3000,
             *made_up_texts()]
    df = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = secrets.find_secrets(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = brute(texts[r.doc_id] or "")
        kinds = [s.split(":")[0] for s in want.split(",") if s]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(kinds.count(k) for k in BASE), texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert {*want.split(",")} - {""} <= {*r.spans.split(",")}
    assert secrets.find_secrets(df.limit(0)).collect() == []


def test_further_kinds():
    found = secrets.Scanner().spans(b"-----BEGIN RSA PRIVATE KEY----- ghp_" + b"Z" * 40 + b" eyJhbGci.eyJzdWIi.c2ln-_x!")
    assert [(secrets.RULES[r].kind, a, b) for a, b, r in found] == [
        ("private_key", 0, 31), ("code_host", 32, 76), ("web_token", 77, 102)]


def test_long_tokens_and_whole_keys():
    scan = lambda text: [(secrets.RULES[r].kind, a, b) for a, b, r in secrets.Scanner().spans(text) if r > 2]
    token = b"eyJ" + b"hG" * 200 + b".eyJ" + b"Zz" * 900 + b"." + b"_Q" * 50
    assert scan(b"x " + token + b" y") == [("web_token", 2, 2 + len(token))]
    key = b"-----BEGIN PRIVATE KEY-----\n" + b"MIIEvQ+/xyz\n" * 40 + b"-----END PRIVATE KEY-----"
    assert scan(key + b"\n" + key) == [("private_key", 0, len(key)), ("private_key", len(key) + 1, 2 * len(key) + 1)]
    assert scan(b"-----BEGIN PRIVATE KEY-----\nMIIEvQ, cut off") == [("private_key", 0, 27)]
    assert scan(b"eyJunk" * 3 + b" " + token) == [("web_token", 19, 19 + len(token))]


def test_automaton_is_minimal_and_finds_longest():
    ab = compile_rules([("(a|b)+c{2}", False), ("bcc", True)])
    assert ab.longest(b"abccx") == 4 and ab.longest(b"BCC") == 3 and ab.longest(b"cc") == -1
    assert len(compile_rules([("(ax|bx)", False)]).rules) == len(compile_rules([("[ab]x", False)]).rules)


def test_scan_time_is_linear():
    scanner, began = secrets.Scanner(), time.time()
    scanner.spans(b"token = a " * 30_000 + b"f" * 300_000 + b"AKIA" * 50_000)
    scanner.spans(b"eyJab" * 50_000 + b" " + b"-----BEGIN PRIVATE KEY-----" * 10_000)
    assert time.time() - began < 20
