"""Ranked search against a plain scoring of every document, in Python's whole numbers."""

import math
import random
import re
from collections import Counter

import pytest

from panelforge.llm import ranked_search
from panelforge.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, items):
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, words = len(counts), sum(c.total() for _, c in counts)
    spread = Counter(t for _, c in counts for t in c)
    out = set()
    for item, texts in items.items():
        query = Counter(t for text in texts for t in terms_of(text))
        scored = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n_docs // words
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, times in query.items() if c[t])
            if score > 0:
                scored.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:10], 1)}
    return out


@pytest.mark.parametrize("at_once", [10_000, 7])
def test_ranks_match_a_plain_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)] + ["Ünïcode", "ünïcode", "a-b", "X1"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(i, text(rng.randint(1, 120))) for i in range(1500)]
    docs += [(1500 + i, docs[7][1]) for i in range(40)] + [(1600, None), (1601, ""), (1602, " -!"), (1603, text(20_000))]
    items = [(i, text(rng.randint(1, 40)), 1) for i in range(30)] + [
        (30, None, 1), (31, docs[7][1], 1), (32, "unheard", 1), (0, "w1 w2 w2", 1), (5, "w3", 1), (5, "w3", 1), (None, "w9", 1)]
    texts = {}
    for i, t, _ in items:
        texts.setdefault(i, set()).add(t)
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                         spark.createDataFrame(items, "item_id long, text string, score int"))
    assert {tuple(r) for r in got.collect()} == plain_ranks(docs, texts)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.where("false"), items).collect() == []
    assert rank_documents(docs, items.where("false")).collect() == []
    assert [r.doc_id for r in rank_documents(docs, items).collect()] == [1]
