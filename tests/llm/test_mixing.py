"""The weighted mix: targets against a plain loop, and what each source gives."""

import random

import pytest

from panelforge.llm.mixing import mix_sources


def plain_targets(sizes, weights, share, repeats):
    """Shares the budget by weight, fixes the sources that are full, and shares the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, live = {}, share * sum(sizes.values()), set(order)
    while live:
        pace = left / sum(weight[s] for s in live)
        full = {s for s in live if pace * weight[s] > repeats * sizes[s]}
        if not full:
            return target | {s: pace * weight[s] for s in live}
        target |= {s: repeats * sizes[s] for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        live -= full
    return target


@pytest.mark.parametrize("rows_per_bucket", [7, 50_000])
def test_mix(spark, rows_per_bucket):
    rng = random.Random(8)
    sources = [None, "a", "Z", "é", "b", "hot", "empty"]
    docs = [(i, " ".join("w" * rng.randint(1, 30)), rng.choice([*sources[:5], *["hot"] * 4]), 0) for i in range(900)]
    docs += [(900, None, "a", 0), (901, "  ", "empty", 0), (902, "w " * 3000, "b", 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, size int")
    got = {r.doc_id: r for r in mix_sources(df, rows_per_bucket=rows_per_bucket).collect()}
    size = {i: len((t or "").split()) for i, t, _, _ in docs}
    total = {}
    for i, _, s, _ in docs:
        total[s] = total.get(s, 0) + size[i]
    targets = plain_targets(total, (5, 2, 1), 1.5, 2)
    assert len(got) == len(docs)
    taken = dict.fromkeys(total, 0)
    for i, _, s, _ in docs:
        r = got[i]
        assert (r.size, r.source_size, r.target) == (size[i], total[s], pytest.approx(targets[s]))
        assert r.taken in (0, size[i], 2 * size[i])
        taken[s] += r.taken
    assert all(abs(taken[s] - targets[s]) <= (3001 if s == "b" else 60) for s in total)
    assert 1.5 * sum(total.values()) - 3001 <= sum(taken.values()) <= 1.5 * sum(total.values())


def test_mix_of_nothing(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    assert [r.taken for r in mix_sources(spark.createDataFrame([(1, None, None), (2, "", "a")], schema)).collect()] == [0, 0]
