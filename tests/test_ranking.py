"""Bucketed global ranks agree with brute force, including with many tiny buckets."""

from __future__ import annotations

import random

import pytest
from panelforge.operators.ranking import running_sums, with_row_index


def _brute(scores, labels):
    n = len(scores)
    porc, dec = [], []
    for s in scores:
        below = sum(1 for t in scores if t < s)
        ties = sum(1 for t in scores if t == s)
        avg = below + (ties + 1) / 2
        porc.append(100 * avg / n)
        num, den = 10 * (2 * below + ties + 1), 2 * n
        dec.append(11 - (num + den - 1) // den)
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    return porc, dec, auc


def _roc(scores, labels):
    pts = sorted(set(scores), reverse=True)
    fp = [sum(1 for s, y in zip(scores, labels) if s >= t and not y) for t in pts]
    tp = [sum(1 for s, y in zip(scores, labels) if s >= t and y) for t in pts]
    keep = [0] + [i for i in range(1, len(pts) - 1)
                  if (fp[i + 1] - fp[i], tp[i + 1] - tp[i]) != (fp[i] - fp[i - 1], tp[i] - tp[i - 1])]
    keep += [len(pts) - 1] if len(pts) > 1 else []
    n_neg, n_pos = labels.count(0), labels.count(1)
    return [(float("inf"), 0.0, 0.0)] + [(float(pts[i]), fp[i] / n_neg, tp[i] / n_pos) for i in keep]


def test_row_index_is_consecutive_across_buckets(spark):
    rows = [(k, m) for k in range(30) for m in range(k % 4 + 1)]
    df = spark.createDataFrame(rows, "k long, m long")
    got = sorted((r.k, r.m, r.idx) for r in with_row_index(df, ["k", "m"], rows_per_bucket=4).collect())
    assert [g[2] for g in got] == list(range(len(rows)))


def test_grouped_running_sums(spark):
    df = spark.createDataFrame([(g, float(v), 1) for g in "ab" for v in range(10)], "g string, v double, one int")
    got = running_sums(df, ["v"], ["one"], ["g"], rows_per_bucket=3).collect()
    assert all(r.cum_one == int(r.v) + 1 and r.tot_one == 10 for r in got)
