"""Why a model gives a client its score: what every feature adds to the log-odds.

A tree's node stands for the mean outcome of the training rows that reach it.  On a row's way to its
leaf each split moves that mean, and the move is credited to the split's feature.  All moves add up to
the difference between the row's margin and the training rows' mean margin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.model.boosting import TEST, Trees, bins_of, leaves


def _rows_per_leaf(model: Trees, train: DataFrame) -> np.ndarray:
    """How many training rows end in every leaf, as (trees, nodes)."""
    shape = model.feature.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            bins = bins_of(batch.column(0))
            for t in range(shape[0]):
                total[t] += np.bincount(leaves(bins, model.feature[t], model.cut[t]), minlength=shape[1])
        tree, node = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(tree), pa.array(node), pa.array(total[tree, node])], ["tree", "node", "n"])

    out = np.zeros(shape, np.int64)
    for tree, node, n in train.select("bins").mapInArrow(count, "tree long, node long, n long").groupBy("tree", "node").agg(
            F.sum("n")).collect():
        out[tree, node] = n
    return out


def _moves(model: Trees, rows: np.ndarray) -> tuple[np.ndarray, float]:
    """What the step into each node adds to the mean outcome, and the sum of the trees' mean outcomes."""
    rows, mean = rows.astype(float), np.where(model.feature < 0, model.value, 0.0)
    for k in range(rows.shape[1] // 2 - 1, -1, -1):
        inner = model.feature[:, k] >= 0
        left, right = rows[:, 2 * k + 1], rows[:, 2 * k + 2]
        rows[inner, k] = (left + right)[inner]
        both = left * mean[:, 2 * k + 1] + right * mean[:, 2 * k + 2]
        mean[inner, k] = (both / np.maximum(left + right, 1))[inner]
    moves = np.zeros_like(mean)
    for k in range(1, rows.shape[1]):
        moves[:, k] = mean[:, k] - mean[:, (k - 1) // 2]
    return moves, float(mean[:, 0].sum())


def explain(model: Trees, rows: DataFrame) -> DataFrame:
    """``(client_id, fold, feature, contribution, base, Prob1)``: one row for each binned row and feature
    that the trees split on.  ``base`` plus a row's contributions is the log-odds of its ``Prob1``.

    The training rows are those outside the fold ``TEST``.
    """
    moves, base = _moves(model, _rows_per_leaf(model, rows.where(F.col("fold") != TEST)))
    used = np.unique(model.feature[model.feature >= 0])
    names = pa.array([model.names[i] for i in used], pa.string())

    def explained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = bins_of(batch.column(2))
            added = np.zeros((len(bins), len(model.names)))
            for feature, cut, move in zip(model.feature, model.cut, moves):
                at = leaves(bins, feature, cut)
                while (below := np.flatnonzero(at)).size:
                    parent = (at[below] - 1) // 2
                    added[below, feature[parent]] += move[at[below]]
                    at[below] = parent
            chance = 1 / (1 + np.exp(-base - added.sum(axis=1)))
            n, owner = len(used), np.repeat(np.arange(len(bins)), len(used))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)),
                 names.take(pa.array(np.tile(np.arange(n), len(bins)))), pa.array(added[:, used].ravel()),
                 pa.array(np.full(len(owner), base)), pa.array(chance[owner])],
                ["client_id", "fold", "feature", "contribution", "base", "Prob1"])

    return rows.select("client_id", "fold", "bins").mapInArrow(
        explained, "client_id long, fold int, feature string, contribution double, base double, Prob1 double")
