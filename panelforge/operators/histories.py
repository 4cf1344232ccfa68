"""Many statistics of short histories, such as a client's months, without an aggregate for each of them.

Hundreds of aggregates of one ``groupBy`` are too many for generated code, and each exact median keeps a
table of its values.  Here Spark brings every entity's records together and in order, and each task
computes one statistic of many entities at a time from an array of entities by records.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

STATS = ("first", "sum", "amax", "amin", "mean", "median", "count_nonzero", "var")


def summarise(ordered: DataFrame, entity: str, period: str, at: Sequence[tuple[str, str, object]],
              stats: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row for each entity.

    ``ordered`` has all records of an entity in one partition, in a row and by period, with at most one
    record for each period.  ``at`` lists values to take from one period as ``(name, column, period)``, null
    where it has no record.  ``stats`` lists statistics as ``(name, column, statistic)``, which treat nulls as
    :func:`panelforge.operators.stats.stat_expr` does; ``first`` is the earliest value that is not null.
    """
    fields = [T.StructField(entity, ordered.schema[entity].dataType)]
    fields += [T.StructField(name, ordered.schema[c].dataType) for name, c, _ in at]
    fields += [T.StructField(name, T.LongType() if stat == "count_nonzero" else T.DoubleType()) for name, _, stat in stats]
    needed = list(dict.fromkeys([entity, period, *[c for _, c, _ in at], *[c for _, c, _ in stats]]))
    names, measured = [f.name for f in fields], list(dict.fromkeys(c for _, c, _ in stats))

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_entities(batches, entity):
            begins = _begins(batch.column(entity))
            owner = np.cumsum(begins) - 1
            firsts = np.flatnonzero(begins)
            columns = [batch.column(entity).take(pa.array(firsts))]
            periods, rows = batch.column(period).to_pylist(), {}
            for _, c, when in at:
                if when not in rows:
                    found = np.full(len(firsts), -1)
                    here = np.array([i for i, p in enumerate(periods) if p == when], int)
                    found[owner[here]] = here
                    rows[when] = pa.array(found, mask=found < 0)
                columns.append(batch.column(c).take(rows[when]))
            place = np.arange(len(owner)) - firsts[owner]
            found = {c: _statistics(batch.column(c), owner, place) for c in measured}
            columns += [found[c][stat] for _, c, stat in stats]
            yield pa.RecordBatch.from_arrays(columns, names)

    return ordered.select(*needed).mapInArrow(summarised, T.StructType(fields))


def _begins(keys: pa.Array) -> np.ndarray:
    """Whether each row is the first of its entity."""
    keys = keys.to_numpy(zero_copy_only=False)
    return np.concatenate([[True], keys[1:] != keys[:-1]])


def _whole_entities(batches: Iterator[pa.RecordBatch], entity: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that part no entity's records."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if held is None else pa.concat_batches([held, batch])
        last = int(np.flatnonzero(_begins(batch.column(entity)))[-1])
        if last:
            yield batch.slice(0, last)
        held = batch.slice(last)
    if held is not None:
        yield held


def _statistics(column: pa.Array, owner: np.ndarray, place: np.ndarray) -> dict[str, pa.Array]:
    """All of ``STATS`` for every entity; NaN counts as the largest value."""
    shape = int(owner[-1]) + 1, int(place.max()) + 1
    values, known, null = np.full(shape, np.nan), np.zeros(shape, bool), np.zeros(shape, bool)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    values[owner, place] = column.to_numpy(zero_copy_only=False).astype(float)
    known[owner, place], null[owner, place] = valid, ~valid
    n, each = known.sum(axis=1), np.arange(shape[0])
    some = np.maximum(n, 1)
    total = np.where(known, values, 0.0).sum(axis=1)
    mean = total / some
    ranked = np.sort(values, axis=1)   # nulls are NaN here, so they come last
    middle = 0.5 * ranked[each, (some - 1) // 2] + 0.5 * ranked[each, some // 2]
    spread = (np.where(known, values - mean[:, None], 0.0) ** 2).sum(axis=1) / np.maximum(n - 1, 1)
    return {
        "first": pa.array(values[each, known.argmax(axis=1)], mask=n == 0),
        "sum": pa.array(total),
        "amax": pa.array(np.where(known, values, -np.inf).max(axis=1), mask=n == 0),
        "amin": pa.array(np.fmin.reduce(values, axis=1), mask=n == 0),
        "mean": pa.array(mean, mask=n == 0),
        "median": pa.array(middle, mask=n == 0),
        "count_nonzero": pa.array((null | (known & (values != 0))).sum(axis=1)),
        "var": pa.array(spread, mask=n < 2),
    }
