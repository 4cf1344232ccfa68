"""Exact, linearly interpolated quantiles that scale to groups of any size.

``percentile`` holds every value of a group in one task, which is fine for a client's nine
months but not for a whole column or a (month, label) group of a large panel.  Here equal
values are counted first (with map-side combining, so a value held by most rows is one row per
task), running counts give every distinct value its rank range, and each quantile is read from
the two values at its neighbouring ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.operators.ranking import ROWS_PER_BUCKET, running_sums


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str | Column,
    ps: Sequence[float],
    names: Sequence[str] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """One row per group with the quantile at 0-based position ``(n - 1) p`` for every ``p``.

    Nulls are skipped; a group with no values gets nulls, and so does an empty table without
    ``groups``.  Output columns: ``groups`` then ``names`` (default ``q0, q1, ...``) as doubles.
    """
    names = list(names or [f"q{i}" for i in range(len(ps))])
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    counts = df.select(*groups, v.alias("_v")).groupBy(*groups, "_v").agg(F.count("_v").alias("_n"))
    ranked = running_sums(counts, ["_v"], ["_n"], groups, rows_per_bucket=rows_per_bucket)

    aggs, outs = [], []
    for i, (p, name) in enumerate(zip(ps, names)):
        position = (F.col("tot__n") - 1) * F.lit(float(p))
        below = F.floor(position)
        aggs += [
            F.max(position - below).alias(f"_part{i}"),
            F.min(F.when(F.col("cum__n") > below, F.col("_v"))).alias(f"_low{i}"),
            F.min(F.when(F.col("cum__n") > below + 1, F.col("_v"))).alias(f"_high{i}"),
        ]
        low, high, part = F.col(f"_low{i}"), F.col(f"_high{i}"), F.col(f"_part{i}")
        outs.append(F.when(part > 0, low + part * (high - low)).otherwise(low).alias(name))
    return ranked.groupBy(*groups).agg(*aggs).select(*groups, *outs)
