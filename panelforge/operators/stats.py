"""Grouped statistics.

Statistics are plain aggregate expressions, so many fields and statistics fuse into a single
``groupBy().agg()`` with one shuffle, however many fields there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seven per-entity statistics: name suffix and aggregate builder.
SEVEN_STATS = ("sum", "amax", "amin", "mean", "median", "count_nonzero", "var")
GROUP_STATS = ("sum", "amax", "amin", "mean", "median", "count_nonzero", "nunique")


def stat_expr(c: Column, stat: str) -> Column:
    """One named statistic of a column, nulls skipped except where stated.

    ``sum`` of no values is 0; ``count_nonzero`` counts non-zero *or null* values;
    ``var`` is the sample variance.
    """
    if stat == "sum":
        return F.coalesce(F.sum(c), F.lit(0)).cast("double")
    if stat == "amax":
        return F.max(c).cast("double")
    if stat in ("amin", "min"):
        return F.min(c).cast("double")
    if stat == "mean":
        return F.avg(c).cast("double")
    if stat == "median":
        return F.median(c).cast("double")
    if stat == "count_nonzero":
        return F.count_if(c.isNull() | (c != 0)).cast("long")
    if stat == "var":
        return F.var_samp(c).cast("double")
    if stat == "nunique":
        return F.count_distinct(c).cast("long")
    raise ValueError(f"unknown statistic {stat}")


def entity_stats(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                 stats: Sequence[str] = SEVEN_STATS, sep: str = "_") -> DataFrame:
    """Wide table: one row per key, ``{col}{sep}{stat}`` for every column and statistic."""
    return df.groupBy(*keys).agg(
        *[stat_expr(F.col(c), s).alias(f"{c}{sep}{s}") for c in cols for s in stats]
    )


def long_stats(wide: DataFrame, keys: Sequence[str], cols: Sequence[str],
               stats: Sequence[str], name: str = "field", sep: str = "_") -> DataFrame:
    """Reshapes :func:`entity_stats` output to one row per key and column (narrow, no shuffle)."""
    rows = F.array(*[
        F.struct(F.lit(c).alias(name), *[F.col(f"{c}{sep}{s}").alias(s) for s in stats])
        for c in cols
    ])
    return wide.select(*keys, F.inline(rows))


def interpolated_quantiles(c: Column, ps: Sequence[float]) -> list[Column]:
    """Exact quantiles with linear interpolation at position (n - 1) * p."""
    return [F.percentile(c, p).cast("double") for p in ps]


def first_non_null(df: DataFrame, by: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Per group, the value of each column from the earliest row where it is not null.

    ``min_by`` over an order that is null where the column is null picks column by column,
    so one output row may mix rows; a partial aggregate keeps it shuffle-light.
    """
    return df.groupBy(by).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]
    )
