"""Joins against small lookup tables (price index, alias lists).

The joins carry no hint: Spark broadcasts a lookup whose size, known from its files or measured
at run time, is within ``spark.sql.autoBroadcastJoinThreshold``, and shuffles a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def require_match(value: Column, key: Column, what: str) -> Column:
    """``value``, or a runtime error naming ``key`` when the lookup found nothing."""
    return F.when(
        value.isNull(),
        F.raise_error(F.concat(F.lit(f"no {what} for "), key.cast("string"))),
    ).otherwise(value)


def deflate(
    df: DataFrame,
    price_index: DataFrame,
    cols: Sequence[str],
    period: str = "Month",
    suffix: str = "_CER",
    strict: bool = True,
) -> DataFrame:
    """Adds ``{col}{suffix}`` = amount / that period's price index for every column.

    An empty ``suffix`` replaces the columns in place.

    ``price_index`` holds one ``(period, cer)`` row per period.  With ``strict`` a period
    missing from the index fails the job instead of yielding nulls.
    """
    idx = price_index.select(F.col(period), F.col("cer").alias("_cer"))
    joined = df.join(idx, period, "left")
    cer = require_match(F.col("_cer"), F.col(period), "price index") if strict else F.col("_cer")
    if not suffix:
        return joined.select(
            *[(F.col(c) / cer).alias(c) if c in cols else F.col(c) for c in df.columns]
        )
    return joined.select(
        *df.columns, *[(F.col(c) / cer).alias(f"{c}{suffix}") for c in cols]
    )


def join_by_value(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``left`` with the other columns of ``right``, joined on ``keys``; a null key equals a null key."""
    renamed = right.withColumnsRenamed({k: f"_same_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_same_{k}")) for k in keys]
    return left.join(renamed, same, how).drop(*[f"_same_{k}" for k in keys])
