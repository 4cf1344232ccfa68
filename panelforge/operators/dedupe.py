"""Keep-first deduplication (the panel's load rule).

A key such as (client, month) can be delivered many times: corrections, re-deliveries and
byte-identical copies.  The first delivery wins, "first" being the smallest value of an
explicit order column.

The rule is the first row of a window per key.  Spark keeps only each map task's first row of a key
before the shuffle, so a key that holds a large share of all rows (a house account) reaches the
shuffle as one row per map task instead of landing whole in one task.  Ties on the order column are
exact copies, and the remaining columns make the pick deterministic anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order: str, count_as: str | None = None
) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order``; column order is kept.

    With ``count_as``, a column of that name holds how many input rows the key had.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    if not count_as:
        ordered = Window.partitionBy(*keys).orderBy(order, *rest)
        return df.withColumn("_nth", F.row_number().over(ordered)).where(F.col("_nth") == 1).drop("_nth")
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*keys).agg(first, F.count(F.lit(1)).alias(count_as)).select(
        *[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns], count_as)
