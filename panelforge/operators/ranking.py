"""Exact global ranks and running totals without a single-task window.

An unpartitioned window (``Window.orderBy(x)``) sends every row to one task.  Instead rows
are cut into value-range buckets at approximate quantiles of the order column, running
totals are computed inside each bucket with a partitioned window, and each bucket's offset
(the totals of all lower buckets) is added from a small per-bucket table.  Rows with equal
order values always share a bucket, so ties never straddle a boundary.

Score-based metrics first aggregate to one row per distinct score, so a score held by a
third of all rows is one row here and cannot skew a task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.lookup import join_by_value
from panelforge.session import materialize

ROWS_PER_BUCKET = 2_000_000


def _bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Adds ``_bucket`` (0-based value-range bucket of ``key``; nulls, which sort first, have -1)."""
    if n_buckets <= 1:
        return df.withColumn("_bucket", F.lit(0.0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * n_buckets))))
    splits = [float("-inf"), *cuts, float("inf")]
    if len(splits) < 3:
        return df.withColumn("_bucket", F.lit(0.0))
    keyed = df.withColumn("_bkey", F.col(key).cast("double"))
    cut = Bucketizer(splits=splits, inputCol="_bkey", outputCol="_bucket", handleInvalid="keep").transform(keyed)
    return cut.withColumn("_bucket", F.coalesce("_bucket", F.lit(-1.0))).drop("_bkey")


def running_sums(
    df: DataFrame,
    order: Sequence[str | Column],
    sums: Sequence[str],
    groups: Sequence[str] = (),
    bucket_key: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    keep_bucket: bool = False,
) -> DataFrame:
    """Adds inclusive running sums ``cum_{c}`` in ``order`` within ``groups``, and ``tot_{c}``.

    ``order`` must be ascending on ``bucket_key`` (default: the first order column), which
    is what buckets the rows.  With ``keep_bucket`` the bucket id stays as ``_bucket``.  The
    rows are checkpointed first, because sizing, cutting and summing the buckets each read them.
    """
    groups = list(groups)
    key = bucket_key or (order[0] if isinstance(order[0], str) else None)
    df = materialize(df)
    n_buckets = max(1, math.ceil(df.count() / rows_per_bucket))
    b = _bucketed(df, key, n_buckets)
    part = [*groups, "_bucket"]
    inner = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.select("*", *[F.sum(c).over(inner).alias(f"_loc_{c}") for c in sums])
    per_bucket = b.groupBy(*part).agg(*[F.sum(c).alias(f"_bt_{c}") for c in sums])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = per_bucket.select(
        *part,
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_bt_{c}").over(whole).alias(f"tot_{c}") for c in sums],
    )
    joined = join_by_value(local, offsets, part)
    return joined.select(
        *df.columns,
        *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums],
        *[F.col(f"tot_{c}") for c in sums],
        *(["_bucket"] if keep_bucket else []),
    )


def with_next(df: DataFrame, order: str, cols: Sequence[str]) -> DataFrame:
    """Adds ``_next_{c}``: the values of the following row in ``order`` (null after the last).

    ``df`` must carry ``_bucket`` from :func:`running_sums`.  Inside a bucket a partitioned
    window supplies the next row; a bucket's last row takes the first row of the next
    non-empty bucket from a per-bucket table that is as small as the bucket count.
    """
    w = Window.partitionBy("_bucket").orderBy(order)
    inner = df.select("*", *[F.lead(c).over(w).alias(f"_in_{c}") for c in cols])
    firsts = df.groupBy("_bucket").agg(
        F.min_by(F.struct(*[F.col(c).alias(c) for c in cols]), F.col(order)).alias("_first")
    )
    chain = Window.orderBy("_bucket")  # one row per bucket
    following = firsts.select("_bucket", F.lead("_first").over(chain).alias("_nb"))
    joined = inner.join(following, "_bucket", "inner")
    return joined.select(
        *df.columns,
        *[F.coalesce(F.col(f"_in_{c}"), F.col(f"_nb.{c}")).alias(f"_next_{c}") for c in cols],
    )


def score_table(scored: DataFrame, score: str, label: str, groups: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (groups, score): ``n`` rows and ``pos`` positives (map-side combined)."""
    return scored.groupBy(*groups, score).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("pos")
    ).select("*", (F.col("n") - F.col("pos")).alias("neg"))


def average_ranks(scores: DataFrame, score: str, groups: Sequence[str] = (),
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per distinct score: ``below`` (rows with a lower score), ``n``, total ``n_all`` and the
    tie-averaged 1-based rank ``avg_rank = below + (n + 1) / 2``."""
    cum = running_sums(scores, [score], ["n"], groups, rows_per_bucket=rows_per_bucket)
    return cum.select(
        *scores.columns,
        (F.col("cum_n") - F.col("n")).alias("below"),
        F.col("tot_n").alias("n_all"),
        ((F.col("cum_n") - F.col("n")) + (F.col("n") + 1) / F.lit(2.0)).alias("avg_rank"),
    )


def decile_expr() -> Column:
    """``11 - ceil(10 * avg_rank / n)`` in exact integer arithmetic (avg_rank may end in .5)."""
    num = F.lit(10) * (F.lit(2) * F.col("below") + F.col("n") + F.lit(1))
    den = F.lit(2) * F.col("n_all")
    return (F.lit(11) - ((num + den - 1) / den).cast("long")).cast("int")


def percentile_rank(scored: DataFrame, key: str, score: str, label: str = "TGT",
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per row: ``porc = 100 * avg_rank / n`` and ``decil``, ties sharing their mean rank.

    The per-score ranks join back to the rows on the score; the rank table is broadcast when
    small, otherwise the join is a shuffle join whose hot scores AQE splits.
    """
    scored = materialize(scored)
    ranks = average_ranks(score_table(scored, score, label), score, rows_per_bucket=rows_per_bucket)
    table = ranks.select(
        score,
        (F.lit(100.0) * F.col("avg_rank") / F.col("n_all")).alias("porc"),
        decile_expr().alias("decil"),
    )
    return scored.join(table, on=score, how="inner")


def with_row_index(df: DataFrame, order: Sequence[str], name: str = "idx",
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Zero-based consecutive position in ``order`` (which must be a unique ordering)."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    cum = running_sums(ones, list(order), ["_one"], rows_per_bucket=rows_per_bucket)
    return cum.select(*df.columns, (F.col("cum__one") - 1).alias(name))
