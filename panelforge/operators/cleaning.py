"""Missing-value and outlier treatment.

Global statistics (standard deviations, means) are computed in one aggregate per call and
brought back as a handful of scalars, which then enter the row-level projection as literals.
Only those scalars ever reach the driver.  The rows are checkpointed before, so that whatever
produced them runs once for both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.scalar import cap_at, clip_floor
from panelforge.session import materialize


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Nulls in each named column become the given constant; other columns are untouched."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(values[c]).cast(df.schema[c].dataType)).alias(c)
            if c in values
            else F.col(c)
            for c in df.columns
        ]
    )


def sigma_caps(df: DataFrame, floors: Mapping[str, float], sigmas: float = 3.0) -> dict:
    """``sigmas`` x the sample standard deviation of each floored field, over all rows.

    One global aggregate; fewer than two values give ``None`` (no cap).
    """
    row = df.agg(
        *[F.stddev_samp(clip_floor(c, f)).alias(c) for c, f in floors.items()]
    ).first()
    return {c: (None if row[c] is None else sigmas * row[c]) for c in floors}


def floor_and_cap(df: DataFrame, floors: Mapping[str, float], caps: Mapping[str, float | None]) -> DataFrame:
    """Floors, then caps every field in ``floors``; a cap below the floor still applies."""
    return df.select(
        *[
            cap_at(clip_floor(c, floors[c]), caps.get(c)).alias(c) if c in floors else F.col(c)
            for c in df.columns
        ]
    )


def floor_only(df: DataFrame, floors: Mapping[str, float]) -> DataFrame:
    return df.select(
        *[clip_floor(c, floors[c]).alias(c) if c in floors else F.col(c) for c in df.columns]
    )


def cap_sigma(df: DataFrame, floors: Mapping[str, float], sigmas: float = 3.0) -> DataFrame:
    """Floor each field, then cap it at ``sigmas`` x std of the floored field (not mean + k std)."""
    df = materialize(df)
    return floor_and_cap(df, floors, sigma_caps(df, floors, sigmas))


def trim_and_cap(df: DataFrame, fields: Sequence[str], floors: Mapping[str, float],
                 sigmas: float = 3.0) -> DataFrame:
    """Variant cleaning that drops rows instead of flooring them.

    Fields are taken in order.  A row whose value is null or below the floor is dropped and
    stays dropped for every later field.  Field k's cap is ``sigmas`` x the sample std of its
    values strictly above the floor among rows that survived fields 1..k.  All sixteen caps
    come from one aggregate.
    """
    df = materialize(df)
    keep = F.lit(True)
    aggs = []
    for c in fields:
        keep = keep & F.col(c).isNotNull() & (F.col(c) >= F.lit(floors[c]))
        aggs.append(F.stddev_samp(F.when(keep & (F.col(c) > F.lit(floors[c])), F.col(c))).alias(c))
    row = df.agg(*aggs).first()
    caps = {c: (None if row[c] is None else sigmas * row[c]) for c in fields}
    return df.where(keep).select(
        *[cap_at(c, caps[c]).alias(c) if c in caps else F.col(c) for c in df.columns]
    )


def fill_mean(df: DataFrame, col: str, by: str | None = None) -> DataFrame:
    """Nulls become the mean of the ``by`` group, else the mean over all rows.

    The group mean is a window over ``by`` (cheap when groups are small, as for per-client
    months); the overall mean is one scalar aggregate.
    """
    df = materialize(df)
    overall = df.agg(F.avg(col)).first()[0]
    fallback = F.lit(overall).cast("double")
    group = F.avg(col).over(Window.partitionBy(by)) if by else fallback
    return df.select(
        *[F.coalesce(F.col(c), group, fallback).alias(c) if c == col else F.col(c) for c in df.columns]
    )


def fill_previous(df: DataFrame, by: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Nulls become the latest earlier non-null value of the same ``by`` group, per column."""
    w = Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        *[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c) for c in df.columns]
    )
