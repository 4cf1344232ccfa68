"""Feature pruning and encoding, each split into a *fit* (one aggregate with a small result)
and a *transform* (a projection with the fitted values as literals).

Only statistics and category lists reach the driver: per-column min/max, means and
deviations, correlation coefficients, and the distinct categories of text columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.session import materialize

# A text column with more categories than this is not one-hot encoded (it would not be a
# category but an identifier), and the fit fails loudly instead of exploding the width.
# Partial sums of so many partitions are merged by one task.
MERGED_AT_ONCE = 16
MAX_CATEGORIES = 10_000

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.DoubleType, T.FloatType, T.DecimalType)
TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def columns_of(df: DataFrame, kinds: tuple) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def constant_columns(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    """Numeric and date columns whose non-null values are all equal (all-null ones excluded)."""
    cols = list(cols) if cols is not None else columns_of(df, NUMERIC_TYPES + TEMPORAL_TYPES)
    if not cols:
        return []
    row = df.agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in cols]).first()
    return [c for c in cols if row[c]["lo"] is not None and row[c]["lo"] == row[c]["hi"]]


def drop_constant(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.drop(*constant_columns(df, cols))


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_a, column_b, abs_corr)`` for every pair a before b, pairwise complete.

    Values are centred on their column means (one aggregate), then each partition builds the
    pairwise-complete sums for all pairs at once with numpy matrix products over Arrow
    batches: counts ``M'M``, sums ``X'M``, squares ``(X*X)'M`` and cross products ``X'X``,
    where ``M`` masks nulls and ``X`` holds centred values with nulls as 0.  Each partition
    emits one row per pair.  The rows of neighbouring partitions are summed in rounds, without a shuffle,
    until few are left for the last aggregate, however many partitions the table has.  The smallest and largest value of
    each side over the pair's rows tell a constant side from rounding.  A coefficient that is
    undefined (fewer than two rows, or a constant side) is 0, also on an empty table.
    """
    import numpy as np
    import pyarrow as pa

    cols = list(cols)
    p = len(cols)
    names = [(i, j, cols[i], cols[j]) for i in range(p) for j in range(i + 1, p)]
    pairs = df.sparkSession.createDataFrame(names, "i int, j int, column_a string, column_b string")
    if not pairs.take(1):
        return pairs.select("column_a", "column_b", F.lit(0.0).alias("abs_corr"))
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    x = df.select(*[(F.col(c).cast("double") - F.lit(float(means[i] or 0.0))).alias(f"_{i}")
                    for i, c in enumerate(cols)])
    iu, ju = np.triu_indices(p, k=1)
    sums = ("n", "sx", "sy", "sxx", "syy", "sxy")
    lows, highs = ("x_low", "y_low"), ("x_high", "y_high")

    def partials(batches):
        n, sx, sxx, sxy = (np.zeros((p, p)) for _ in range(4))
        low, high = np.full((p, p), np.inf), np.full((p, p), -np.inf)
        seen = False
        for rb in batches:
            if rb.num_rows == 0:
                continue
            seen = True
            mat = np.column_stack([
                rb.column(k).to_numpy(zero_copy_only=False).astype("float64") for k in range(p)
            ])
            mask = ~np.isnan(mat)
            m = mask.astype("float64")
            z = np.where(mask, mat, 0.0)
            n += m.T @ m
            sx += z.T @ m
            sxx += (z * z).T @ m
            sxy += z.T @ z
            # Columns that are present in the same rows share one pass for the extremes.
            patterns, of = np.unique(mask, axis=1, return_inverse=True)
            for k in range(patterns.shape[1]):
                rows, same = mat[patterns[:, k]], np.flatnonzero(of.ravel() == k)
                if len(rows):
                    low[:, same] = np.fmin(low[:, same], np.fmin.reduce(rows)[:, None])
                    high[:, same] = np.fmax(high[:, same], np.fmax.reduce(rows)[:, None])
        if seen:
            yield pa.RecordBatch.from_pydict({
                "i": pa.array(iu, pa.int32()), "j": pa.array(ju, pa.int32()),
                "n": n[iu, ju], "sx": sx[iu, ju], "sy": sx.T[iu, ju],
                "sxx": sxx[iu, ju], "syy": sxx.T[iu, ju], "sxy": sxy[iu, ju],
                "x_low": low[iu, ju], "y_low": low.T[iu, ju], "x_high": high[iu, ju], "y_high": high.T[iu, ju],
            })

    schema = "i int, j int, " + ", ".join(f"{c} double" for c in (*sums, *lows, *highs))

    def merged(batches):
        adds, low, high = np.zeros((len(sums), p * p)), np.full((2, p * p), np.inf), np.full((2, p * p), -np.inf)
        for rb in batches:
            at = rb.column("i").to_numpy().astype("int64") * p + rb.column("j").to_numpy()
            for into, names, add in ((adds, sums, np.add), (low, lows, np.minimum), (high, highs, np.maximum)):
                for k, c in enumerate(names):
                    add.at(into[k], at, rb.column(c).to_numpy())
        at = iu * p + ju
        yield pa.RecordBatch.from_pydict(
            {"i": pa.array(iu, pa.int32()), "j": pa.array(ju, pa.int32())}
            | {c: into[k, at] for into, names in ((adds, sums), (low, lows), (high, highs)) for k, c in enumerate(names)})

    rows = x.mapInArrow(partials, schema)
    parts = rows.rdd.getNumPartitions()
    while parts > MERGED_AT_ONCE:
        parts = -(-parts // MERGED_AT_ONCE)
        rows = materialize(rows).coalesce(parts).mapInArrow(merged, schema)
    total = rows.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in lows], *[F.max(c).alias(c) for c in highs])
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    vy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    varies = (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    r = F.when((F.col("n") >= 2) & varies & (vx > 0) & (vy > 0), F.abs(cov / F.sqrt(vx * vy)))
    return pairs.join(total, ["i", "j"], "left").select(
        "column_a", "column_b", F.least(F.coalesce(r, F.lit(0.0)), F.lit(1.0)).alias("abs_corr"))


def correlated_columns(pairs: DataFrame, threshold: float = 0.80) -> DataFrame:
    """Columns with an earlier column correlated strictly above ``threshold`` (order-dependent:
    an already-dropped earlier column still eliminates later ones)."""
    return pairs.where(F.col("abs_corr") > F.lit(threshold)).select(F.col("column_b").alias("column")).distinct()


def standardize_fit(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column (nulls skipped)."""
    row = df.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in cols]).first()
    return {c: (row[c]["m"], row[c]["s"]) for c in cols}


def standardize_expr(c: str, mean: float | None, std: float | None):
    """z-score with the population deviation; zero deviation gives 0; null stays null."""
    x = F.col(c).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not std or (isinstance(std, float) and math.isnan(std)):
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)


def category_fit(df: DataFrame, cols: Sequence[str], max_categories: int = MAX_CATEGORIES) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each text column (distinct runs map-side first)."""
    if not cols:
        return {}
    long = df.select(*cols).unpivot([], list(cols), "column", "value").where(F.col("value").isNotNull())
    found = materialize(long.distinct())
    for column, n in found.groupBy("column").count().collect():
        if n > max_categories:
            raise ValueError(f"{column} has more than {max_categories} categories")
    got = {c: [] for c in cols}
    for column, value in found.collect():
        got[column].append(value)
    return {c: sorted(values) for c, values in got.items()}


def one_hot_names(categories: dict[str, list[str]], sep: str = "_") -> dict[tuple[str, str], str]:
    """Column names for the indicators: ``{col}{sep}{value}`` with characters other than
    letters, digits and '_' replaced, made unique ignoring case (Spark resolves names
    case-insensitively, and values such as 'F' and 'f' are distinct categories)."""
    import re

    used, out = set(), {}
    for c, values in categories.items():
        for v in values:
            base = re.sub(r"[^0-9A-Za-z_]", "_", f"{c}{sep}{v}")
            name, k = base, 1
            while name.lower() in used:
                k += 1
                name = f"{base}_{k}"
            used.add(name.lower())
            out[(c, v)] = name
    return out


def one_hot_exprs(categories: dict[str, list[str]], sep: str = "_") -> list:
    """One 0/1 column per (column, category); null matches no category."""
    names = one_hot_names(categories, sep)
    return [
        F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(names[(c, v)])
        for c, values in categories.items() for v in values
    ]
