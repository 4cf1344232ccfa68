"""Feature-selection jobs over the anchor snapshot (each client's anchor-month record)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import selection
from panelforge.plans.common import DEDUPED_SQL, records, sql_with
from panelforge.spec import BANK_PANEL, MONEY_FIELDS, PANEL_COLUMNS

SPEC = BANK_PANEL
SNAPSHOT_SQL = """snapshot AS (SELECT * FROM deduped WHERE "Month" = DATE '2019-01-01')"""

# Numeric columns of the panel other than keys and the label, in table order.
NUMERIC_FEATURES = [c for c, t in PANEL_COLUMNS
                    if t in ("bigint", "double") and c not in ("client_id", "src_row", "Target")]
TEMPORAL = [c for c, t in PANEL_COLUMNS if t in ("bigint", "double", "date", "timestamp")]
ONE_HOT_COLUMNS = ("Sex", "Region", "CreditCard_Product")


def anchor_records(spark: SparkSession, data_dir: str, cols=None) -> DataFrame:
    """Each client's first-delivered record of the anchor month.

    The month filter is pushed into the scan before deduplication.
    """
    from panelforge.operators.dedupe import dedupe_keep_first
    from panelforge.sources.tables import read_panel

    panel = read_panel(spark, data_dir).where(F.col("Month") == F.lit(SPEC.anchor))
    if cols:
        keep = ["client_id", "Month", "src_row"] + [c for c in cols if c not in ("client_id", "Month", "src_row")]
        panel = panel.select(*keep)
    return dedupe_keep_first(panel, ["client_id", "Month"], "src_row")


DROP_CONSTANT_COLUMNS_SQL = sql_with(DEDUPED_SQL, SNAPSHOT_SQL, body="\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column" FROM snapshot HAVING min("{c}") = max("{c}")""" for c in TEMPORAL))


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and date columns holding a single value at the anchor month."""
    snap = anchor_records(spark, data_dir)
    cols = [c for c in snap.columns if c in TEMPORAL]
    found = selection.constant_columns(snap, cols)
    return spark.createDataFrame([(c,) for c in found], "column string")


def _corr_sql() -> str:
    parts = []
    for i, a in enumerate(NUMERIC_FEATURES):
        for b in NUMERIC_FEATURES[i + 1:]:
            parts.append(f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       coalesce(CASE WHEN isnan(abs(corr({b}, {a}))) THEN NULL ELSE abs(corr({b}, {a})) END, 0.0) AS abs_corr
FROM snapshot""")
    return sql_with(DEDUPED_SQL, SNAPSHOT_SQL, body="\nUNION ALL\n".join(parts))


CORRELATION_PAIRS_SQL = _corr_sql()


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute pairwise-complete Pearson correlation of every pair of numeric columns."""
    snap = anchor_records(spark, data_dir, NUMERIC_FEATURES)
    return selection.correlation_pairs(snap, NUMERIC_FEATURES)


DROP_CORRELATED_COLUMNS_SQL = sql_with(DEDUPED_SQL, SNAPSHOT_SQL, f"""pairs AS ({_corr_sql().split(SNAPSHOT_SQL, 1)[1].strip()})""", body="""
SELECT DISTINCT column_b AS "column" FROM pairs WHERE abs_corr > 0.80""")


def drop_correlated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns an earlier column correlates with above 0.80, strictly."""
    return selection.correlated_columns(correlation_pairs(spark, data_dir), 0.80)


STANDARDIZE_COLUMNS_SQL = sql_with(DEDUPED_SQL, SNAPSHOT_SQL, body="\nUNION ALL\n".join(f"""
SELECT client_id, '{c}' AS field,
       CASE WHEN {c} IS NULL THEN NULL
            WHEN stddev_pop({c}) OVER () = 0 THEN 0.0
            ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z
FROM snapshot""" for c in MONEY_FIELDS))


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the sixteen money fields at the anchor, population deviation."""
    snap = anchor_records(spark, data_dir, list(MONEY_FIELDS))
    fit = selection.standardize_fit(snap, MONEY_FIELDS)
    z = snap.select("client_id", *[selection.standardize_expr(c, *fit[c]).alias(c) for c in MONEY_FIELDS])
    return z.unpivot(["client_id"], list(MONEY_FIELDS), "field", "z")


ONE_HOT_CATEGORIES_SQL = sql_with(DEDUPED_SQL, SNAPSHOT_SQL, "cats AS (" + "\nUNION ALL\n".join(
    f"""SELECT DISTINCT '{c}' AS "column", {c} AS value FROM snapshot WHERE {c} IS NOT NULL""" for c in ONE_HOT_COLUMNS
) + ")", "vals AS (" + "\nUNION ALL\n".join(
    f"""SELECT client_id, '{c}' AS "column", {c} AS v FROM snapshot""" for c in ONE_HOT_COLUMNS
) + ")", body="""
SELECT v.client_id, c."column", c.value, c."column" || '_' || c.value AS feature,
       CAST(coalesce(v.v = c.value, false) AS INTEGER) AS indicator
FROM vals v JOIN cats c ON c."column" = v."column" """)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator row per anchor record, column and observed category.

    Categories are fitted once (a small distinct list) and each record expands into its
    indicators with a literal array, so no join is needed.
    """
    snap = anchor_records(spark, data_dir, list(ONE_HOT_COLUMNS))
    cats = selection.category_fit(snap, ONE_HOT_COLUMNS)
    rows = [
        F.struct(F.lit(c).alias("column"), F.lit(v).alias("value"), F.lit(f"{c}_{v}").alias("feature"),
                 F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias("indicator"))
        for c in ONE_HOT_COLUMNS for v in cats[c]
    ]
    if not rows:
        return spark.createDataFrame([], "client_id bigint, column string, value string, feature string, indicator int")
    return snap.select("client_id", F.inline(F.array(*rows)))
