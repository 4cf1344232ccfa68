"""Profiling jobs: table size, distinct values, frequencies, descriptions and group statistics.

Column-wise profiles are computed as one wide aggregate and then reshaped into one row per
column with ``inline`` (a narrow step), or as an unpivot followed by a grouped aggregate with
map-side combining, so no profile ever gathers a whole column in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.scalar import last_digit
from panelforge.operators.lookup import join_by_value
from panelforge.operators.quantiles import exact_quantiles
from panelforge.operators.stats import SEVEN_STATS, entity_stats, first_non_null, long_stats, stat_expr
from panelforge.plans.common import DEDUPED_SQL, records, sql_with
from panelforge.sources.tables import read_panel
from panelforge.spec import MONEY_FIELDS, PANEL_COLUMNS

_NUMERIC = [c for c, t in PANEL_COLUMNS if t in ("bigint", "double")]
_TEXT = [c for c, t in PANEL_COLUMNS if t == "string"]
_DOUBLES = [c for c, t in PANEL_COLUMNS if t == "double"]

PREDICTION_MONTHS_SQL = "(DATE '2019-03-01', DATE '2019-04-01')"


def _prediction_months():
    from panelforge.spec import BANK_PANEL

    return [F.lit(m) for m in BANK_PANEL.prediction_months]


def _columns_of(df: DataFrame, kinds: tuple) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


# --- size and schema ---------------------------------------------------------------------

TABLE_SUMMARY_SQL = """
SELECT CAST(count(*) * 55 AS BIGINT) AS cells, CAST(55 AS INTEGER) AS columns,
       CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT client_id) AS BIGINT) AS clients
FROM customer_months"""


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, columns, rows and distinct clients of the panel as stored."""
    panel = read_panel(spark, data_dir)
    width = len(panel.columns)
    return panel.agg(
        (F.count(F.lit(1)) * F.lit(width)).cast("long").alias("cells"),
        F.lit(width).cast("int").alias("columns"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("client_id").cast("long").alias("clients"),
    )


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with 1-based position, Spark SQL type and how many columns share that type."""
    schema = read_panel(spark, data_dir).schema
    names = [_type_name(f.dataType) for f in schema.fields]
    rows = [(i + 1, f.name, names[i], names.count(names[i])) for i, f in enumerate(schema.fields)]
    out = T.StructType([
        T.StructField("position", T.IntegerType()), T.StructField("column", T.StringType()),
        T.StructField("type", T.StringType()), T.StructField("type_columns", T.IntegerType()),
    ])
    return spark.createDataFrame(rows, out)


FAMILY_RULES = (
    ("Operations", lambda n: "Operations" in n),
    ("Transactions", lambda n: "SavingAccount" in n and "Transactions" in n),
    ("Payment", lambda n: "Payment" in n),
    ("money", lambda n: n in MONEY_FIELDS),
)


def column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family members resolved from column names by case-sensitive substring rules."""
    cols = read_panel(spark, data_dir).columns
    rows = [(fam, c, i + 1) for fam, rule in FAMILY_RULES for i, c in enumerate(cols) if rule(c)]
    out = T.StructType([
        T.StructField("family", T.StringType()), T.StructField("column", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ])
    return spark.createDataFrame(rows, out)


# --- distinct values and nulls -----------------------------------------------------------

COUNT_UNIQUE_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column",
       CAST(count(DISTINCT "{c}") + CASE WHEN count(*) > count("{c}") THEN 1 ELSE 0 END AS BIGINT)
           AS distinct_values FROM customer_months"""
    for c, _ in PANEL_COLUMNS)


def count_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per column, null counting as one more value."""
    panel = read_panel(spark, data_dir)
    return distinct_counts(panel, panel.columns)


# So many columns at most are made distinct together, which bounds the values that a task holds at once.
COLUMNS_AT_ONCE = 8


def _distinct_key(df: DataFrame, c: str) -> tuple[str, Column]:
    """A key equal for equal values, and its type: a number where the values are numbers or times, else text.
    Grouping takes -0.0 for 0.0; timestamps are told apart as instants, whatever the session's time zone."""
    kind = df.schema[c].dataType
    if isinstance(kind, T.TimestampType):
        return "long", F.unix_micros(c)
    if isinstance(kind, T.DateType):
        return "long", F.unix_date(c).cast("long")
    if isinstance(kind, T.IntegralType):
        return "long", F.col(c).cast("long")
    if isinstance(kind, T.FractionalType) and not isinstance(kind, T.DecimalType):
        return "double", F.col(c).cast("double")
    return "string", F.col(c).cast("string")


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column, distinct_values)`` with null as one more value.

    A few columns of one type at a time are unpivoted to narrow ``(place, value)`` rows and made distinct
    (partial distinct in every task before the shuffle), then all are counted per column.
    """
    keys: dict[str, list[Column]] = {}
    for place, c in enumerate(cols):
        kind, key = _distinct_key(df, c)
        keys.setdefault(kind, []).append(key.alias(str(place)))
    found = []
    for own in keys.values():
        for i in range(0, len(own), COLUMNS_AT_ONCE):
            long = df.select(*own[i : i + COLUMNS_AT_ONCE])
            found.append(long.unpivot([], long.columns, "place", "value").distinct().select("place"))
    # Columns of an empty table have no rows here, and no values.
    names = df.sparkSession.createDataFrame([(i, str(i), c) for i, c in enumerate(cols)], "nth int, place string, column string")
    counts = reduce(DataFrame.unionAll, found).groupBy("place").agg(F.count(F.lit(1)).alias("distinct_values"))
    return names.join(counts, "place", "left").orderBy("nth").select(
        "column", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE "{c}" IS NULL) AS null_count,
       count(*) FILTER (WHERE "{c}" IS NULL) > 0 AS has_nulls FROM customer_months"""
    for c, _ in PANEL_COLUMNS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, how many values are null (NaN is a value) and whether any is."""
    panel = read_panel(spark, data_dir)
    wide = panel.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in panel.columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("null_count"))
                     for c in panel.columns])
    return wide.select(F.inline(rows)).select("*", (F.col("null_count") > 0).alias("has_nulls"))


NORMALIZE_TYPES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column",
       coalesce(bool_and(CASE WHEN {c} IS NOT NULL THEN isfinite({c}) AND {c} = floor({c}) END), true)
           AS all_whole FROM customer_months"""
    for c in _DOUBLES)


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double columns whose every non-null value is a finite whole number."""
    panel = read_panel(spark, data_dir)
    cols = _columns_of(panel, (T.DoubleType, T.FloatType))

    def whole(c):
        x = F.col(c)
        ok = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))) & (x % 1 == 0)
        return F.coalesce(F.bool_and(F.when(x.isNotNull(), ok)), F.lit(True))

    wide = panel.agg(*[whole(c).alias(c) for c in cols])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("all_whole")) for c in cols])
    return wide.select(F.inline(rows))


# --- frequencies -------------------------------------------------------------------------

VALUE_COUNTS_MONTH_TARGET_SQL = f"""
SELECT "Month", Target, count(*) AS "rows" FROM customer_months
WHERE "Month" IN {PREDICTION_MONTHS_SQL} AND "Month" IS NOT NULL AND Target IS NOT NULL
GROUP BY "Month", Target"""


def value_counts_month_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (Month, Target) in the prediction months, all rows counted."""
    panel = read_panel(spark, data_dir).select("Month", "Target")
    return (
        panel.where(F.col("Month").isin(_prediction_months()) & F.col("Target").isNotNull())
        .groupBy("Month", "Target").agg(F.count(F.lit(1)).alias("rows"))
    )


GROUP_SIZE_MONTH_TARGET_SQL = """
SELECT "Month", Target, count(*) AS "rows" FROM customer_months
WHERE "Month" IS NOT NULL AND Target IS NOT NULL GROUP BY "Month", Target"""


def group_size_month_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (Month, Target) over the whole panel; null keys form no group."""
    panel = read_panel(spark, data_dir).select("Month", "Target").dropna()
    return panel.groupBy("Month", "Target").agg(F.count(F.lit(1)).alias("rows"))


KEY_SUFFIX_COUNTS_SQL = """
SELECT right(CAST(abs(client_id) AS VARCHAR), 1) AS suffix, count(*) AS "rows"
FROM customer_months GROUP BY 1"""


def key_suffix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per last decimal digit of the client id."""
    panel = read_panel(spark, data_dir).select("client_id")
    return panel.groupBy(last_digit("client_id").alias("suffix")).agg(F.count(F.lit(1)).alias("rows"))


DISTINCT_TARGET_CLIENTS_SQL = "SELECT DISTINCT client_id, Target FROM customer_months"


def distinct_target_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (client, Target) pairs of the raw panel."""
    return read_panel(spark, data_dir).select("client_id", "Target").distinct()


HISTORY_LENGTH_SQL = """
SELECT client_id, count(*) AS records, count(DISTINCT "Month") AS months
FROM customer_months GROUP BY client_id"""


def history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: rows delivered (copies included) and distinct months."""
    panel = read_panel(spark, data_dir).select("client_id", "Month")
    return panel.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("Month").alias("months")
    )


SHARE_COLUMNS = ("Sex", "Region", "Client_Age_grp", "CreditCard_Product")

CATEGORY_SHARES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", {c} AS value, count(*) AS "rows",
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM customer_months WHERE {c} IS NOT NULL GROUP BY {c}""" for c in SHARE_COLUMNS)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percent of non-null rows per category of four descriptive columns.

    Categories are counted with a map-side-combined aggregate; the per-column totals come
    from a second tiny aggregate joined back on the column name.
    """
    panel = read_panel(spark, data_dir).select(*SHARE_COLUMNS)
    long = panel.unpivot([], list(SHARE_COLUMNS), "column", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("column").agg(F.sum("rows").alias("_total"))
    return counts.join(F.broadcast(totals), "column").select(
        "column", "value", "rows", (F.lit(100.0) * F.col("rows") / F.col("_total")).alias("percent")
    )


# --- descriptions ------------------------------------------------------------------------

DESCRIBE_NUMERIC_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25,
       quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
       CAST(max({c}) AS DOUBLE) AS max FROM customer_months"""
    for c in _NUMERIC)


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of every numeric column."""
    panel = read_panel(spark, data_dir)
    cols = _columns_of(panel, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType))
    long = panel.select(*cols).unpivot([], [F.col(c).cast("double").alias(c) for c in cols],
                                       "column", "value")
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return names.join(moments, "column", "left").join(quarts, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max"
    )


DESCRIBE_ALL_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, count(DISTINCT {c}) AS "unique",
       (SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM customer_months WHERE {c} IS NOT NULL
                       GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS top,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM customer_months
                                     WHERE {c} IS NOT NULL GROUP BY {c})), 0) AS freq
FROM customer_months"""
    for c in _TEXT)


def describe_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct count, most frequent value and its frequency of every text column.

    A tie for the most frequent value goes to the smallest value in code-point order.
    """
    panel = read_panel(spark, data_dir)
    cols = _columns_of(panel, (T.StringType,))
    long = panel.select(*cols).unpivot([], cols, "column", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("_top"),
    )
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return names.join(F.broadcast(per_col), "column", "left").select(
        "column",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        F.col("_top.value").alias("top"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("long").alias("freq"),
    )


# --- grouped statistics ------------------------------------------------------------------

MONTH_TARGET_MIN_MAX_SQL = sql_with(DEDUPED_SQL, body=f"""
SELECT "Month", Target, min(SavingAccount_Debits_Transactions) AS min_debits,
       max(SavingAccount_Debits_Transactions) AS max_debits
FROM deduped WHERE "Month" IN {PREDICTION_MONTHS_SQL} GROUP BY "Month", Target""")


def month_target_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes of monthly debit transactions per (Month, Target) in the prediction months."""
    recs = records(spark, data_dir, ["Target", "SavingAccount_Debits_Transactions"])
    return (
        recs.where(F.col("Month").isin(_prediction_months()))
        .groupBy("Month", "Target")
        .agg(F.min("SavingAccount_Debits_Transactions").alias("min_debits"),
             F.max("SavingAccount_Debits_Transactions").alias("max_debits"))
    )


STAT_COLUMNS = ("SavingAccount_Debits_Transactions", "CreditCard_Payment_External")

MONTH_TARGET_STATS_SQL = sql_with(DEDUPED_SQL, body="\nUNION ALL\n".join(f"""
SELECT "Month", Target, '{c}' AS "column", coalesce(sum({c}), 0) AS sum, max({c}) AS amax,
       min({c}) AS amin, avg({c}) AS mean, median({c}) AS median,
       count(*) FILTER (WHERE {c} IS NULL OR {c} <> 0) AS count_nonzero,
       count(DISTINCT {c}) AS nunique
FROM deduped WHERE "Month" IN {PREDICTION_MONTHS_SQL} GROUP BY "Month", Target""" for c in STAT_COLUMNS))


def month_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven statistics of two activity columns per (Month, Target) in the prediction months.

    (Month, Target) groups grow with the panel, so the median uses the two-pass exact
    quantile instead of gathering a group in one task.
    """
    recs = records(spark, data_dir, ["Target", *STAT_COLUMNS])
    long = recs.where(F.col("Month").isin(_prediction_months())).unpivot(
        ["Month", "Target"], [F.col(c).cast("double").alias(c) for c in STAT_COLUMNS],
        "column", "v")
    keys = ["Month", "Target", "column"]
    stats = long.groupBy(*keys).agg(
        *[stat_expr(F.col("v"), s).alias(s) for s in ("sum", "amax", "amin", "mean", "count_nonzero", "nunique")]
    )
    med = exact_quantiles(long, keys, "v", [0.5], ["median"])
    return join_by_value(stats, med, keys).select(
        *keys, "sum", "amax", "amin", "mean", "median", "count_nonzero", "nunique"
    )


def _client_money_sql() -> str:
    parts = [f"""SELECT client_id, '{c}' AS field, coalesce(sum({c}), 0) AS sum, max({c}) AS amax,
       min({c}) AS amin, avg({c}) AS mean, median({c}) AS median,
       count(*) FILTER (WHERE {c} IS NULL OR {c} <> 0) AS count_nonzero, var_samp({c}) AS var
FROM deduped GROUP BY client_id""" for c in MONEY_FIELDS]
    return sql_with(DEDUPED_SQL, body="\nUNION ALL\n".join(parts))


CLIENT_MONEY_STATS_SQL = _client_money_sql()


def client_money_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and money field, seven statistics over its months, values as stored.

    All 112 statistics come from one per-client aggregate; the long shape is a narrow reshape.
    """
    recs = records(spark, data_dir, list(MONEY_FIELDS))
    wide = entity_stats(recs, ["client_id"], MONEY_FIELDS, SEVEN_STATS)
    return long_stats(wide, ["client_id"], MONEY_FIELDS, SEVEN_STATS)


CLIENT_DISTINCT_PRODUCTS_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, coalesce(list_sort(list_distinct(list(CreditCard_Product))), []) AS products
FROM deduped GROUP BY client_id""")


def client_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, the sorted distinct card products across its months."""
    recs = records(spark, data_dir, ["CreditCard_Product"])
    return recs.groupBy("client_id").agg(
        F.sort_array(F.collect_set("CreditCard_Product")).alias("products")
    )


FIRST_COLUMNS = ("Region", "CreditCard_Product", "Sex", "SavingAccount_Balance_Average")

FIRST_NON_NULL_PER_CLIENT_SQL = sql_with(DEDUPED_SQL, body="SELECT client_id, " + ", ".join(
    f'arg_min({c}, "Month") FILTER (WHERE {c} IS NOT NULL) AS {c}' for c in FIRST_COLUMNS
) + " FROM deduped GROUP BY client_id")


def first_non_null_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, each column's value from its earliest month where it is not null."""
    recs = records(spark, data_dir, list(FIRST_COLUMNS))
    return first_non_null(recs, "client_id", "Month", FIRST_COLUMNS)


DEBIT_QUANTILES_SQL = sql_with(DEDUPED_SQL, body="""
SELECT quantile_cont(SavingAccount_Debits_Transactions, 0.05) AS p05,
       quantile_cont(SavingAccount_Debits_Transactions, 0.5) AS p50,
       quantile_cont(SavingAccount_Debits_Transactions, 0.95) AS p95
FROM deduped""")


def debit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated 5th, 50th and 95th percentiles of monthly debit transactions."""
    recs = records(spark, data_dir, ["SavingAccount_Debits_Transactions"])
    return exact_quantiles(recs, [], "SavingAccount_Debits_Transactions", [0.05, 0.5, 0.95],
                           ["p05", "p50", "p95"])


# --- approximate summaries ---------------------------------------------------------------

def approx_money_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the average balance per month (rank error 1e-4)."""
    recs = records(spark, data_dir, ["SavingAccount_Balance_Average"])
    q = F.percentile_approx("SavingAccount_Balance_Average", [0.5, 0.9], 10_000)
    return recs.groupBy("Month").agg(q.alias("_q")).select(
        "Month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_clients_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct clients per month from a HyperLogLog++ sketch (1% target error)."""
    panel = read_panel(spark, data_dir).select("Month", "client_id")
    return panel.groupBy("Month").agg(
        F.approx_count_distinct("client_id", rsd=0.01).cast("long").alias("clients")
    )

