"""Jobs about clients over time: dated attribute history, time to conversion, conversion by trait,
category encoding, channel reach, products held together and segments.
"""

from __future__ import annotations

import unicodedata
from itertools import combinations

import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.operators import selection
from panelforge.plans.common import COHORT_SQL, DEDUPED_SQL, cohort_records, records, sql_with
from panelforge.session import materialize, output_path
from panelforge.sources.tables import read_panel, read_region_aliases
from panelforge.spec import BANK_PANEL, IDENTITY_COLUMNS, INSURANCE_FIELDS, OPERATION_FIELDS, TRANSACTION_FIELDS

SPEC = BANK_PANEL
ATTRIBUTES = [c for c in IDENTITY_COLUMNS if c not in ("client_id", "Month")]

# --- dated history -----------------------------------------------------------------------------

_ATTRIBUTES_SQL = ", ".join(ATTRIBUTES)
CLIENT_HISTORY_INTERVALS_SQL = sql_with(DEDUPED_SQL, f"""marked AS (
    SELECT *, coalesce(lag("Month") OVER w + INTERVAL 1 MONTH = "Month"
                       AND lag(row({_ATTRIBUTES_SQL})) OVER w IS NOT DISTINCT FROM row({_ATTRIBUTES_SQL}), false) AS same
    FROM deduped WINDOW w AS (PARTITION BY client_id ORDER BY "Month")
)""", """runs AS (
    SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY client_id ORDER BY "Month") AS run FROM marked
)""", body=f"""
SELECT client_id, min("Month") AS valid_from, max("Month") AS valid_to, CAST(count(*) AS INTEGER) AS months,
       {", ".join(f"first({c}) AS {c}" for c in ATTRIBUTES)}
FROM runs GROUP BY client_id, run""")


def client_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client and longest run of consecutive months in which no attribute changed.

    The history is written as a table, from which :func:`attributes_as_of` answers.
    """
    recs = records(spark, data_dir, ATTRIBUTES).select("client_id", "Month", F.struct(*ATTRIBUTES).alias("now"))
    by_month = Window.partitionBy("client_id").orderBy("Month")
    goes_on = (F.add_months(F.lag("Month").over(by_month), 1) == F.col("Month")) & F.lag("now").over(by_month).eqNullSafe(F.col("now"))
    runs = recs.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn(
        "run", F.sum("starts").over(by_month))
    path = output_path(spark, "client-history")
    runs.groupBy("client_id", "run").agg(
        F.min("Month").alias("valid_from"), F.max("Month").alias("valid_to"), F.count("*").cast("int").alias("months"),
        F.first("now").alias("now")).select("client_id", "valid_from", "valid_to", "months", "now.*").write.parquet(path)
    return spark.read.parquet(path)


def attributes_as_of(history: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked(client_id, Month)`` with the client's attributes in that month; null where it had no record."""
    held = F.col("Month").between(F.col("valid_from"), F.col("valid_to")) & (F.col("a.client_id") == F.col("h.client_id"))
    return asked.alias("a").join(history.alias("h"), held, "left").select("a.client_id", "a.Month", *ATTRIBUTES)


CLIENT_ATTRIBUTES_AS_OF_SQL = sql_with(DEDUPED_SQL, COHORT_SQL, body=f"""
SELECT client_id, "Month", {_ATTRIBUTES_SQL} FROM deduped JOIN cohort USING (client_id)
WHERE "Month" = DATE '2019-01-01'""")


def client_attributes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eligible clients' attributes as of the anchor month, looked up in the written history."""
    asked = cohort_records(spark, data_dir, []).select("client_id", F.lit(SPEC.anchor).alias("Month")).distinct()
    return attributes_as_of(client_history_intervals(spark, data_dir), asked)


# --- time to conversion ------------------------------------------------------------------------

TIME_TO_CONVERSION_SQL = sql_with(DEDUPED_SQL, """clients AS (
    SELECT coalesce(arg_min_null(CreditCard_Product, "Month"), 'Missing') AS tier,
           CAST(date_diff('month', min("Month"), coalesce(min("Month") FILTER (WHERE Target = 1), max("Month"))) + 1
                AS INTEGER) AS duration,
           coalesce(bool_or(Target = 1), false) AS took
    FROM deduped GROUP BY client_id
)""", """counts AS (
    SELECT tier, duration, count(*) FILTER (WHERE took) AS converted, count(*) FILTER (WHERE NOT took) AS censored
    FROM clients GROUP BY tier, duration
)""", """risks AS (
    SELECT *, CAST(sum(converted + censored) OVER (PARTITION BY tier ORDER BY duration DESC) AS BIGINT) AS at_risk FROM counts
)""", body="""
SELECT tier, duration, at_risk, converted, censored,
       product(1 - converted / at_risk) OVER (PARTITION BY tier ORDER BY duration) AS survival
FROM risks""")


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival until conversion by card tier, for clients followed from their first month.

    Clients who have not converted by their last month are censored there.  The windows run over one row
    per tier and duration.
    """
    month, converted = F.col("Month"), F.min(F.when(F.col("Target") == 1, F.col("Month")))
    months = lambda day: F.year(day) * 12 + F.month(day)
    clients = records(spark, data_dir, ["Target", "CreditCard_Product"]).groupBy("client_id").agg(
        F.coalesce(F.min_by("CreditCard_Product", "Month"), F.lit("Missing")).alias("tier"),
        (months(F.coalesce(converted, F.max(month))) - months(F.min(month)) + 1).alias("duration"),
        converted.isNotNull().alias("took"))
    counts = clients.groupBy("tier", "duration").agg(
        F.count(F.when(F.col("took"), 1)).alias("converted"), F.count(F.when(~F.col("took"), 1)).alias("censored"))
    onward = Window.partitionBy("tier").orderBy(F.desc("duration"))
    until = Window.partitionBy("tier").orderBy("duration")
    return (counts.withColumn("at_risk", F.sum(F.col("converted") + F.col("censored")).over(onward))
            .select("tier", "duration", "at_risk", "converted", "censored",
                    F.product(1 - F.col("converted") / F.col("at_risk")).over(until).alias("survival")))


# --- traits at the anchor month ----------------------------------------------------------------

FOLDS, PRIOR_WEIGHT = 5, 20
ENCODED = ["Region", "Client_Age_grp", "CreditCard_Product"]

_ANCHOR_SQL = """anchor AS (
    SELECT client_id, TGT, Region, Client_Age_grp, CreditCard_Product
    FROM deduped JOIN cohort USING (client_id) WHERE "Month" = DATE '2019-01-01'
)"""

ENCODE_CONVERSION_RATES_SQL = sql_with(DEDUPED_SQL, COHORT_SQL, _ANCHOR_SQL, """long AS (
    SELECT client_id, TGT, CAST(((client_id % 5) + 5) % 5 AS INTEGER) AS fold, attribute,
           CASE WHEN attribute IN ('Region', 'combined') THEN Region END AS a,
           CASE WHEN attribute IN ('Client_Age_grp', 'combined') THEN Client_Age_grp END AS b,
           CASE WHEN attribute IN ('CreditCard_Product', 'combined') THEN CreditCard_Product END AS c
    FROM anchor, (VALUES ('Region'), ('Client_Age_grp'), ('CreditCard_Product'), ('combined')) v(attribute)
)""", """summed AS (
    SELECT *, sum(TGT) OVER v - sum(TGT) OVER f AS took, count(*) OVER v - count(*) OVER f AS n,
           sum(TGT) OVER w - sum(TGT) OVER g AS all_took, count(*) OVER w - count(*) OVER g AS all_n
    FROM long WINDOW v AS (PARTITION BY attribute, a, b, c), f AS (PARTITION BY attribute, a, b, c, fold),
                     w AS (PARTITION BY attribute), g AS (PARTITION BY attribute, fold)
)""", body="""
SELECT client_id, attribute, fold, (took + 20 * all_took / nullif(all_n, 0)) / (n + 20) AS rate FROM summed""")


def anchor_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """``client_id``, ``TGT`` and the encoded attributes of every cohort client at the anchor month."""
    return cohort_records(spark, data_dir, ENCODED).where(F.col("Month") == F.lit(SPEC.anchor)).select("client_id", "TGT", *ENCODED)


def encode_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text attribute as the conversion rate of the other folds' clients in the same category.

    Counts per category and fold are taken first, so a category of any size is a few rows; a client's own
    fold is subtracted from its category's total.  Rates over all folds are written, for later clients.
    """
    def parts(attribute: str) -> Column:
        return F.struct(F.lit(attribute).alias("attribute"), F.struct(
            *[(F.col(c) if attribute in (c, "combined") else F.lit(None).cast("string")).alias(c) for c in ENCODED]).alias("value"))

    long = materialize(anchor_traits(spark, data_dir).select(
        "client_id", "TGT", F.pmod("client_id", F.lit(FOLDS)).cast("int").alias("fold"),
        F.explode(F.array(*[parts(a) for a in (*ENCODED, "combined")])).alias("part")).select("client_id", "TGT", "fold", "part.*"))
    counts = long.groupBy("attribute", "value", "fold").agg(F.sum("TGT").alias("took"), F.count("*").alias("n"))
    categories = counts.groupBy("attribute", "value").agg(F.sum("took").alias("took"), F.sum("n").alias("n"))
    by_fold = long.where(F.col("attribute") == "combined").groupBy("fold").agg(F.sum("TGT").alias("took"), F.count("*").alias("n"))
    totals = {r["fold"]: (r["took"], r["n"]) for r in by_fold.collect()}
    took, n = (sum(t[i] for t in totals.values()) for i in (0, 1))

    def smoothed(took: Column, n: Column, mean: Column) -> Column:
        return (took + PRIOR_WEIGHT * mean) / (n + PRIOR_WEIGHT)

    overall = F.lit(took / n if n else None).cast("double")
    categories.select("attribute", "value.*", smoothed(F.col("took"), F.col("n"), overall).alias("rate")).write.parquet(
        output_path(spark, "category-rates"))
    others = F.create_map(*[F.lit(x) for fold, (t, k) in totals.items() for x in (fold, (took - t) / (n - k) if n > k else float("nan"))]
                          ) if totals else F.lit(None).cast("map<int,double>")
    mean = F.nanvl(others[F.col("fold")], F.lit(None).cast("double"))
    same = ["attribute", "value"]
    rates = counts.join(categories.select(*same, F.col("took").alias("all_took"), F.col("n").alias("all_n")), same).select(
        *same, "fold", smoothed(F.col("all_took") - F.col("took"), F.col("all_n") - F.col("n"), mean).alias("rate"))
    return long.join(rates, [*same, "fold"]).select("client_id", "attribute", "fold", "rate")


TRAITS = ("region", "age", "card")

CAMPAIGN_CONVERSION_REPORT_SQL = sql_with(DEDUPED_SQL, COHORT_SQL, _ANCHOR_SQL, """traits AS (
    SELECT TGT, coalesce(r.region, 'Missing') AS region,
           coalesce(trim(lower(nfc_normalize(Client_Age_grp))), 'Missing') AS age, coalesce(CreditCard_Product, 'Missing') AS card
    FROM anchor LEFT JOIN region_aliases r ON r.alias = anchor.Region
)""", body="\nUNION ALL\n".join(
    f"""SELECT '{",".join(kept) or "total"}' AS grouped_by, {", ".join(t if t in kept else f"'All' AS {t}" for t in TRAITS)},
       count(*) AS clients, CAST(sum(TGT) AS BIGINT) AS converted, sum(TGT) / count(*) AS rate
FROM traits {"GROUP BY " + ", ".join(kept) if kept else "HAVING count(*) > 0"}"""
    for n in range(4) for kept in combinations(TRAITS, n)))


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text with accents and letters as single characters (Unicode form NFC)."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def campaign_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible clients and conversions for every combination of region, age band and card tier, with all
    subtotals.  Spellings are counted before they are cleaned, so Unicode is handled once per spelling."""
    spellings = anchor_traits(spark, data_dir).groupBy(*ENCODED).agg(F.count("*").alias("n"), F.sum("TGT").alias("took"))
    aliases = read_region_aliases(spark, data_dir).select("alias", F.col("region").alias("known"))
    traits = spellings.join(aliases, F.col("Region") == F.col("alias"), "left").select(
        "n", "took", F.coalesce("known", F.lit("Missing")).alias("region"),
        F.coalesce(F.trim(F.lower(composed("Client_Age_grp"))), F.lit("Missing")).alias("age"),
        F.coalesce("CreditCard_Product", F.lit("Missing")).alias("card"))
    kept = F.concat_ws(",", *[F.when(F.grouping(t) == 0, t) for t in TRAITS])
    counted = traits.cube(*TRAITS).agg(kept.alias("kept"), F.sum("n").alias("clients"), F.sum("took").alias("converted"))
    return counted.where("clients > 0").select(
        F.when(F.col("kept") == "", "total").otherwise(F.col("kept")).alias("grouped_by"),
        *[F.coalesce(t, F.lit("All")).alias(t) for t in TRAITS], "clients", "converted",
        (F.col("converted") / F.col("clients")).alias("rate"))


# --- channels ----------------------------------------------------------------------------------

# 2**14 registers: a standard error of 0.8%.
SKETCH_BITS = 14


def channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many distinct clients used each channel in every range of months.

    One sketch per month and channel is written; ranges merge these and never read the panel again.
    """
    path = output_path(spark, "channel-sketches")
    used = read_panel(spark, data_dir).groupBy("Month").agg(
        *[F.hll_sketch_agg(F.when(F.col(c) > 0, F.col("client_id")), SKETCH_BITS).alias(c) for c in OPERATION_FIELDS])
    used.unpivot("Month", list(OPERATION_FIELDS), "channel", "clients").write.partitionBy("Month").parquet(path)
    return reach_of_ranges(spark.read.parquet(path))


def reach_of_ranges(sketches: DataFrame) -> DataFrame:
    """``(channel, from_month, to_month, clients)`` for all ranges of the months in ``sketches``."""
    months = F.lit([r["Month"] for r in sketches.select("Month").distinct().orderBy("Month").collect()] or None).cast("array<date>")
    since = sketches.withColumn("from_month", F.explode(F.filter(months, lambda m: m <= F.col("Month"))))
    ranges = since.withColumn("to_month", F.explode(F.filter(months, lambda m: m >= F.col("Month"))))
    return ranges.groupBy("channel", "from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients"))


# --- products held together --------------------------------------------------------------------

OFFERED = ("Loan_Active", "Mortgage_Active", "CreditCard_Active", "SavingAccount_Active_ARG", "SavingAccount_Active_DOLLAR",
           "DebitCard_Active", *INSURANCE_FIELDS)
LEAST_PERCENT = 1

_BITS_SQL = " + ".join(f"CASE WHEN {c} = 'Yes' THEN {1 << i} ELSE 0 END" for i, c in enumerate(sorted(OFFERED)))
_NAMES_SQL = "[" + ", ".join(f"'{c}'" for c in sorted(OFFERED)) + "]"
PRODUCT_SUGGESTIONS_SQL = sql_with(DEDUPED_SQL, f"""held AS (
    SELECT {_BITS_SQL} AS bits FROM deduped WHERE "Month" = DATE '2019-04-01'
)""", """sets AS (
    SELECT s.bits, count(*) AS clients FROM (SELECT unnest(range(1, 4096)) AS bits) s JOIN held h ON (h.bits & s.bits) = s.bits
    GROUP BY s.bits
)""", body=f"""
SELECT array_to_string(list_filter({_NAMES_SQL}, lambda x, i: (b.bits >> (i - 1)) & 1 = 1), ',') AS bundle,
       {_NAMES_SQL}[p.i + 1] AS product, w.clients, w.clients / b.clients AS confidence,
       w.clients / b.clients / (o.clients / (SELECT count(*) FROM held)) AS lift
FROM sets w JOIN (SELECT unnest(range(0, 12)) AS i) p ON (w.bits >> p.i) & 1 = 1
JOIN sets b ON b.bits = w.bits - (1 << p.i) JOIN sets o ON o.bits = 1 << p.i
WHERE 100 * w.clients >= (SELECT count(*) FROM held)""")


def product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules from products that clients hold to one more, for at least 1% of the latest month's clients."""
    latest = records(spark, data_dir, list(OFFERED)).where(F.col("Month") == F.lit(SPEC.last_month))
    baskets = materialize(latest.select(F.array_compact(F.array(*[F.when(F.col(c) == "Yes", c) for c in OFFERED])).alias("items")))
    n = baskets.count()
    # Half a client below the least whole number, which no rounding of the share can reach.
    least = (-(-n * LEAST_PERCENT // 100) - 0.5) / max(n, 1)
    model = FPGrowth(itemsCol="items", minSupport=max(least, 0.0), minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.array_join(F.array_sort("antecedent"), ",").alias("bundle"), F.col("consequent")[0].alias("product"),
        F.round(F.col("support") * n).cast("long").alias("clients"), "confidence", "lift")


# --- segments ----------------------------------------------------------------------------------

SEGMENTS = 6


def client_segments(spark: SparkSession, data_dir: str, segments: int = SEGMENTS, seed: int = 42) -> DataFrame:
    """Eligible clients in six segments by their mean monthly activity up to the anchor month.

    Segments are numbered by size, the largest first.  Their centres and the standardisation are written,
    so that later clients can be placed.
    """
    fields = [*OPERATION_FIELDS, *TRANSACTION_FIELDS]
    seen = cohort_records(spark, data_dir, fields).where(F.col("Month") <= F.lit(SPEC.anchor))
    means = materialize(seen.groupBy("client_id").agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in fields]))
    fit = selection.standardize_fit(means, fields)
    scaled = means.select("client_id", *[F.coalesce(selection.standardize_expr(c, *fit[c]), F.lit(0.0)).alias(c) for c in fields])
    points = materialize(VectorAssembler(inputCols=fields, outputCol="features").transform(scaled))
    if points.isEmpty():
        return points.select("client_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    model = KMeans(k=segments, seed=seed, maxIter=1000, tol=0.0).fit(points)
    placed = materialize(model.transform(points))
    centres = placed.groupBy("prediction").agg(F.count("*").alias("clients"), *[F.avg(c).alias(f"centre_{c}") for c in fields])
    numbered = materialize(centres.withColumn("segment", F.row_number().over(Window.orderBy(F.desc("clients"), "prediction"))))
    out = output_path(spark, "client-segments")
    numbered.drop("prediction").write.parquet(f"{out}/centres")
    spark.createDataFrame([(c, *map(float, fit[c])) for c in fields], "feature string, mean double, deviation double").write.parquet(
        f"{out}/standardisation")
    away = F.sqrt(sum((F.pow(F.col(c) - F.col(f"centre_{c}"), 2) for c in fields), F.lit(0.0)))
    return placed.join(F.broadcast(numbered), "prediction").select("client_id", "segment", away.alias("distance"))
