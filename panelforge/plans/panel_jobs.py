"""Jobs over the deduplicated panel: cohort, cleaning and per-record features.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The ``*_SQL`` constant
beside a job states the same result in DuckDB SQL over the stored tables; the test-suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions import scalar as fx
from panelforge.operators import cleaning
from panelforge.operators.cohort import assign_windows, cohort_funnel as funnel_op, complete_history
from panelforge.operators.lookup import deflate
from panelforge.operators.stats import interpolated_quantiles
from panelforge.plans.common import (
    CER_SQL,
    COHORT_SQL,
    DEDUPED_SQL,
    cohort,
    cohort_records,
    price_index,
    records,
    sql_with,
)
from panelforge.sources.tables import read_panel, read_region_aliases
from panelforge.session import case_sensitive
from panelforge.spec import (
    AGE_GROUP_ORDINALS,
    BANK_PANEL,
    IDENTITY_COLUMNS,
    INSURANCE_FIELDS,
    MONEY_FIELDS,
    MONEY_FLOORS,
    OPERATION_FIELDS,
    PAYMENT_FIELDS,
    PRODUCT_FIELDS,
    TRANSACTION_FIELDS,
)

SPEC = BANK_PANEL
KEYS = ["client_id", "Month"]
_money_floor_sql = ", ".join(f"('{f}', {MONEY_FLOORS[f]})" for f in MONEY_FIELDS)


def _money_long(df: DataFrame, value: str = "value") -> DataFrame:
    """(client_id, Month, field, value) rows for the sixteen money fields."""
    return df.unpivot(KEYS, list(MONEY_FIELDS), "field", value)


# --- deduplication, cohort, label -------------------------------------------------------

DEDUPE_CLIENT_MONTH_SQL = sql_with(DEDUPED_SQL, body="SELECT * FROM deduped")

# The same records with the number of rows delivered for each.
DEDUPED_WITH_DELIVERIES_SQL = """
SELECT *, count(*) OVER (PARTITION BY client_id, "Month") AS deliveries FROM customer_months
QUALIFY row_number() OVER (PARTITION BY client_id, "Month" ORDER BY src_row) = 1"""


def dedupe_client_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivered record per (client, month)."""
    return records(spark, data_dir)


COMPLETE_HISTORY_CLIENTS_SQL = sql_with(DEDUPED_SQL, body="""
SELECT * EXCLUDE (n) FROM (
    SELECT *, count(*) OVER (PARTITION BY client_id) AS n FROM deduped
    WHERE "Month" BETWEEN DATE '2018-08-01' AND DATE '2019-04-01'
) WHERE n = 9""")


def complete_history_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of clients holding a record in each of the nine panel months."""
    return complete_history(records(spark, data_dir), SPEC)


ELIGIBLE_AT_ANCHOR_SQL = sql_with(DEDUPED_SQL, COHORT_SQL, body="SELECT client_id FROM cohort")


def eligible_at_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign-eligible clients: full history, no co-branding and no package at the anchor."""
    return cohort(spark, data_dir).select("client_id")


BUILD_LABEL_SQL = sql_with(DEDUPED_SQL, COHORT_SQL, body="SELECT client_id, TGT FROM cohort")


def build_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """TGT = 1 when a cohort client converted in a prediction month, else 0."""
    return cohort(spark, data_dir)


ANCHOR_SNAPSHOT_SQL = sql_with(DEDUPED_SQL, COHORT_SQL, body=f"""
SELECT {', '.join('d."' + c + '"' for c in IDENTITY_COLUMNS)}
FROM deduped d SEMI JOIN cohort c ON d.client_id = c.client_id
WHERE d."Month" = DATE '2019-01-01'""")


def anchor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort client's identity attributes at the anchor month, values untouched."""
    panel = cohort_records(spark, data_dir, list(IDENTITY_COLUMNS))
    return panel.where(F.col("Month") == F.lit(SPEC.anchor)).select(*IDENTITY_COLUMNS)


ASSIGN_TIME_WINDOWS_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, "Month",
       CASE WHEN "Month" BETWEEN DATE '2018-08-01' AND DATE '2019-01-01' THEN 'training'
            WHEN "Month" = DATE '2019-02-01' THEN 'lead'
            WHEN "Month" IN (DATE '2019-03-01', DATE '2019-04-01') THEN 'prediction' END AS "window"
FROM deduped""")


def assign_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated record tagged training, lead or prediction."""
    return records(spark, data_dir, ["Month"]).select(
        *KEYS, assign_windows(SPEC).alias("window")
    )


COHORT_FUNNEL_SQL = sql_with(DEDUPED_SQL, """per_client AS (
    SELECT client_id, count(*) AS n,
           count(*) FILTER (WHERE "Month" BETWEEN DATE '2018-08-01' AND DATE '2019-04-01') AS n9,
           coalesce(bool_or("Month" = DATE '2019-01-01' AND CreditCard_CoBranding = 'No'), false) AS cob,
           coalesce(bool_or("Month" = DATE '2019-01-01' AND Package_Active = 'No'), false) AS pkg,
           coalesce(bool_or("Month" IN (DATE '2019-03-01', DATE '2019-04-01') AND Target = 1), false) AS conv
    FROM deduped GROUP BY client_id
)""", body="""
SELECT CAST(1 AS INTEGER) AS stage_no, 'loaded' AS stage, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(DISTINCT client_id) AS BIGINT) AS clients FROM customer_months
UNION ALL SELECT 2, 'deduplicated', CAST(coalesce(sum(n), 0) AS BIGINT), count(*) FROM per_client
UNION ALL SELECT 3, 'complete_history', CAST(coalesce(sum(n9), 0) AS BIGINT), count(*) FROM per_client WHERE n9 = 9
UNION ALL SELECT 4, 'no_cobranding', CAST(coalesce(sum(n9), 0) AS BIGINT), count(*) FROM per_client WHERE n9 = 9 AND cob
UNION ALL SELECT 5, 'no_package', CAST(coalesce(sum(n9), 0) AS BIGINT), count(*) FROM per_client WHERE n9 = 9 AND cob AND pkg
UNION ALL SELECT 6, 'converted', CAST(coalesce(sum(n9), 0) AS BIGINT), count(*) FROM per_client WHERE n9 = 9 AND cob AND pkg AND conv""")


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and clients after each cleaning stage, from load to converters."""
    return funnel_op(read_panel(spark, data_dir), SPEC)


CONVERT_SPEND_SLICE_SQL = sql_with(DEDUPED_SQL, COHORT_SQL, CER_SQL, body="""
SELECT c.client_id, c.TGT, coalesce(sum(d.CreditCard_Total_Spending / x.cer), 0) AS spend_real
FROM cohort c JOIN deduped d ON d.client_id = c.client_id
JOIN cer x ON x."Month" = d."Month"
GROUP BY c.client_id, c.TGT""")


def convert_spend_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible customers: converted or not, and total inflation-adjusted card spending."""
    panel = cohort_records(spark, data_dir, ["CreditCard_Total_Spending"])
    real = deflate(panel, price_index(spark, data_dir), ["CreditCard_Total_Spending"])
    return real.groupBy("client_id").agg(
        F.max("TGT").cast("int").alias("TGT"),
        F.coalesce(F.sum("CreditCard_Total_Spending_CER"), F.lit(0.0)).alias("spend_real"),
    )


FILL_REGION_CARD_FROM_MARCH_SQL = sql_with(DEDUPED_SQL, COHORT_SQL, body="""
SELECT c.client_id,
       coalesce(m.Region, 'Missing') AS Region,
       CASE WHEN a.CreditCard_Active = 'No' THEN 'No'
            ELSE coalesce(m.CreditCard_Product, 'Missing') END AS CreditCard_Product
FROM cohort c
LEFT JOIN deduped m ON m.client_id = c.client_id AND m."Month" = DATE '2019-03-01'
LEFT JOIN deduped a ON a.client_id = c.client_id AND a."Month" = DATE '2019-01-01'""")


def fill_region_card_from_march(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and card product replaced by the March 2019 values, with fixed defaults.

    One aggregate over each cohort client's records picks the March and anchor values, so no
    self-join of the panel is needed.
    """
    panel = cohort_records(spark, data_dir, ["Region", "CreditCard_Product", "CreditCard_Active"])

    def at(month, c):
        return F.max(F.when(F.col("Month") == F.lit(month), F.col(c)))

    picked = panel.groupBy("client_id").agg(
        at(SPEC.repair_period, "Region").alias("region_m"),
        at(SPEC.repair_period, "CreditCard_Product").alias("product_m"),
        at(SPEC.anchor, "CreditCard_Active").alias("active_a"),
    )
    return picked.select(
        "client_id",
        F.coalesce("region_m", F.lit("Missing")).alias("Region"),
        F.when(F.col("active_a") == "No", F.lit("No"))
        .otherwise(F.coalesce("product_m", F.lit("Missing"))).alias("CreditCard_Product"),
    )


# --- missing values ----------------------------------------------------------------------

FILL_CONSTANT_NULLS_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, "Month", coalesce(Region, 'Missing') AS Region,
       coalesce(CreditCard_Product, 'Missing') AS CreditCard_Product,
       coalesce(SavingAccount_Balance_Average, 0) AS SavingAccount_Balance_Average,
       coalesce(Operations_Mobile, 0) AS Operations_Mobile
FROM deduped""")


def fill_constant_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Missing' for null text, 0 for null numbers, in four columns."""
    cols = ["Region", "CreditCard_Product", "SavingAccount_Balance_Average", "Operations_Mobile"]
    recs = records(spark, data_dir, cols).select(*KEYS, *cols)
    return cleaning.fill_constant(recs, {
        "Region": "Missing", "CreditCard_Product": "Missing",
        "SavingAccount_Balance_Average": 0.0, "Operations_Mobile": 0,
    })


IMPUTE_AVERAGE_BALANCE_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, "Month",
       coalesce(SavingAccount_Balance_Average,
                (SavingAccount_Balance_FirstDate + SavingAccount_Balance_LastDate) / 2)
           AS SavingAccount_Balance_Average
FROM deduped""")


def impute_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """A null average balance becomes the midpoint of the first and last balance."""
    cols = ["SavingAccount_Balance_Average", "SavingAccount_Balance_FirstDate",
            "SavingAccount_Balance_LastDate"]
    return records(spark, data_dir, cols).select(
        *KEYS, fx.fill_midpoint(*cols).alias("SavingAccount_Balance_Average")
    )


FILL_MEAN_BALANCE_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, "Month",
       coalesce(SavingAccount_Balance_Average,
                avg(SavingAccount_Balance_Average) OVER (PARTITION BY client_id),
                (SELECT avg(SavingAccount_Balance_Average) FROM deduped))
           AS SavingAccount_Balance_Average
FROM deduped""")


def fill_mean_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """A null average balance becomes the client's mean, else the overall mean."""
    recs = records(spark, data_dir, ["SavingAccount_Balance_Average"])
    return cleaning.fill_mean(recs.select(*KEYS, "SavingAccount_Balance_Average"),
                              "SavingAccount_Balance_Average", by="client_id")


FILL_PREVIOUS_VALUES_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, "Month",
       last_value(Region IGNORE NULLS) OVER w AS Region,
       last_value(CreditCard_Product IGNORE NULLS) OVER w AS CreditCard_Product,
       last_value(SavingAccount_Balance_Average IGNORE NULLS) OVER w AS SavingAccount_Balance_Average
FROM deduped
WINDOW w AS (PARTITION BY client_id ORDER BY "Month" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")


def fill_previous_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls carry the client's latest earlier non-null value forward, column by column."""
    cols = ["Region", "CreditCard_Product", "SavingAccount_Balance_Average"]
    recs = records(spark, data_dir, cols).select(*KEYS, *cols)
    return cleaning.fill_previous(recs, "client_id", "Month", cols)


# --- outliers ----------------------------------------------------------------------------

FLOOR_MONEY_SQL = sql_with(DEDUPED_SQL, f"""floors(field, fl) AS (VALUES {_money_floor_sql})""", body=f"""
SELECT u.client_id, u."Month", u.field,
       CASE WHEN u.value < f.fl THEN f.fl ELSE u.value END AS value
FROM (SELECT client_id, "Month", {', '.join(MONEY_FIELDS)} FROM deduped)
      UNPIVOT INCLUDE NULLS (value FOR field IN ({', '.join(MONEY_FIELDS)})) u
JOIN floors f USING (field)""")


def floor_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money values below the field's floor raised to it; nulls stay null."""
    recs = records(spark, data_dir, list(MONEY_FIELDS)).select(*KEYS, *MONEY_FIELDS)
    return _money_long(cleaning.floor_only(recs, MONEY_FLOORS))


CAP_MONEY_SIGMA_SQL = sql_with(DEDUPED_SQL, f"""floors(field, fl) AS (VALUES {_money_floor_sql})""", f"""floored AS (
    SELECT u.client_id, u."Month", u.field,
           CASE WHEN u.value < f.fl THEN f.fl ELSE u.value END AS value
    FROM (SELECT client_id, "Month", {', '.join(MONEY_FIELDS)} FROM deduped)
          UNPIVOT INCLUDE NULLS (value FOR field IN ({', '.join(MONEY_FIELDS)})) u
    JOIN floors f USING (field)
)""", """caps AS (SELECT field, 3 * stddev_samp(value) AS cap FROM floored GROUP BY field)""", body="""
SELECT client_id, "Month", field,
       CASE WHEN cap IS NOT NULL AND value > cap THEN cap ELSE value END AS value
FROM floored JOIN caps USING (field)""")


def cap_money_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money floored, then capped at three sample standard deviations of the floored field."""
    recs = records(spark, data_dir, list(MONEY_FIELDS)).select(*KEYS, *MONEY_FIELDS)
    return _money_long(cleaning.cap_sigma(recs, MONEY_FLOORS, SPEC.sigmas))


def _trim_sql() -> str:
    keep, aggs, outs = [], [], []
    for f in MONEY_FIELDS:
        fl = MONEY_FLOORS[f]
        keep.append(f"{f} IS NOT NULL AND {f} >= {fl}")
        cond = " AND ".join(keep)
        aggs.append(f"3 * stddev_samp({f}) FILTER (WHERE {cond} AND {f} > {fl}) AS cap_{f}")
        outs.append(f"CASE WHEN cap_{f} IS NOT NULL AND {f} > cap_{f} THEN cap_{f} ELSE {f} END AS {f}")
    return sql_with(DEDUPED_SQL, f"caps AS (SELECT {', '.join(aggs)} FROM deduped)", body=(
        f"SELECT client_id, \"Month\", {', '.join(outs)} FROM deduped, caps WHERE {' AND '.join(keep)}"
    ))


TRIM_AND_CAP_MONEY_SQL = _trim_sql()


def trim_and_cap_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a null or below-floor money value dropped field by field, then capped."""
    recs = records(spark, data_dir, list(MONEY_FIELDS)).select(*KEYS, *MONEY_FIELDS)
    return cleaning.trim_and_cap(recs, MONEY_FIELDS, MONEY_FLOORS, SPEC.sigmas)


# --- recodes and flags -------------------------------------------------------------------

CANONICAL_REGION_SQL = sql_with(DEDUPED_SQL, body="""
SELECT d.client_id, d."Month", d.Region, a.region AS region
FROM deduped d LEFT JOIN region_aliases a ON a.alias = d.Region""")


def canonical_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's region spelling mapped to its canonical region by exact alias match.

    ``Region`` and ``region`` differ in case only, so the result belongs to a session of its own
    that tells them apart; the caller's session stays as it is.
    """
    spark = case_sensitive(spark)
    recs = records(spark, data_dir, ["Region"]).select(*KEYS, "Region")
    aliases = read_region_aliases(spark, data_dir).select(
        F.col("alias").alias("_alias"), F.col("region").alias("_canonical")
    )
    joined = recs.join(aliases, recs["Region"] == aliases["_alias"], "left")
    return joined.select(*KEYS, "Region", F.col("_canonical").alias("region"))


_age_cases = " ".join(f"WHEN '{k}' THEN {v}" for k, v in AGE_GROUP_ORDINALS.items())
AGE_GROUP_ORDINAL_SQL = sql_with(DEDUPED_SQL, body=f"""
SELECT client_id, "Month", Client_Age_grp,
       CAST(CASE Client_Age_grp {_age_cases} END AS INTEGER) AS Client_Age_grp_ordinal
FROM deduped""")


def age_group_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age-band label recoded to its ordinal by exact match; anything else is null."""
    return records(spark, data_dir, ["Client_Age_grp"]).select(
        *KEYS, "Client_Age_grp",
        fx.map_values("Client_Age_grp", AGE_GROUP_ORDINALS).cast("int").alias("Client_Age_grp_ordinal"),
    )


def insurance_and_products(df: DataFrame) -> list:
    """Active_Insurances, Active_Insurance and Active_Products as columns over one record."""
    n_ins = fx.count_flags(INSURANCE_FIELDS)
    any_ins = F.when(n_ins > 0, F.lit("Yes")).otherwise(F.lit("No"))
    prods = [any_ins if c == "Active_Insurance" else F.col(c) for c in PRODUCT_FIELDS]
    return [n_ins.alias("Active_Insurances"), any_ins.alias("Active_Insurance"),
            fx.count_flags(prods).alias("Active_Products")]


def _yes_sum_sql(cols) -> str:
    return " + ".join(f"(CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END)" for c in cols)


COUNT_ACTIVE_PRODUCTS_SQL = sql_with(DEDUPED_SQL, body=f"""
SELECT client_id, "Month", CAST(ins AS INTEGER) AS Active_Insurances,
       CASE WHEN ins > 0 THEN 'Yes' ELSE 'No' END AS Active_Insurance,
       CAST({_yes_sum_sql(PRODUCT_FIELDS[:-1])} + CASE WHEN ins > 0 THEN 1 ELSE 0 END AS INTEGER)
           AS Active_Products
FROM (SELECT *, {_yes_sum_sql(INSURANCE_FIELDS)} AS ins FROM deduped)""")


def count_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active insurances and products per record, from exact 'Yes' flags."""
    recs = records(spark, data_dir, list(INSURANCE_FIELDS) + list(PRODUCT_FIELDS[:-1]))
    return recs.select(*KEYS, *insurance_and_products(recs))


DEBITS_FLAG_THRESHOLD_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, "Month",
       CAST(CASE WHEN SavingAccount_Debits_Transactions > 100 THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM deduped""")


def debits_flag_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for more than 100 debit transactions in the month, else 0."""
    return records(spark, data_dir, ["SavingAccount_Debits_Transactions"]).select(
        *KEYS, fx.flag_threshold("SavingAccount_Debits_Transactions", 100).cast("int").alias("flag")
    )


DEBITS_BUCKET_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, "Month",
       CAST(CASE WHEN SavingAccount_Debits_Transactions BETWEEN 5 AND 6 THEN 1
                 WHEN SavingAccount_Debits_Transactions > 6 THEN 2 ELSE 3 END AS INTEGER) AS bucket
FROM deduped""")


def debits_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit-transaction bucket: 1 for 5..6, 2 above 6, 3 otherwise."""
    return records(spark, data_dir, ["SavingAccount_Debits_Transactions"]).select(
        *KEYS, fx.debit_bucket("SavingAccount_Debits_Transactions").alias("bucket")
    )


# --- activity shares and ratios ----------------------------------------------------------

ACTIVITY_FAMILIES = (
    ("Operations", OPERATION_FIELDS),
    ("Transactions", TRANSACTION_FIELDS),
    ("Payments", PAYMENT_FIELDS),
)


def _activity_sql() -> str:
    parts = []
    for fam, cols in ACTIVITY_FAMILIES:
        total = "CAST(trunc(" + " + ".join(f"coalesce(CAST({c} AS DOUBLE), 0)" for c in cols) + ") AS BIGINT)"
        for c in cols:
            parts.append(f"""SELECT client_id, "Month", '{c}' AS "column", '{fam}' AS family,
       {total} AS total,
       CASE WHEN {c} IS NULL OR {total} = 0 THEN 0
            ELSE CAST(trunc((CAST({c} AS DOUBLE) / {total}) * 100) AS BIGINT) END AS share
FROM deduped""")
    return sql_with(DEDUPED_SQL, body="\nUNION ALL\n".join(parts))


ACTIVITY_SHARES_SQL = _activity_sql()


def activity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record and family member: the family total and the member's whole-percent share."""
    members = [c for _, cols in ACTIVITY_FAMILIES for c in cols]
    recs = records(spark, data_dir, members)
    rows = []
    for fam, cols in ACTIVITY_FAMILIES:
        total = fx.row_total(cols)
        rows += [F.struct(F.lit(c).alias("column"), F.lit(fam).alias("family"),
                          total.alias("total"), fx.share_of_total(c, total).alias("share"))
                 for c in cols]
    return recs.select(*KEYS, F.inline(F.array(*rows)))


ACTIVITY_SHARE_FRACTION_SQL = sql_with(DEDUPED_SQL, body="\nUNION ALL\n".join(
    f"""SELECT client_id, "Month", '{c}' AS "column", t AS total,
       CASE WHEN t = 0 THEN 0.0 ELSE CAST(floor(CAST({c} AS DOUBLE) / t) AS DOUBLE) END AS share
FROM (SELECT *, CAST({' + '.join(OPERATION_FIELDS)} AS DOUBLE) AS t FROM deduped)"""
    for c in OPERATION_FIELDS))


def activity_share_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor of each operation channel's fraction of all operations (variant share)."""
    recs = records(spark, data_dir, list(OPERATION_FIELDS))
    total = fx.nullable_total(OPERATION_FIELDS)
    rows = [F.struct(F.lit(c).alias("column"), total.alias("total"),
                     fx.share_fraction(c, total).alias("share")) for c in OPERATION_FIELDS]
    return recs.select(*KEYS, F.inline(F.array(*rows)))


DEBIT_CREDIT_RATIOS_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, "Month",
       CASE WHEN SavingAccount_DebitCard_Spend_Amount = 0 THEN CreditCard_Total_Spending
            ELSE CreditCard_Total_Spending / SavingAccount_DebitCard_Spend_Amount END AS Card_Debit_vs_credit,
       CASE WHEN SavingAccount_Debits_Amounts = 0 THEN SavingAccount_Credits_Amounts
            ELSE SavingAccount_Credits_Amounts / SavingAccount_Debits_Amounts END AS SavingAccount_Debit_vs_credit
FROM deduped""")


def ratio_columns() -> list:
    return [
        fx.ratio_or_numerator("CreditCard_Total_Spending", "SavingAccount_DebitCard_Spend_Amount")
        .alias("Card_Debit_vs_credit"),
        fx.ratio_or_numerator("SavingAccount_Credits_Amounts", "SavingAccount_Debits_Amounts")
        .alias("SavingAccount_Debit_vs_credit"),
    ]


def debit_credit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card spending over debit-card spending, and account credits over debits."""
    cols = ["CreditCard_Total_Spending", "SavingAccount_DebitCard_Spend_Amount",
            "SavingAccount_Credits_Amounts", "SavingAccount_Debits_Amounts"]
    return records(spark, data_dir, cols).select(*KEYS, *ratio_columns())


def tenure_columns(month: str = "Month") -> list:
    first = fx.parse_iso_date("First_product_dt")
    last = fx.parse_iso_date("Last_product_dt")
    return [
        fx.tenure_months(last, first).alias("Last_first_product_Months"),
        fx.tenure_months(F.col(month), first).alias("Month_first_product_Months"),
        fx.tenure_months(F.col(month), last).alias("Month_last_product_Months"),
    ]


PRODUCT_TENURES_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, "Month",
       datediff('day', f, l) / 30.0 AS Last_first_product_Months,
       datediff('day', f, "Month") / 30.0 AS Month_first_product_Months,
       datediff('day', l, "Month") / 30.0 AS Month_last_product_Months
FROM (SELECT *, CASE WHEN regexp_full_match(First_product_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(First_product_dt, '%Y-%m-%d')::DATE END AS f,
                CASE WHEN regexp_full_match(Last_product_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(Last_product_dt, '%Y-%m-%d')::DATE END AS l FROM deduped)""")


def product_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three product tenures in 30-day months per record."""
    recs = records(spark, data_dir, ["First_product_dt", "Last_product_dt"])
    return recs.select(*KEYS, *tenure_columns())


DEFLATE_MONEY_SQL = sql_with(DEDUPED_SQL, CER_SQL, body=f"""
SELECT u.client_id, u."Month", u.field, u.value / x.cer AS value_real
FROM (SELECT client_id, "Month", {', '.join(MONEY_FIELDS)} FROM deduped)
      UNPIVOT INCLUDE NULLS (value FOR field IN ({', '.join(MONEY_FIELDS)})) u
JOIN cer x ON x."Month" = u."Month" """)


def deflate_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every money value divided by its month's latest price index; a missing month fails."""
    recs = records(spark, data_dir, list(MONEY_FIELDS)).select(*KEYS, *MONEY_FIELDS)
    real = deflate(recs, price_index(spark, data_dir), MONEY_FIELDS, suffix="")
    return real.unpivot(KEYS, list(MONEY_FIELDS), "field", "value_real")


DATES_TO_EPOCH_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, "Month",
       CAST(date_diff('day', DATE '1970-01-01', f) AS BIGINT) * 86400 AS First_product_epoch,
       CAST(date_diff('day', DATE '1970-01-01', l) AS BIGINT) * 86400 AS Last_product_epoch,
       CAST(date_diff('day', DATE '1970-01-01', "Month") AS BIGINT) * 86400 AS Month_epoch
FROM (SELECT *, CASE WHEN regexp_full_match(First_product_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(First_product_dt, '%Y-%m-%d')::DATE END AS f,
                CASE WHEN regexp_full_match(Last_product_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(Last_product_dt, '%Y-%m-%d')::DATE END AS l FROM deduped)""")


def dates_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dates and month as Unix seconds (midnight UTC)."""
    recs = records(spark, data_dir, ["First_product_dt", "Last_product_dt"])
    return recs.select(
        *KEYS,
        fx.epoch_seconds(fx.parse_iso_date("First_product_dt")).alias("First_product_epoch"),
        fx.epoch_seconds(fx.parse_iso_date("Last_product_dt")).alias("Last_product_epoch"),
        fx.epoch_seconds(F.col("Month")).alias("Month_epoch"),
    )


# --- per-client summaries ----------------------------------------------------------------

CLIENT_PERCENTILES_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id,
       quantile_cont(SavingAccount_Balance_Average, 0.25) AS p25,
       quantile_cont(SavingAccount_Balance_Average, 0.5) AS p50,
       quantile_cont(SavingAccount_Balance_Average, 0.75) AS p75
FROM deduped GROUP BY client_id""")


def client_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, interpolated quartiles of its average balance across months."""
    recs = records(spark, data_dir, ["SavingAccount_Balance_Average"])
    qs = interpolated_quantiles(F.col("SavingAccount_Balance_Average"), [0.25, 0.5, 0.75])
    return recs.groupBy("client_id").agg(*[q.alias(n) for q, n in zip(qs, ["p25", "p50", "p75"])])


ATTACH_CLIENT_STATS_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, "Month", CreditCard_Total_Spending,
       avg(CreditCard_Total_Spending) OVER (PARTITION BY client_id) AS client_mean,
       max(CreditCard_Total_Spending) OVER (PARTITION BY client_id) AS client_max
FROM deduped""")


def attach_client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with its client's mean and maximum card spending."""
    recs = records(spark, data_dir, ["CreditCard_Total_Spending"])
    w = Window.partitionBy("client_id")
    return recs.select(
        *KEYS, "CreditCard_Total_Spending",
        F.avg("CreditCard_Total_Spending").over(w).alias("client_mean"),
        F.max("CreditCard_Total_Spending").over(w).cast("double").alias("client_max"),
    )


TOP_BALANCES_SQL = sql_with(DEDUPED_SQL, body="""
SELECT CAST(row_number() OVER (ORDER BY SavingAccount_Balance_Average DESC, client_id) AS INTEGER) AS rank,
       client_id, SavingAccount_Balance_Average
FROM deduped
WHERE "Month" = DATE '2019-01-01' AND SavingAccount_Balance_Average IS NOT NULL
ORDER BY SavingAccount_Balance_Average DESC, client_id LIMIT 25""")


def top_balances(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The n clients with the highest average balance at the anchor month, ranked.

    ``orderBy().limit()`` plans as a distributed top-k; only n rows meet in the last step,
    where a window over those n rows numbers them.
    """
    recs = records(spark, data_dir, ["SavingAccount_Balance_Average"])
    order = [F.col("SavingAccount_Balance_Average").desc(), F.col("client_id").asc()]
    top = (
        recs.where((F.col("Month") == F.lit(SPEC.anchor))
                   & F.col("SavingAccount_Balance_Average").isNotNull())
        .select("client_id", "SavingAccount_Balance_Average")
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "client_id", "SavingAccount_Balance_Average",
    )
