"""The analytical base table (ABT): one row per cohort client.

Plan, whatever the number of money fields:

1. first record per (client, month)                            -- shuffle 1, one row a key and map task
2. cohort window per client (nine months, anchor eligibility, label) -- shuffle 2
3. one global aggregate for the sixteen money caps               -- a few scalars to the driver
4. every client's features from its records in order             -- reuses shuffle 2's partitioning

Besides the anchor-month activity, each activity column is also summarised over the feature
months (mean, min, max): the propensity signal lives in sustained activity, not in one month.

The price index has one row a month and is broadcast.  Anchor-month attributes, repair values from the
repair month, first non-null values and all 224 statistics come from one pass over a client's records in
step 4, so the panel is never joined to itself.

``leak_free`` restricts every feature, cap and repair to the training months, so editing a
later month can change only the label.  ``money_from`` chooses whether each money field's
own value comes from the client's first month with a value or from the anchor month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions import scalar as fx
from panelforge.operators.cleaning import sigma_caps
from panelforge.operators.cohort import cohort_panel
from panelforge.operators.histories import summarise
from panelforge.operators.lookup import require_match
from panelforge.operators.stats import stat_expr
from panelforge.session import materialize
from panelforge.spec import (
    AGE_GROUP_ORDINALS,
    BANK_PANEL,
    IDENTITY_COLUMNS,
    INSURANCE_FIELDS,
    OPERATION_FIELDS,
    PAYMENT_FIELDS,
    PRODUCT_FIELDS,
    TRANSACTION_FIELDS,
    PanelSpec,
)

# Statistics per money field and measure, with the ABT's column suffixes.
ABT_STATS = (("sum", "sum"), ("amax", "amax"), ("min", "amin"), ("mean", "mean"),
             ("median", "median"), ("count_nonzero", "count_nonzero"), ("var", "var"))

ACTIVITY_FAMILIES = (
    ("Operations", OPERATION_FIELDS),
    ("Transactions", TRANSACTION_FIELDS),
    ("Payments", PAYMENT_FIELDS),
)
ANCHOR_RAW = (*OPERATION_FIELDS, *TRANSACTION_FIELDS, "CreditCard_Payment_External", "Package_Active")
# Monthly activity summarised per client over the feature months (mean, min, max).
ACTIVITY_FIELDS = (*OPERATION_FIELDS, *TRANSACTION_FIELDS, "CreditCard_Payment_External")
ACTIVITY_STATS = (("mean", "mean"), ("min", "amin"), ("max", "amax"))
# Fields that the two debit and credit ratios compare.
RATIO_FIELDS = ("CreditCard_Total_Spending", "SavingAccount_DebitCard_Spend_Amount",
                "SavingAccount_Credits_Amounts", "SavingAccount_Debits_Amounts")


@dataclass(frozen=True)
class AbtOptions:
    money_from: str = "first"
    leak_free: bool = False
    history: int | None = None      # with leak_free: only this many months up to the anchor
    sigmas: float = 3.0


def prepared_panel(records: DataFrame, spec: PanelSpec = BANK_PANEL, leak_free: bool = False,
                   history: int | None = None) -> DataFrame:
    """Cohort records with ``TGT``, the average balance imputed from the first/last balance,
    and (with ``leak_free``) only the training months, or the last ``history`` of them, kept."""
    cp = cohort_panel(records, spec)
    cp = cp.withColumn(
        "SavingAccount_Balance_Average",
        fx.fill_midpoint("SavingAccount_Balance_Average", "SavingAccount_Balance_FirstDate",
                         "SavingAccount_Balance_LastDate"),
    )
    if leak_free:
        cp = cp.where(F.col(spec.period).isin(spec.training_months[-(history or 0):]))
    return cp


def cleaned_money(cp: DataFrame, price_index: DataFrame, spec: PanelSpec = BANK_PANEL,
                  sigmas: float = 3.0) -> DataFrame:
    """Adds ``m_{f}`` (floored and sigma-capped) and ``r_{f}`` (that over the month's index).

    The caps are one global aggregate over the given records, which are checkpointed first.
    """
    cp = materialize(cp)
    floors = {f: spec.money_floors[f] for f in spec.money_fields}
    caps = sigma_caps(cp, floors, sigmas)
    idx = price_index.select(F.col(spec.period), F.col("cer").alias("_cer"))
    joined = cp.join(F.broadcast(idx), spec.period, "left")
    cer = require_match(F.col("_cer"), F.col(spec.period), "price index")
    out = joined.select(
        *cp.columns,
        *[fx.cap_at(fx.clip_floor(f, floors[f]), caps[f]).alias(f"m_{f}") for f in spec.money_fields],
        cer.alias("_cer"),
    )
    return out.select(
        *cp.columns, *[f"m_{f}" for f in spec.money_fields],
        *[(F.col(f"m_{f}") / F.col("_cer")).alias(f"r_{f}") for f in spec.money_fields],
    )


def activity_columns() -> list[Column]:
    """Per-record totals, whole-percent shares and the two credit/debit ratios (raw values)."""
    out = []
    for fam, cols in ACTIVITY_FAMILIES:
        total = fx.row_total(cols)
        out.append(total.alias(fam))
        out += [fx.share_of_total(c, total).alias(f"{fam}_{c}_vs_total") for c in cols]
    out.append(fx.ratio_or_numerator("CreditCard_Total_Spending", "SavingAccount_DebitCard_Spend_Amount")
               .alias("Card_Debit_vs_credit"))
    out.append(fx.ratio_or_numerator("SavingAccount_Credits_Amounts", "SavingAccount_Debits_Amounts")
               .alias("SavingAccount_Debit_vs_credit"))
    return out


def activity_names() -> list[str]:
    names = list(ANCHOR_RAW)
    for fam, cols in ACTIVITY_FAMILIES:
        names.append(fam)
        names += [f"{fam}_{c}_vs_total" for c in cols]
    return names + ["Card_Debit_vs_credit", "SavingAccount_Debit_vs_credit"]


def _at(month, c: str) -> Column:
    return F.max(F.when(F.col("Month") == F.lit(month), F.col(c)))


def _first(c: str) -> Column:
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("Month")))


def client_summaries(rows: DataFrame, spec: PanelSpec, options: AbtOptions) -> DataFrame:
    """One row per client from its records in order: anchor values under their own names, identity attributes
    as ``id_{c}``, and under ``m_{f}`` and ``r_{f}`` each money field's own value and statistics."""
    anchor = spec.anchor
    repair = anchor if options.leak_free else spec.repair_period
    identity = [c for c in IDENTITY_COLUMNS if c not in (spec.entity, "Region", "CreditCard_Product")]
    at = [(c, c, anchor) for c in dict.fromkeys(["TGT", *ANCHOR_RAW, *PAYMENT_FIELDS, *RATIO_FIELDS])]
    at += [(f"id_{c}", c, anchor) for c in identity]
    at += [("_region_r", "Region", repair), ("_product_r", "CreditCard_Product", repair)]
    stats = [(f"{c}_{name}", c, stat) for c in ACTIVITY_FIELDS for name, stat in ACTIVITY_STATS]
    for m in (f"{prefix}_{f}" for f in spec.money_fields for prefix in ("m", "r")):
        if options.money_from == "anchor":
            at.append((m, m, anchor))
        else:
            stats.append((m, m, "first"))
        stats += [(f"{m}_{suffix}", m, {"min": "amin"}.get(stat, stat)) for suffix, stat in ABT_STATS]
    return summarise(rows, spec.entity, spec.period, at, stats)


def identity_aggregates(spec: PanelSpec, repair) -> list[Column]:
    """Per client: identity attributes at the anchor, region and card product at ``repair``."""
    identity = [c for c in IDENTITY_COLUMNS if c not in ("client_id", "Region", "CreditCard_Product")]
    return [*[_at(spec.anchor, c).alias(f"id_{c}") for c in identity],
            _at(repair, "Region").alias("_region_r"), _at(repair, "CreditCard_Product").alias("_product_r")]


def identity_table(cohort_records: DataFrame, spec: PanelSpec = BANK_PANEL) -> DataFrame:
    """The identity features alone, from the cohort's records."""
    return cohort_records.groupBy(spec.entity).agg(*identity_aggregates(spec, spec.repair_period)).select(
        spec.entity, *identity_columns())


def activity_stat_names() -> list[str]:
    return [f"{c}_{name}" for c in ACTIVITY_FIELDS for name, _ in ACTIVITY_STATS]


def identity_columns() -> list[Column]:
    """Identity features from the per-client aggregate's anchor values."""
    cols = []
    for c in IDENTITY_COLUMNS:
        if c == "client_id":
            continue
        if c == "Region":
            cols.append(F.coalesce("_region_r", F.lit("Missing")).alias("Region"))
        elif c == "CreditCard_Product":
            cols.append(F.when(F.col("id_CreditCard_Active") == "No", F.lit("No"))
                        .otherwise(F.coalesce("_product_r", F.lit("Missing"))).alias("CreditCard_Product"))
        elif c in ("First_product_dt", "Last_product_dt"):
            cols.append(fx.parse_iso_date(f"id_{c}").alias(c))
        else:
            cols.append(F.col(f"id_{c}").alias(c))
    n_ins = fx.count_flags([f"id_{c}" for c in INSURANCE_FIELDS])
    any_ins = F.when(n_ins > 0, F.lit("Yes")).otherwise(F.lit("No"))
    prods = [any_ins if c == "Active_Insurance" else F.col(f"id_{c}") for c in PRODUCT_FIELDS]
    first, last = fx.parse_iso_date("id_First_product_dt"), fx.parse_iso_date("id_Last_product_dt")
    month = F.col("id_Month")
    cols += [
        fx.map_values("id_Client_Age_grp", AGE_GROUP_ORDINALS).cast("int").alias("Client_Age_grp_ordinal"),
        n_ins.alias("Active_Insurances"),
        any_ins.alias("Active_Insurance"),
        fx.count_flags(prods).alias("Active_Products"),
        fx.tenure_months(last, first).alias("Last_first_product_Months"),
        fx.tenure_months(month, first).alias("Month_first_product_Months"),
        fx.tenure_months(month, last).alias("Month_last_product_Months"),
    ]
    return cols


def identity_names() -> list[str]:
    return [c for c in IDENTITY_COLUMNS if c != "client_id"] + [
        "Client_Age_grp_ordinal", "Active_Insurances", "Active_Insurance", "Active_Products",
        "Last_first_product_Months", "Month_first_product_Months", "Month_last_product_Months",
    ]


def money_names(spec: PanelSpec = BANK_PANEL) -> list[str]:
    out = []
    for f in spec.money_fields:
        for name in (f, f"{f}_CER"):
            out.append(name)
            out += [f"{name}_{suffix}" for suffix, _ in ABT_STATS]
    return out


def build_abt(records: DataFrame, price_index: DataFrame, spec: PanelSpec = BANK_PANEL,
              options: AbtOptions = AbtOptions()) -> DataFrame:
    """The ABT from the deduplicated panel: client_id, anchor activity, TGT, identity, money."""
    # Dealt by client before the cohort's windows, which then need no shuffle of their own.  The checkpoint of
    # the records keeps each client's together and in order, and the broadcast price index moves none.
    cp = prepared_panel(records.repartition(spec.entity), spec, options.leak_free, options.history)
    rows = cleaned_money(cp.sortWithinPartitions(spec.entity, spec.period), price_index, spec, options.sigmas)
    per_client = client_summaries(rows, spec, options).select("*", *activity_columns())
    # A client without a value at the anchor month was not active in it.
    activity = [F.col(c) if c == "Package_Active" else F.coalesce(c, F.lit(0)).alias(c) for c in activity_names()]
    money = [F.col(f"{prefix}_{f}{suffix}").alias(f"{name}{suffix}") for f in spec.money_fields
             for prefix, name in (("m", f), ("r", f"{f}_CER")) for suffix in ("", *[f"_{s}" for s, _ in ABT_STATS])]
    return per_client.select(spec.entity, *activity, *activity_stat_names(), "TGT", *identity_columns(), *money)


def money_features_long(records: DataFrame, price_index: DataFrame, spec: PanelSpec = BANK_PANEL,
                        sigmas: float = 3.0) -> DataFrame:
    """Per (client, field, measure) the seven statistics of cleaned nominal and real money."""
    cp = prepared_panel(records, spec)
    rows = cleaned_money(cp, price_index, spec, sigmas)
    stats = [s for _, s in ABT_STATS]
    wide = rows.groupBy(spec.entity).agg(*[
        stat_expr(F.col(f"{p}_{f}"), s).alias(f"{p}_{f}__{s}")
        for f in spec.money_fields for p in ("m", "r") for s in stats
    ])
    structs = F.array(*[
        F.struct(F.lit(f).alias("field"), F.lit(measure).alias("measure"),
                 *[F.col(f"{p}_{f}__{s}").alias(s) for s in stats])
        for f in spec.money_fields for p, measure in (("m", "nominal"), ("r", "real"))
    ])
    return wide.select(spec.entity, F.inline(structs))
