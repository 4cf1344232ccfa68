"""Cohort selection, time windows and the label.

The cohort is the entities with a record in every panel month that meet the eligibility
conditions at the anchor month.  All per-entity facts are computed from the deduplicated
panel, where an entity has at most one record per period, so per-entity windows and
aggregates are small and never skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.spec import BANK_PANEL, PanelSpec

# Eligibility at the anchor: no co-branded card and no package, exact text.
ANCHOR_CONDITIONS = (("CreditCard_CoBranding", "No"), ("Package_Active", "No"))


def _in_months(spec: PanelSpec, months) -> Column:
    return F.col(spec.period).isin([F.lit(m) for m in months])


def _anchor_ok(spec: PanelSpec, conditions) -> Column:
    ok = F.col(spec.period) == F.lit(spec.anchor)
    for col, value in conditions:
        ok = ok & F.coalesce(F.col(col) == F.lit(value), F.lit(False))
    return ok


def entity_facts(
    records: DataFrame, spec: PanelSpec = BANK_PANEL, conditions=ANCHOR_CONDITIONS
) -> DataFrame:
    """One row per entity: records, months in the panel window, anchor eligibility, label.

    ``records`` must be deduplicated.  Columns: entity, ``n_records``, ``n_months``,
    ``complete``, ``eligible`` (complete and all anchor conditions hold), ``TGT``.
    """
    in_window = _in_months(spec, spec.months)
    facts = records.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(in_window, 1)).alias("n_months"),
        F.max(F.when(_anchor_ok(spec, conditions), 1).otherwise(0)).alias("anchor_ok"),
        *[
            F.max(
                F.when(
                    (F.col(spec.period) == F.lit(spec.anchor))
                    & F.coalesce(F.col(c) == F.lit(v), F.lit(False)),
                    1,
                ).otherwise(0)
            ).alias(f"anchor_{c}")
            for c, v in conditions
        ],
        label_expr(spec).alias("TGT"),
    )
    complete = F.col("n_months") == F.lit(spec.n_months)
    return facts.select(
        "*",
        complete.alias("complete"),
        (complete & (F.col("anchor_ok") == 1)).alias("eligible"),
    )


def label_expr(spec: PanelSpec = BANK_PANEL) -> Column:
    """Aggregate: 1 when any prediction-month record has the label flag set, else 0."""
    hit = _in_months(spec, spec.prediction_months) & (F.col(spec.label) == 1)
    return F.max(F.when(hit, 1).otherwise(0)).cast("int")


def cohort_clients(
    records: DataFrame, spec: PanelSpec = BANK_PANEL, conditions=ANCHOR_CONDITIONS
) -> DataFrame:
    """``(entity, TGT)`` for every eligible entity; one hash aggregate, no join."""
    return (
        entity_facts(records, spec, conditions)
        .where("eligible")
        .select(spec.entity, "TGT")
    )


def tag_entities(
    records: DataFrame, spec: PanelSpec = BANK_PANEL, conditions=ANCHOR_CONDITIONS
) -> DataFrame:
    """Adds ``_n_months``, ``_eligible`` and ``TGT`` to every record with one entity window.

    The window shuffles the deduplicated records by entity once; later per-entity aggregates
    reuse that partitioning without another exchange.
    """
    w = Window.partitionBy(spec.entity)
    in_window = _in_months(spec, spec.months)
    n_months = F.count(F.when(in_window, 1)).over(w)
    ok = F.max(F.when(_anchor_ok(spec, conditions), 1).otherwise(0)).over(w)
    hit = _in_months(spec, spec.prediction_months) & (F.col(spec.label) == 1)
    tgt = F.max(F.when(hit, 1).otherwise(0)).over(w).cast("int")
    return records.select(
        "*",
        n_months.alias("_n_months"),
        ok.alias("_anchor_ok"),
        tgt.alias("TGT"),
    )


def complete_history(records: DataFrame, spec: PanelSpec = BANK_PANEL) -> DataFrame:
    """Records (within the panel window) of entities with a record in every panel month."""
    w = Window.partitionBy(spec.entity)
    in_window = _in_months(spec, spec.months)
    n = F.count(F.when(in_window, 1)).over(w)
    return (
        records.where(in_window)
        .select("*", n.alias("_n"))
        .where(F.col("_n") == spec.n_months)
        .drop("_n")
    )


def cohort_panel(
    records: DataFrame, spec: PanelSpec = BANK_PANEL, conditions=ANCHOR_CONDITIONS
) -> DataFrame:
    """All window records of eligible entities, with the entity's label ``TGT`` attached."""
    tagged = tag_entities(records.where(_in_months(spec, spec.months)), spec, conditions)
    return (
        tagged.where((F.col("_n_months") == spec.n_months) & (F.col("_anchor_ok") == 1))
        .drop("_n_months", "_anchor_ok")
    )


def assign_windows(spec: PanelSpec = BANK_PANEL) -> Column:
    """'training' up to the anchor, 'lead' for the lead months, 'prediction' after; else null."""
    return (
        F.when(_in_months(spec, spec.training_months), F.lit("training"))
        .when(_in_months(spec, spec.lead_months), F.lit("lead"))
        .when(_in_months(spec, spec.prediction_months), F.lit("prediction"))
    )


def cohort_funnel(panel: DataFrame, spec: PanelSpec = BANK_PANEL,
                  conditions=ANCHOR_CONDITIONS) -> DataFrame:
    """Rows and entities after each cleaning stage, checked to never grow.

    ``panel`` is the table as loaded.  The keep-first aggregate also counts the raw rows per
    key, so one chain of aggregates (key, entity, global) yields all six stages without a
    join.  A stage count above the previous stage's fails the job.
    """
    from panelforge.operators.dedupe import dedupe_keep_first

    cols = [spec.entity, spec.period, spec.order, spec.label] + [c for c, _ in conditions]
    records = dedupe_keep_first(panel.select(*cols), [spec.entity, spec.period], spec.order,
                                count_as="_raw_rows")
    in_window = _in_months(spec, spec.months)
    facts = records.groupBy(spec.entity).agg(
        F.sum("_raw_rows").alias("raw_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(in_window, 1)).alias("n_months"),
        *[
            F.max(
                F.when((F.col(spec.period) == F.lit(spec.anchor))
                       & F.coalesce(F.col(c) == F.lit(v), F.lit(False)), 1).otherwise(0)
            ).alias(f"anchor_{c}")
            for c, v in conditions
        ],
        label_expr(spec).alias("TGT"),
    )
    cob, pkg = (f"anchor_{c}" for c, _ in conditions)
    complete = F.col("n_months") == F.lit(spec.n_months)
    s4 = complete & (F.col(cob) == 1)
    s5 = s4 & (F.col(pkg) == 1)
    s6 = s5 & (F.col("TGT") == 1)

    def total(count):
        return F.coalesce(F.sum(count), F.lit(0)).cast("long")

    def rows(cond):
        return total(F.when(cond, F.col("n_months")).otherwise(0))

    def ents(cond):
        return F.count(F.when(cond, 1)).cast("long")

    totals = facts.agg(
        total("raw_rows").alias("r1"), F.count(F.lit(1)).alias("c1"),
        total("n_records").alias("r2"), F.count(F.lit(1)).alias("c2"),
        rows(complete).alias("r3"), ents(complete).alias("c3"),
        rows(s4).alias("r4"), ents(s4).alias("c4"),
        rows(s5).alias("r5"), ents(s5).alias("c5"),
        rows(s6).alias("r6"), ents(s6).alias("c6"),
    )
    names = ["loaded", "deduplicated", "complete_history", "no_cobranding", "no_package",
             "converted"]
    grew = F.lit(False)
    for i in range(2, len(names) + 1):
        grew = grew | (F.col(f"r{i}") > F.col(f"r{i - 1}")) | (F.col(f"c{i}") > F.col(f"c{i - 1}"))
    checked = totals.select(
        F.when(grew, F.raise_error(F.lit("cohort funnel grew between stages")))
        .otherwise(F.lit(True)).alias("_ok"),
        "*",
    )
    stages = F.array(*[
        F.struct(
            F.lit(i + 1).cast("int").alias("stage_no"),
            F.lit(n).alias("stage"),
            F.col(f"r{i + 1}").cast("long").alias("rows"),
            F.col(f"c{i + 1}").cast("long").alias("clients"),
        )
        for i, n in enumerate(names)
    ])
    return checked.where("_ok").select(F.inline(stages))
