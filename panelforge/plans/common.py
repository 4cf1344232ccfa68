"""Shared building blocks of the jobs: deduplicated records and the cohort.

Reference SQL fragments (DuckDB dialect, tables as views under their stored names) are kept
beside the Spark code they describe; jobs compose them into whole statements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators.cohort import cohort_clients, cohort_panel
from panelforge.operators.dedupe import dedupe_keep_first
from panelforge.sources.tables import read_panel, read_price_index
from panelforge.spec import BANK_PANEL, PanelSpec

# The first delivered record per (client_id, Month).
DEDUPED_SQL = """deduped AS (
    SELECT * FROM customer_months
    QUALIFY row_number() OVER (PARTITION BY client_id, "Month" ORDER BY src_row) = 1
)"""

# Eligible clients (nine months; no co-branding and no package at the anchor) and their label.
COHORT_SQL = """cohort AS (
    SELECT client_id,
           CAST(max(CASE WHEN "Month" IN (DATE '2019-03-01', DATE '2019-04-01') AND Target = 1
                         THEN 1 ELSE 0 END) AS INTEGER) AS TGT
    FROM deduped
    GROUP BY client_id
    HAVING count(*) FILTER (WHERE "Month" BETWEEN DATE '2018-08-01' AND DATE '2019-04-01') = 9
       AND coalesce(bool_or("Month" = DATE '2019-01-01' AND CreditCard_CoBranding = 'No'
                            AND Package_Active = 'No'), false)
)"""

# The latest-published price index figure per month.
CER_SQL = """cer AS (
    SELECT "Month", arg_max(cer, published_at) AS cer FROM price_index GROUP BY "Month"
)"""


def records(spark: SparkSession, data_dir: str, cols: Sequence[str] | None = None,
            spec: PanelSpec = BANK_PANEL) -> DataFrame:
    """The deduplicated panel, optionally narrowed to ``cols`` before the shuffle."""
    panel = read_panel(spark, data_dir)
    if cols:
        keep = [spec.entity, spec.period, spec.order]
        keep += [c for c in cols if c not in keep]
        panel = panel.select(*keep)
    return dedupe_keep_first(panel, [spec.entity, spec.period], spec.order)


COHORT_INPUTS = ("Target", "CreditCard_CoBranding", "Package_Active")


def cohort_records(spark: SparkSession, data_dir: str, cols: Sequence[str] | None = None,
                   spec: PanelSpec = BANK_PANEL) -> DataFrame:
    """The nine monthly records of every cohort client, with ``TGT`` attached."""
    need = None if cols is None else list(dict.fromkeys([*cols, *COHORT_INPUTS]))
    return cohort_panel(records(spark, data_dir, need, spec), spec)


def cohort(spark: SparkSession, data_dir: str, spec: PanelSpec = BANK_PANEL) -> DataFrame:
    """``(client_id, TGT)`` for every cohort client."""
    return cohort_clients(records(spark, data_dir, list(COHORT_INPUTS), spec), spec)


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_price_index(spark, data_dir)


def sql_with(*ctes: str, body: str) -> str:
    """A statement from CTE fragments and a final SELECT."""
    return "WITH " + ",\n".join(ctes) + "\n" + body
