"""The analytical base table on made-up clients, against values computed by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.plans import abt
from panelforge.plans import export_jobs
from panelforge.plans.export_jobs import add_version, current_panel, merge_into_panel
from panelforge.spec import BANK_PANEL, EXPORT_COLUMNS
from panelforge.streaming.ingest import panel_schema

MONTHS = BANK_PANEL.months


@pytest.fixture(scope="module")
def panel(spark):
    # Client 1 is eligible; 2 misses a month; 3 has a package at the anchor month.
    fields = "client_id bigint, Month date, Target bigint, CreditCard_CoBranding string, Package_Active string, " \
             "Client_Age_grp string, Region string, Operations_ATM bigint, Operations_Phone bigint, SavingAccount_Total_Amount double"
    rows = []
    for client in (1, 2, 3):
        for i, month in enumerate(MONTHS, 1):
            if client == 2 and i == 4:
                continue
            rows.append((client, month, int(i == 8), "No", "Yes" if client == 3 and i == 6 else "No",
                         "Entre 30 y 39 años", "South" if i == 8 else "North", i, 3 * i if i != 6 else None, 100.0 * i))
    df = spark.createDataFrame(rows, fields)
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in panel_schema().fields if f.name not in df.columns]
    return df.select("*", *rest).select(*panel_schema().names).persist()


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame([(m, 2.0) for m in MONTHS], "Month date, cer double")


def _only(df):
    rows = df.collect()
    assert [r.client_id for r in rows] == [1]
    return rows[0]


def test_one_row_per_eligible_client(panel, prices):
    row = _only(abt.build_abt(panel, prices))
    amounts = np.arange(1, 10) * 100.0
    capped = np.minimum(amounts, 3 * amounts.std(ddof=1))
    assert (row.TGT, row.Client_Age_grp_ordinal, row.Region) == (1, 3039, "South")
    assert (row.Operations_ATM, row.Operations_Phone, row.Operations_ATM_mean) == (6, 0, 5.0)
    assert row.SavingAccount_Total_Amount == 100.0
    assert row.SavingAccount_Total_Amount_sum == pytest.approx(capped.sum())
    assert row.SavingAccount_Total_Amount_CER_amax == pytest.approx(capped.max() / 2)


def test_variants(panel, prices):
    at_anchor = _only(abt.build_abt(panel, prices, options=abt.AbtOptions(money_from="anchor")))
    assert at_anchor.SavingAccount_Total_Amount == 600.0
    early = _only(abt.build_abt(panel, prices, options=abt.AbtOptions(leak_free=True)))
    assert (early.Region, early.Operations_ATM_max, early.TGT) == ("North", 6, 1)
    short = _only(abt.build_abt(panel, prices, options=abt.AbtOptions(leak_free=True, history=2)))
    assert (short.Operations_ATM_min, short.Operations_ATM_max) == (5, 6)


def test_merging_an_export_twice_changes_nothing_more(spark, panel, tmp_path):
    table = str(tmp_path / "panel")
    names = [c for c, _ in EXPORT_COLUMNS]
    first = panel.select(*names)
    # Two months of client 3 are restated, and in the later one a client 9 appears.
    restated = first.where("client_id = 3").where(F.col("Month").isin(*MONTHS[6:8]))
    export = restated.unionByName(restated.where("Target = 1").withColumn("client_id", F.lit(9).cast("long"))).select(
        *names, F.lit(dt.datetime(2019, 5, 1)).alias("received_at"), F.lit(2).cast("long").alias("line_no"))
    add_version(first.withColumn("source", F.lit("panel")), table, 0)
    merge_into_panel(spark, table, export)
    once = current_panel(spark, table)
    assert once.count() == first.count() + 1 and once.where("source = 'export'").count() == 3
    rows = sorted(once.collect(), key=str)
    merge_into_panel(spark, table, export)
    assert sorted(current_panel(spark, table).collect(), key=str) == rows
    versions = spark.read.parquet(table).groupBy("Month").agg(F.max("version").alias("v")).collect()
    assert {r.Month for r in versions if r.v == 2} == set(MONTHS[6:8])
    assert {r.v for r in versions} == {0, 2}


def test_merge_compares_only_records_that_an_update_can_match(spark, panel, tmp_path, monkeypatch):
    names = [c for c, _ in EXPORT_COLUMNS]
    update = panel.select(*names).where("client_id = 3").where(F.col("Month") == MONTHS[6]).select(
        *names, F.lit(dt.datetime(2019, 5, 1)).alias("received_at"), F.lit(2).cast("long").alias("line_no"))
    add_version(panel.select(*names, F.lit("panel").alias("source")), str(tmp_path / "panel"), 0)
    compared, merge = [], export_jobs.upsert
    monkeypatch.setattr(export_jobs, "upsert", lambda target, *rest: compared.append(target.count()) or merge(target, *rest))
    merge_into_panel(spark, str(tmp_path / "panel"), update)
    assert compared == [1]
    assert current_panel(spark, str(tmp_path / "panel")).count() == panel.count()
