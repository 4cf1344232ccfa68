"""Drift of a made-up panel's columns between months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelforge.plans import review_jobs
from panelforge.session import materialize


def test_only_the_anchor_month_is_counted_by_value(spark, tmp_path, monkeypatch):
    """Other months are summed up by bins, so what is stored doesn't grow with their values."""
    clients = 200
    rows = spark.range(3 * clients).selectExpr(
        "id % 200 AS client_id", "add_months(DATE '2018-12-01', CAST(id DIV 200 AS int)) AS Month", "id AS src_row",
        "if(id % 200 < 20, NULL, CAST(id % 200 + if(id < 400, 0, 90) AS double)) AS value")
    first = review_jobs.DRIFT_COLUMNS[0]
    rows.select("client_id", "Month", "src_row", F.col("value").alias(first), *[
        F.lit(None).cast("double").alias(c) for c in review_jobs.DRIFT_COLUMNS[1:]]).write.parquet(f"{tmp_path}/customer_months.parquet")
    stored = []

    def noted(df):
        kept = materialize(df)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(review_jobs, "materialize", noted)
    got = {(str(r.Month), r.column): r for r in review_jobs.panel_drift_report(spark, str(tmp_path)).collect()}
    assert max(stored) <= 3 * len(review_jobs.DRIFT_COLUMNS) == len(got)
    before, anchor, after = (got[m, first] for m in ("2018-12-01", "2019-01-01", "2019-02-01"))
    assert {r.rows for r in got.values()} == {clients} and anchor.null_share == pytest.approx(0.1)
    assert before.psi == anchor.psi == 0 and after.psi > 1
    assert all(r.null_share == 1 and r.psi == 0 for (_, c), r in got.items() if c != first)
