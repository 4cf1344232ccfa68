"""Statistics of short histories against one aggregate for each, on made-up records."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from panelforge.operators.histories import STATS, summarise
from panelforge.operators.stats import stat_expr


def test_histories_match_aggregates(spark):
    rng = random.Random(3)
    rows = [(c, m, rng.choice([None, 0.0, 1.5, -2.0, 7.25]), f"{c}-{m}") for c in range(60) for m in range(1 + c % 7)]
    df = spark.createDataFrame(rows, "client_id long, month int, value double, text string")
    # Batches of a few rows part many a client's records.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        ordered = df.repartition(3, "client_id").sortWithinPartitions("client_id", "month")
        got = summarise(ordered, "client_id", "month", [("at_2", "text", 2)], [(s, "value", s) for s in STATS]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    wanted = {r.client_id: r for r in df.groupBy("client_id").agg(
        F.max(F.when(F.col("month") == 2, F.col("text"))).alias("at_2"),
        F.min_by("value", F.when(F.col("value").isNotNull(), F.col("month"))).alias("first"),
        *[stat_expr(F.col("value"), s).alias(s) for s in STATS if s != "first"]).collect()}
    assert len(got) == len(wanted) == 60
    for r in got:
        assert r.asDict() == pytest.approx(wanted[r.client_id].asDict())
