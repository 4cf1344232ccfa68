"""The panel's schema and column families against the stored file's own schema."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from panelforge.plans import profile_jobs


def test_schema_profile_lists_every_stored_column(spark, sf_small):
    got = profile_jobs.schema_profile(spark, sf_small).orderBy("position").collect()
    stored = pq.read_schema(f"{sf_small}/customer_months.parquet").names
    assert [(r.position, r.column) for r in got] == list(enumerate(stored, 1))
    types = Counter(r.type for r in got)
    assert all(r.type_columns == types[r.type] for r in got)
    assert {r.column: r.type for r in got}["client_id"] == "bigint"


def test_column_families_follow_the_names(spark, sf_small):
    got = profile_jobs.column_families(spark, sf_small).collect()
    stored = pq.read_schema(f"{sf_small}/customer_months.parquet").names
    assert all(stored[r.position - 1] == r.column for r in got)
    members = {f: {r.column for r in got if r.family == f} for f in {r.family for r in got}}
    assert members["Operations"] == {c for c in stored if "Operations" in c}
    assert members["Payment"] == {c for c in stored if "Payment" in c}
    assert members["Transactions"] == {c for c in stored if "SavingAccount" in c and "Transactions" in c}
    assert len(members["money"]) == 16


def test_distinct_values_of_a_wide_table(spark):
    """Columns of one type are made distinct a few at a time, so that a task holds few of the values at once."""
    rows = spark.range(40).select(
        *[F.expr(f"id % {k}").alias(f"n{k}") for k in range(1, 21)], F.expr("if(id % 2 = 0, 0D, -0D)").alias("zero"),
        F.expr("if(id < 5, CAST('NaN' AS double), id / 2)").alias("half"), F.expr("nullif(id % 3, 0)").alias("gap"),
        F.expr("date_add(DATE '2019-01-01', CAST(id % 4 AS int))").alias("day"), F.expr("id % 2 = 0").alias("even"),
        F.expr("timestamp_millis(id % 6)").alias("at"), F.expr("if(id < 9, 'a', 'A')").alias("text"))
    found = profile_jobs.distinct_counts(rows, rows.columns)
    wanted = {f"n{k}": k for k in range(1, 21)} | {"zero": 1, "half": 36, "gap": 3, "day": 4, "even": 2, "at": 6, "text": 2}
    assert [(r.column, r.distinct_values) for r in found.collect()] == list(wanted.items())
    expands = found._jdf.queryExecution().optimizedPlan().toString().count("Expand")
    assert expands >= len(rows.columns) / profile_jobs.COLUMNS_AT_ONCE
