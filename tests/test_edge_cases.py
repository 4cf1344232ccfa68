"""Inputs at the edges of the panel jobs' rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelforge.operators import selection
from panelforge.operators.quantiles import exact_quantiles
from panelforge.operators.selection import correlation_pairs
from panelforge.plans.panel_jobs import canonical_region
from panelforge.session import output_path
from panelforge.sources import export


def test_correlation_of_a_side_that_is_constant_where_the_other_is_present(spark):
    rows = [(0.1 * i, 0.7 if i % 2 else 0.1 * i * i, None if i % 2 == 0 else float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.column_a, r.column_b): r.abs_corr for r in correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert got["b", "c"] == 0.0 and got["a", "c"] == pytest.approx(1.0) and 0 < got["a", "b"] < 1
    assert [r.abs_corr for r in correlation_pairs(df.limit(0), ["a", "b", "c"]).collect()] == [0.0] * 3


def test_correlations_do_not_depend_on_partitions(spark, monkeypatch):
    cols = ["a", "b", "c", "d"]
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, 4)).cumsum(axis=1)
    rows = [[None if rng.random() < 0.1 else float(v) for v in row] for row in values]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    once = {(r.column_a, r.column_b): r.abs_corr for r in correlation_pairs(df.coalesce(1), cols).collect()}
    monkeypatch.setattr(selection, "MERGED_AT_ONCE", 3)
    assert {(r.column_a, r.column_b): r.abs_corr for r in correlation_pairs(df.repartition(40), cols).collect()} == pytest.approx(once)


def test_canonical_region_can_be_written(spark, sf_small):
    path = output_path(spark, "test-region")
    result = canonical_region(spark, sf_small)
    result.write.parquet(path)
    assert result.sparkSession.read.parquet(path).columns == ["client_id", "Month", "Region", "region"]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_numbers_beyond_their_type_are_rejected(spark):
    names = [c for c, _ in export.EXPORT_COLUMNS]
    whole = next(c for c, t in export.EXPORT_COLUMNS if t == "bigint" and c not in ("client_id", "Target"))
    values = {"client_id": "1", "Month": "2019-01-01", "Target": "0"}
    lines = ["|".join(names)] + ["|".join((values | {whole: v}).get(c, "") for c in names)
                                 for v in ("7", "7.0", "1e30", "9" * 20)]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)],
                               "file_name string, line_no long, line string").withColumn("received_at", F.current_timestamp())
    assert [r.reason for r in export.parse(df).orderBy("line_no").collect()] == [None, None, "bad_value", "bad_value"]


def test_one_carriage_return_is_dropped(spark):
    df = spark.createDataFrame([("a\r\r",), ("a\r",)], "line string")
    assert [r[0] for r in df.select(export.clean_line(F.col("line"))).collect()] == ["a\r", "a"]


@pytest.mark.parametrize("rows_per_bucket", [2, 1000])
def test_quantiles_of_mostly_equal_values(spark, rows_per_bucket):
    values = {"a": [7.0] * 60 + [float(v) for v in range(20)] + [None] * 5, "b": [1.0, 2.0], "c": [None]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [0.05, 0.5, 0.95], rows_per_bucket=rows_per_bucket).collect()
    for g, *quantiles in got:
        known = [v for v in values[g] if v is not None]
        want = np.quantile(known, [0.05, 0.5, 0.95]).tolist() if known else [None] * 3
        assert quantiles == pytest.approx(want) if known else quantiles == want
    assert len(got) == 3
    assert tuple(exact_quantiles(df.limit(0), [], "v", [0.5]).first()) == (None,)


def test_each_file_is_read_by_its_own_header(spark):
    names = [c for c, _ in export.EXPORT_COLUMNS]
    values = {"client_id": "1", "Month": "2019-01-01", "Target": "0", "Region": "North"}
    rows = []
    for name, order in (("plain", names), ("reversed", names[::-1])):
        rows += [(name, 1, "|".join(order)), (name, 2, "|".join(values.get(c, "") for c in order))]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string").withColumn(
        "received_at", F.current_timestamp())
    got = export.typed_records(export.parse(df)).select("client_id", "Target", "Region").collect()
    assert [tuple(r) for r in got] == [(1, 0, "North")] * 2
