"""Keep-first deduplication on small made-up rows."""

from __future__ import annotations

from panelforge.operators.dedupe import dedupe_keep_first


def test_first_rows_are_picked_before_and_after_the_shuffle(spark, capsys):
    rows = spark.createDataFrame(
        [(1, 5, "late"), (1, 2, "first"), (1, 2, "first"), (None, 4, None), (None, 3, "x"), (2, 1, None)],
        "id int, nth int, text string")
    kept = dedupe_keep_first(rows, ["id"], "nth")
    assert {tuple(r) for r in kept.collect()} == {(1, 2, "first"), (None, 3, "x"), (2, 1, None)} and kept.count() == 3
    capsys.readouterr()
    dedupe_keep_first(rows, ["id"], "nth").explain()
    plan = capsys.readouterr().out
    assert plan.count("WindowGroupLimit") == 2 and "SortAggregate" not in plan
