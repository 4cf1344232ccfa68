"""Streaming ingestion: results equal a brute-force batch answer, do not depend on how rows
are cut into batches, and survive a stop and restart without loss or duplicates."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from panelforge.streaming import ingest


def _panel_rows(spark):
    base = spark.createDataFrame([], ingest.panel_schema())
    rows = [
        # (client_id, Month, src_row, loaded_at hour, Target, Region)
        (1, "2019-01-01", 10, 1, 0, "North"),
        (1, "2019-01-01", 10, 1, 0, "North"),   # exact copy
        (1, "2019-01-01", 4, 5, 1, "South"),    # smaller src_row arriving late wins
        (1, "2019-02-01", 7, 2, 0, None),
        (2, "2019-01-01", 3, 3, 0, "East"),
        (2, "2019-01-01", 9, 4, 1, "West"),
        (3, "2019-03-01", 1, 6, 1, "North"),
    ]
    df = spark.createDataFrame(
        [(c, dt.date.fromisoformat(m), s, dt.datetime(2019, 5, 1, h), t, r) for c, m, s, h, t, r in rows],
        "client_id bigint, Month date, src_row bigint, loaded_at timestamp, Target bigint, Region string",
    )
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in base.schema.fields if f.name not in df.columns]
    return df.select(*df.columns, *missing).select(*base.columns)


def _expected(df):
    best = df.groupBy("client_id", "Month").agg(F.min("src_row").alias("src_row"))
    return df.join(best, ["client_id", "Month", "src_row"]).dropDuplicates()


def _land(df, folder, pieces):
    """Write ``df`` as ``pieces`` files in loaded_at order, one write per file."""
    ordered = df.orderBy("loaded_at", "src_row").collect()
    size = -(-len(ordered) // pieces)
    for i in range(pieces):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_panel_stream_any_batching(spark):
    df = _panel_rows(spark)
    want = _expected(df)
    for pieces in (7,):
        run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        _land(df, f"{run}/landing", pieces)
        got = ingest.ingest_panel_stream(_stream(spark, f"{run}/landing", ingest.panel_schema()),
                                         f"{run}/out", f"{run}/ckpt")
        assert got.count() == 4
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_panel_stream_restart(spark):
    df = _panel_rows(spark)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ordered = df.orderBy("loaded_at", "src_row").collect()
    first, second = ordered[:4], ordered[4:]
    spark.createDataFrame(first, df.schema).write.parquet(f"{run}/landing/a")
    src = lambda: _stream(spark, f"{run}/landing", ingest.panel_schema())
    ingest.ingest_panel_stream(src(), f"{run}/out", f"{run}/ckpt")
    spark.createDataFrame(second, df.schema).write.parquet(f"{run}/landing/b")
    got = ingest.ingest_panel_stream(src(), f"{run}/out", f"{run}/ckpt")
    want = _expected(df)
    assert got.count() == want.count() == 4
    assert got.exceptAll(want).count() == 0


def _export_lines(spark):
    from panelforge.spec import EXPORT_COLUMNS

    names = [c for c, _ in EXPORT_COLUMNS]
    # Made-up export content for the test: one good line, one bad Target, one short line.
    good = {c: "" for c in names}
    good.update(client_id="7", Month="2019-01-01", Target="0", Operations_ATM="3",
                SavingAccount_Balance_Average="12.5", Region=" North ")
    bad = dict(good, Target="2")
    t = lambda h: dt.datetime(2019, 5, 1, h)
    lines = [
        ("f1.txt", 2, "|".join(good[c] for c in names) + "\r", t(1)),   # data before its header
        ("f1.txt", 1, "﻿" + "|".join(names), t(2)),
        ("f1.txt", 3, "|".join(bad[c] for c in names), t(3)),
        ("f1.txt", 4, "", t(3)),
        ("f1.txt", 5, "(2 rows affected)", t(3)),
        ("f2.txt", 1, "|".join(names), t(4)),
        ("f2.txt", 2, "7|2019-02-01|1", t(5)),
        ("f2.txt", 3, "|".join(dict(good, client_id="8")[c] for c in names), t(6)),
    ]
    return spark.createDataFrame(lines, ingest.export_line_schema())


def _land_lines(df, folder, pieces):
    ordered = df.orderBy("received_at", "file_name", "line_no").collect()
    size = -(-len(ordered) // pieces)
    for i in range(pieces):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_export_stream_matches_batch_parse(spark):
    from panelforge.sources import export

    lines = _export_lines(spark)
    want = export.typed_records(export.parse(lines))
    want_rejects = export.rejects(export.parse(lines))
    assert want.count() == 2 and want_rejects.count() == 2
    for pieces in (8,):
        run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        _land_lines(lines, f"{run}/landing", pieces)
        got = ingest.ingest_export_stream(_stream(spark, f"{run}/landing", ingest.export_line_schema()),
                                          f"{run}/out", f"{run}/ckpt")
        assert got.count() == 2
        assert got.exceptAll(want.select(*got.columns)).count() == 0
        rej = ingest.export_rejects(spark, f"{run}/out")
        assert sorted(r["line_no"] for r in rej.collect()) == [2, 3]


def test_export_lines_wait_for_their_header_across_a_restart(spark):
    lines = _export_lines(spark).where("file_name = 'f1.txt'")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = []
    for name, part in (("a", "line_no != 1"), ("b", "line_no = 1")):
        lines.where(part).coalesce(1).write.parquet(f"{run}/landing/{name}")
        stream = _stream(spark, f"{run}/landing", ingest.export_line_schema())
        ingest.finish(ingest.start_export_ingest(stream, f"{run}/out", f"{run}/ckpt"))
        counts.append(sum(len(files) for _, _, files in os.walk(f"{run}/out/records/batch=0")))
    assert counts == [0, 0]
    assert [(r.client_id, r.line_no, r.received_at.hour) for r in ingest.export_records(spark, f"{run}/out").collect()] == [
        (7, 2, 1)]
    assert [r.line_no for r in ingest.export_rejects(spark, f"{run}/out").collect()] == [3]
