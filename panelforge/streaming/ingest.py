"""Streaming ingestion of panel records and raw export lines with Structured Streaming.

Both jobs run on any streaming source (a landing folder of parquet files, a message bus) and
keep their progress in a checkpoint folder, so a stopped query restarts where it left off.
Each micro-batch writes its output under a ``batch=<id>`` partition with dynamic partition
overwrite: a batch that is replayed after a failure replaces its own output instead of
adding to it, so no row is lost or repeated across restarts.

Panel records
    Each batch is reduced to one row per ``(client_id, Month)``: its record with the smallest
    ``src_row`` and how many rows were delivered.  These rows form a log, and ``compact_panel``
    folds the log into the deduplicated table with one map-side-combined aggregate.  Smallest
    values and sums are order-free, so the table does not depend on how rows were split into
    batches, a record may arrive however late, and no streaming state grows with the panel.

Export lines
    A data line can only be parsed with its file's header, which may arrive in an earlier or
    a later batch.  The stream keeps each file's header as keyed state, and with it the lines that
    came before the header; they are passed on in the batch that brings it.  A batch therefore
    reads no earlier batch.  A file's lines are dealt over ``LANES`` keys, each of which gets the
    header, so that one huge file is not one task's work.  State holds ``LANES`` copies of a header
    per file and no line that was parsed.  Nothing expires, so a line may be late by any time.
    Every line is parsed exactly once, with the same rules as the batch load.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelforge.sources import export
from panelforge.spec import PANEL_COLUMNS

PANEL_KEY = ("client_id", "Month")
BATCH = "batch"
DELIVERIES = "deliveries"
LANES = 16


def panel_schema() -> T.StructType:
    """The stored panel table's schema (streaming file sources need it up front)."""
    return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in PANEL_COLUMNS))


def export_line_schema() -> T.StructType:
    return T.StructType.fromDDL("file_name string, line_no bigint, line string, received_at timestamp")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the output of one micro-batch (idempotent when a batch is replayed)."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH)
       .parquet(path))


# --- panel records ----------------------------------------------------------------------------

def first_records(df: DataFrame, deliveries: Column) -> DataFrame:
    """Per key, the record with the smallest ``src_row`` and the aggregate ``deliveries``."""
    others = [c for c in df.columns if c not in (*PANEL_KEY, "src_row", DELIVERIES)]
    return df.groupBy(*PANEL_KEY).agg(
        F.min(F.struct("src_row", *others)).alias("best"), deliveries.alias(DELIVERIES)
    ).select(*PANEL_KEY, "best.*", DELIVERIES)


def start_panel_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start the panel stream; each batch's first records go to ``{out_dir}/updates``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(first_records(batch, F.count(F.lit(1))), f"{out_dir}/updates", batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def compact_panel(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """Fold the log of all batches so far into a new table with one record per key.

    Returns the written table: ``columns`` and ``deliveries``, the rows delivered for the key.
    """
    log = spark.read.parquet(f"{out_dir}/updates").drop(BATCH)
    path = f"{out_dir}/records-{uuid.uuid4().hex[:12]}"
    first_records(log, F.sum(DELIVERIES)).select(*columns, DELIVERIES).write.parquet(path)
    return spark.read.parquet(path)


def finish(query: StreamingQuery) -> None:
    """Wait until the query has taken in everything available; its failure is raised here."""
    query.awaitTermination()


def ingest_panel_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run the panel stream over everything available, then compact and return the table."""
    finish(start_panel_ingest(stream, out_dir, checkpoint_dir))
    return compact_panel(stream.sparkSession, out_dir, stream.columns).select(*stream.columns)


# --- export lines -----------------------------------------------------------------------------

def _release(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The lines of one file and lane that can be parsed now, after a copy of their header.

    State is the header and, while there is none, the lines that wait for it, both as JSON.
    """
    header, waiting = map(json.loads, state.get) if state.exists else (None, [])
    sent = False
    for batch in batches:
        lines = batch[["line_no", "line", "received"]]
        is_header = lines["line_no"] == "1"
        if header is None and is_header.any():
            header = lines[is_header].iloc[0].tolist()
        rows = lines[~is_header].to_numpy().tolist()
        if header is None:
            waiting += rows
        elif waiting or rows:
            ready = pd.DataFrame([*([] if sent else [header]), *waiting, *rows], columns=lines.columns, dtype=object)
            ready.insert(0, "file_name", key[0])
            yield ready
            sent, waiting = True, []
    state.update((json.dumps(header), json.dumps(waiting)))


def lines_with_header(stream: DataFrame) -> DataFrame:
    """Export lines in the order in which they can be parsed: none before its file's header.

    Each batch holds the header of every file that it has lines of, once per lane.
    """
    number = F.coalesce("line_no", F.lit(0))
    lanes = F.when(number == 1, F.sequence(F.lit(0), F.lit(LANES - 1))).otherwise(
        F.array(F.pmod(number, F.lit(LANES)).cast("int")))
    # Numbers and times travel as text, which pandas keeps as it is, nulls included.
    dealt = stream.select("file_name", F.explode(lanes).alias("lane"), F.col("line_no").cast("string"), "line",
                          F.unix_micros("received_at").cast("string").alias("received"))
    released = dealt.groupBy("file_name", "lane").applyInPandasWithState(
        _release, "file_name string, line_no string, line string, received string",
        "header string, waiting string", "append", GroupStateTimeout.NoTimeout)
    return released.select("file_name", F.col("line_no").cast("long"), "line",
                           F.timestamp_micros(F.col("received").cast("long")).alias("received_at"))


def start_export_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the export stream; each batch's records and rejects go to tables under ``out_dir``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = export.parse(batch).persist()
        _write_batch(export.typed_records(parsed), f"{out_dir}/records", batch_id)
        _write_batch(export.rejects(parsed), f"{out_dir}/rejects", batch_id)
        parsed.unpersist()
        batch.unpersist()

    writer = lines_with_header(stream).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def export_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The parsed records written so far (one row per valid data line)."""
    return spark.read.parquet(f"{out_dir}/records").drop(BATCH)


def export_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejects").drop(BATCH)


def ingest_export_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run the export stream over everything available and return the written records."""
    finish(start_export_ingest(stream, out_dir, checkpoint_dir))
    return export_records(stream.sparkSession, out_dir)
