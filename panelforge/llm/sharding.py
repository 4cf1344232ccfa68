"""Shards of near-equal size by histogram sort.

Documents are ordered by a hash of their text, so that a shard is a random part of the corpus and
equal texts lie side by side.  Where to cut that order is found by counting, not by sorting: each
round counts the exact bytes below a set of candidate keys in every partition and narrows the range
of each cut, until its bytes are near enough to the wanted share.  Only then do the documents move,
once, each to the piece of its shard that it belongs to.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.storage import stored

SHARDS = 16
# A cut may miss its place by this share of a shard; by the larger one if that keeps equal texts together.
TOLERANCE, GROUP_TOLERANCE = 0.01, 0.05
PROBES = 64
# Keys of one text form a range of this width, over which a hash of the id spreads its copies.
COPIES = 1 << 20
LOWEST, HIGHEST = -(1 << 63), 1 << 63


def sort_key(doc_id: Column, text: Column) -> Column:
    """Text hash in the upper 44 bits, id hash in the lower 20."""
    own = F.xxhash64(text).bitwiseAND(F.lit(-COPIES))
    return own.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(COPIES - 1)))


def _bytes_below(keys: DataFrame, probes: Sequence[int]) -> list[int]:
    """Bytes of all documents whose key is below each of the sorted ``probes``."""
    bounds = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(bounds) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(bounds, batch.column(0).to_numpy(), side="right")
            sums += np.bincount(at, batch.column(1).to_numpy(), len(sums)).astype(np.int64)
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sums[filled])], ["at", "bytes"])

    sums = np.zeros(len(bounds) + 1, np.int64)
    for at, total in keys.select("key", "size").mapInArrow(count, "at long, bytes long").groupBy("at").agg(
            F.sum("bytes")).collect():
        sums[at] = total
    return np.cumsum(sums)[:-1].tolist()


def _probes(low: int, high: int) -> Iterator[int]:
    """Evenly spaced keys between both ends, at borders between texts while there are any."""
    unit = COPIES if high - low > COPIES else 1
    units = (high - low) // unit
    n = min(PROBES, units - 1)
    return (low + units * i // (n + 1) * unit for i in range(1, n + 1))


def cut_points(keys: DataFrame, pieces: int, exact: float) -> list[int]:
    """Keys that cut ``keys(key, size)`` into ``pieces`` of near-equal bytes, each missing by ``exact``
    bytes at most, unless a single document is larger than that."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = {k: total * k / pieces for k in range(1, pieces)}
    ranges = {k: (LOWEST, 0, HIGHEST, total) for k in wanted}
    found = {}
    while ranges:
        for k, (low, below_low, high, below_high) in list(ranges.items()):
            miss, cut = min((abs(below_low - wanted[k]), low), (abs(below_high - wanted[k]), high))
            one_text = high - low <= COPIES
            if miss <= exact or high - low == 1 or (one_text and miss <= exact * GROUP_TOLERANCE / TOLERANCE):
                found[k] = min(cut, HIGHEST - 1)
                del ranges[k]
        probes = sorted({p for low, _, high, _ in ranges.values() for p in _probes(low, high)})
        below = _bytes_below(keys, probes) if probes else []
        for k, (low, below_low, high, below_high) in ranges.items():
            at = bisect_left(below, wanted[k])
            if at and probes[at - 1] > low:
                low, below_low = probes[at - 1], below[at - 1]
            if at < len(probes) and probes[at] < high:
                high, below_high = probes[at], below[at]
            ranges[k] = low, below_low, high, below_high
    return sorted(found.values())


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its shard: ``doc`` (all columns of ``docs``), ``size``, ``shard`` and ``slot``.

    Shards 0 to ``shards - 1`` are near equal in bytes.  ``size`` is the text's length in UTF-8 plus one;
    a missing text has no bytes.  Equal texts share a shard unless there are too many of them for it.
    ``slot`` counts a shard's documents from 0, in an order that depends on texts and ids alone, so
    reruns agree.  Repeated rows are documents of their own.  An empty table gives an empty result.
    """
    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long") + 1
    key = sort_key(F.col(id_col), F.col(text_col))
    keys = stored(docs.select(key.alias("key"), size.alias("size")), "shard-keys")

    # Each shard is cut into pieces, as many as keep all tasks of the exchange busy.
    per_shard = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    total = keys.agg(F.sum("size")).first()[0] or 0
    cuts = np.array(cut_points(keys, shards * per_shard, TOLERANCE * total / shards), np.int64)

    def placed(rows: DataFrame) -> DataFrame:
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                piece = np.searchsorted(cuts, batch.column("key").to_numpy(), side="right")
                yield batch.append_column("piece", pa.array(piece))

        return rows.mapInArrow(place, T.StructType([*rows.schema, T.StructField("piece", T.LongType())]))

    shard = F.floor(F.col("piece") / per_shard).cast("int")
    earlier = Window.partitionBy(shard).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed(keys.select("key")).groupBy("piece").agg(F.count("*").alias("rows")).select(
        "piece", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))

    own = placed(docs.select(F.struct("*").alias("doc"), size.alias("size"), key.alias("key")))
    order = Window.partitionBy("piece").orderBy("key", F.col("doc")[id_col], F.xxhash64(F.col("doc")[text_col]))
    # One row a piece: small enough to send to every task.
    return (own.withColumn("place", F.row_number().over(order)).join(F.broadcast(starts), "piece")
            .select("doc", "size", shard.alias("shard"), (F.col("start") + F.col("place") - 1).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, **columns: str) -> None:
    """Writes the documents to ``path``, a folder for each shard, in slot order within each file."""
    shard_documents(docs, shards, **columns).write.partitionBy("shard").parquet(path)
