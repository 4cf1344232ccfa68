"""Exact duplicate documents by composable polynomial fingerprints.

A text is hashed as a polynomial over its bytes modulo 2**31 - 1, at two bases.  Chunks are
hashed independently, many at a time, and joined by length-shifted arithmetic: the fingerprint
of ``x + y`` is ``f(x) * base**len(y) + f(y)``.  A document of any length is hashed without a
copy larger than one row of chunks.  Documents with equal fingerprints are then compared chunk by
chunk, and only equal texts form a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.hashing import as_bytes
from panelforge.llm.storage import stored

PRIME = (1 << 31) - 1
BASES = (1_048_583, 536_870_923)
# 4096 products of a byte and a 31-bit power stay below 2**53, so float sums are exact.
CHUNK = 4096
ROW_OF_CHUNKS = 256


def _weights(base: int) -> np.ndarray:
    out = [1]
    for _ in range(CHUNK - 1):
        out.append(out[-1] * base % PRIME)
    return np.array(out[::-1], np.float64)


_CASES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WEIGHTS = np.stack([_weights(b) for b in BASES], axis=1)
_CHUNK_SHIFTS = [pow(b, CHUNK, PRIME) for b in BASES]


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """Fingerprint of two texts in a row from the fingerprints of both and the second's length."""
    return tuple((x * pow(b, right_length, PRIME) + y) % PRIME for b, x, y in zip(BASES, left, right))


def fingerprint(text: bytes) -> tuple[int, int]:
    """Polynomial fingerprint of ``text`` at both bases."""
    whole = len(text) // CHUNK * CHUNK
    one, two = 0, 0
    for at in range(0, whole, CHUNK * ROW_OF_CHUNKS):
        part = np.frombuffer(text, np.uint8, min(whole - at, CHUNK * ROW_OF_CHUNKS), at)
        for x, y in (part.reshape(-1, CHUNK).astype(np.float64) @ _WEIGHTS).astype(np.int64).tolist():
            one = (one * _CHUNK_SHIFTS[0] + x) % PRIME
            two = (two * _CHUNK_SHIFTS[1] + y) % PRIME
    rest = len(text) - whole
    if not rest:
        return one, two
    x, y = (np.frombuffer(text, np.uint8, rest, whole) @ _WEIGHTS[CHUNK - rest :]).astype(np.int64).tolist()
    return combine((one, two), (x % PRIME, y % PRIME), rest)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, prints, digests = [], [], []
        for text in as_bytes(batch.column(1)):
            text = text.lower()
            one, two = fingerprint(text)
            lengths.append(len(text))
            prints.append(one << 31 | two)
            digests.append(hashlib.sha256(text).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(lengths, pa.int64()), pa.array(prints, pa.int64()),
             pa.array(digests, pa.string())], ["id", "length", "print", "sha256"])


def _differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids whose text differs from the text of their group's keeper."""
    for batch in batches:
        rows = zip(as_bytes(batch.column(1)), as_bytes(batch.column(2)))
        differs = [any(a[i : i + CHUNK].lower() != b[i : i + CHUNK].lower()
                       for i in range(0, max(len(a), len(b)), CHUNK)) for a, b in rows]
        yield batch.select([0]).filter(pa.array(differs, pa.bool_()))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, sha256, text)``: rows that repeat an id are told apart by the hash of their lower-cased text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.sha2(F.translate(text, *_CASES), 256).alias("sha256"),
                       text.alias("text"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose texts are equal up to the case of A-Z.

    Returns one row per row of ``docs``: the id, ``keep_id`` (largest id of its group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text in UTF-8).  A missing
    text counts as empty, so missing and empty texts form one group.  Of a row that is stored several
    times one is kept; rows with the same id but other texts are documents of their own.  An empty table
    gives an empty result; other columns are not read.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = stored(own.mapInArrow(_fingerprints, "id long, length long, print long, sha256 string")
                    .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    same, keeper = ["print", "length"], F.max(F.struct("id", "row", "sha256")).alias("keep")
    groups = prints.groupBy(*same).agg(keeper, F.count("*").alias("group_size"))
    grouped = stored(prints.join(groups, same), "groups")

    # Only members of groups of two or more need their texts.
    members = grouped.where("group_size > 1 and row != keep.row").select("id", "sha256", "keep")
    texts = _texts(docs, id_col, text_col)
    kept_texts = texts.select(F.col("id").alias("keep_id"), F.col("sha256").alias("keep_sha256"), F.col("text").alias("kept_text"))
    differing = stored(
        members.select("id", "sha256", F.col("keep.id").alias("keep_id"), F.col("keep.sha256").alias("keep_sha256")).distinct()
        .join(texts, ["id", "sha256"]).join(kept_texts, ["keep_id", "keep_sha256"])
        .select("id", "text", "kept_text").mapInArrow(_differing, "id long"), "differing")
    if not differing.isEmpty():
        grouped = _regrouped(texts, grouped, differing)
    return grouped.select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
                          (F.col("row") == F.col("keep.row")).alias("kept"), F.col("sha256").alias("text_sha256"))


def _regrouped(texts: DataFrame, grouped: DataFrame, differing: DataFrame) -> DataFrame:
    """Groups again, by the text itself, the fingerprint groups that hold different texts."""
    mixed = grouped.join(differing, "id").select("print", "length").distinct()
    again = grouped.join(mixed, ["print", "length"], "left_semi").drop("keep", "group_size")
    lower = texts.join(again, ["id", "sha256"], "left_semi").dropDuplicates(["id", "sha256"]).withColumn(
        "text", F.translate("text", *_CASES))
    whole = again.join(lower, ["id", "sha256"])
    by_text = whole.groupBy("text").agg(F.max(F.struct("id", "row", "sha256")).alias("keep"), F.count("*").alias("group_size"))
    right = whole.join(by_text, "text").select(*grouped.columns)
    return grouped.join(mixed, ["print", "length"], "left_anti").select(*grouped.columns).unionByName(right)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, that of the largest id.

    Missing and empty texts are one group; of a row that is stored several times one stays.
    """
    found = stored(exact_duplicates(docs, id_col, text_col), "duplicates").select(
        F.col(id_col).alias("id"), F.col("text_sha256").alias("sha256"), "keep_id", "kept")
    text = F.coalesce(F.col("doc")[text_col].cast("string"), F.lit(""))
    own = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col("doc")[id_col].cast("long").alias("id"), F.sha2(F.translate(text, *_CASES), 256).alias("sha256"))
    same = ["id", "sha256"]
    left = own.join(found.where("id != keep_id").select(*same), same, "left_anti")
    repeated = found.where("id = keep_id and not kept").select(*same)
    if not repeated.isEmpty():
        left = left.join(repeated, same, "left_anti").unionByName(
            left.join(repeated, same, "left_semi").dropDuplicates(same))
    return left.select("doc.*")
