"""Near-duplicate documents by one-permutation MinHash, banded buckets and exact comparison.

Each document's set of word shingles is hashed once.  The hash range is cut into bins, the
smallest hash of each bin is the signature, and an empty bin borrows from a filled one along a
probe sequence that depends on the bin alone (optimal densification).  Documents that agree on
all rows of a band share a bucket.

Links are found on the full shingle sets in two steps.  First each member of a bucket is compared
with the bucket's centre, which joins most groups at the cost of one pair a member.  Then, in every
bucket that still holds several components, each member outside the largest one is compared with all
members of other components, so that no link between two documents that share a bucket is lost.

Pages of one template crowd buckets without being similar enough.  Of a crowded bucket, only documents
that share one of their rarest shingles are compared, which two similar documents always do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components
from panelforge.llm.hashing import as_bytes, mix, shingles, word_hashes
from panelforge.llm.storage import stored

SHINGLE_WORDS = 5
# Similarity of 0.75 as a ratio of whole numbers, so that the comparison is exact.
SIMILAR = (3, 4)
BANDS = 32
BAND_ROWS = 4
# Two documents of similarity 0.75 miss all 32 bands with probability (1 - 0.75**4)**32 = 5e-6.
BINS = BANDS * BAND_ROWS
# Members of a bucket are compared in blocks of about this many shingles, which bounds a task's memory.
BLOCK_SHINGLES = 1 << 19

_BIN_BITS = np.uint64(64 - BINS.bit_length() + 1)
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << _BIN_BITS
_PROBES = (mix(np.arange(64 * BINS, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(64, BINS)
_ROW_FACTORS = mix(np.arange(7, 7 + BAND_ROWS, dtype=np.uint64)) | np.uint64(1)


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest hash per bin of a sorted, non-empty set of hashes, empty bins densified."""
    at = np.minimum(np.searchsorted(found, _BIN_STARTS), len(found) - 1)
    least = found[at]
    filled = (least >> _BIN_BITS) == np.arange(BINS, dtype=np.uint64)
    if filled.all():
        return least
    out = least.copy()
    empty = np.flatnonzero(~filled)
    for probe in _PROBES:
        source = probe[empty]
        hit = filled[source]
        out[empty[hit]] = least[source[hit]]
        empty = empty[~hit]
        if not len(empty):
            return out
    sources = np.flatnonzero(filled)
    out[empty] = least[sources[empty % len(sources)]]
    return out


def band_keys(found: np.ndarray) -> np.ndarray:
    """One bucket key per band for a sorted, non-empty set of hashes."""
    rows = signature(found).reshape(BANDS, BAND_ROWS)
    return mix((rows * _ROW_FACTORS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, firsts, seconds, keys = [], [], [], []
        for words in word_hashes(as_bytes(batch.column(1))):
            found = np.unique(shingles(words, SHINGLE_WORDS))
            sizes.append(len(found))
            firsts.append(int(found.sum().view(np.int64)) if len(found) else 0)
            seconds.append(int(mix(found ^ np.uint64(0x5BF0)).sum().view(np.int64)) if len(found) else 0)
            keys.append(band_keys(found) if len(found) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(firsts, pa.int64()),
             pa.array(seconds, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["id", "n", "set_a", "set_b", "keys"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets reach the similarity."""
    for batch in batches:
        keep = []
        last, left = None, None
        rows = zip(as_bytes(batch.column(2)), word_hashes(as_bytes(batch.column(3))))
        for text, words in rows:
            if text != last:
                last, left = text, np.unique(shingles(next(word_hashes([text])), SHINGLE_WORDS))
            right = np.unique(shingles(words, SHINGLE_WORDS))
            common = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(SIMILAR[1] * common >= SIMILAR[0] * (len(left) + len(right) - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _candidates(buckets: DataFrame) -> DataFrame:
    """``(a, b)``: each bucket's centre, its smallest id, with every member that is near enough in size."""
    centres = buckets.groupBy("key").agg(F.min(F.struct("id", "n")).alias("c")).select(
        "key", F.col("c.id").alias("a"), F.col("c.n").alias("an"))
    near = (SIMILAR[1] * F.least("n", "an") >= SIMILAR[0] * F.greatest("n", "an"))
    return (buckets.join(centres, "key").where((F.col("id") != F.col("a")) & near)
            .select("a", F.col("id").alias("b")).distinct())


def _unsettled(groups: DataFrame) -> DataFrame:
    """``(key, largest, rows, columns)`` for every group of ``(id, n, key, component)`` left to compare.

    ``largest`` is the group's largest component.  The members outside it weigh ``rows`` blocks, all
    members ``columns`` blocks.  Groups of two need no more than one comparison and were settled by
    their centre where they are buckets; of groups with the same members one is enough.
    """
    parts = groups.groupBy("key", "component").agg(
        F.count("*").alias("members"), F.sum(F.col("n") + 100).alias("weight"),
        F.bit_xor(F.xxhash64("id")).alias("set_a"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("set_b"))
    blocks = lambda weight: F.ceil(weight / BLOCK_SHINGLES).cast("int")
    split = parts.groupBy("key").agg(
        F.count("*").alias("parts"), F.sum("members").alias("members"), F.sum("weight").alias("weight"),
        F.bit_xor("set_a").alias("set_a"), F.bit_xor("set_b").alias("set_b"),
        F.max(F.struct("weight", "component")).alias("top")).where("parts > 1")
    return split.groupBy("members", "set_a", "set_b").agg(F.min(F.struct(
        "key", F.col("top.component").alias("largest"), blocks(F.col("weight") - F.col("top.weight")).alias("rows"),
        blocks(F.col("weight")).alias("columns"), "members")).alias("s")).select("s.*")


def _cells(groups: DataFrame, split: DataFrame) -> DataFrame:
    """``(key, cell, id, component, probe)``: who is still to be compared with whom.

    In each cell all ``probe`` members, those outside the group's largest component, are compared
    with all members.  A group's probes are cut into ``rows`` blocks and its members into ``columns``
    blocks; every pair of blocks is a cell.
    """
    row, column = F.pmod(F.xxhash64("id", F.lit(2)), "rows"), F.pmod(F.xxhash64("id", F.lit(3)), "columns")
    as_member = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: r * F.col("columns") + column)
    as_probe = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: row * F.col("columns") + c)
    return (groups.join(split, "key").withColumn("probe", F.col("component") != F.col("largest"))
            .select("key", F.explode(F.when(F.col("probe"), F.array_union(as_member, as_probe)).otherwise(as_member))
                    .alias("cell"), "id", "component", "probe"))


def _all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, words in enumerate(word_hashes(as_bytes(batch.column(1)))):
            found = np.unique(shingles(words, SHINGLE_WORDS)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(batch.column(0)[i], len(found)), pa.repeat(len(found), len(found)), pa.array(found)],
                ["id", "n", "key"])


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """``(id, n, key)``: the shingles by which similar documents of ``texts(id, text)`` find each other.

    Two documents of similarity 0.75 share at least 0.75 of the shingles of either.  With shingles
    ordered from common to rare, the rarest one they share therefore comes after the first 0.75 of
    both, less one.  The shingles from there on are returned, without those that no other document has.
    """
    every = stored(texts.mapInArrow(_all_shingles, "id long, n long, key long"), "shingles")
    common = every.groupBy("key").agg(F.count("*").alias("documents")).where("documents > 1")
    order = Window.partitionBy("id").orderBy(F.desc("documents"), "key")
    return (every.join(common, "key").withColumn("rank", F.row_number().over(order))
            .where(SIMILAR[1] * F.col("rank") >= SIMILAR[0] * F.col("n")).select("id", "n", "key"))


def _comparisons(buckets: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """The cells of all buckets that hold several components.

    A bucket is crowded if its members outside the largest component fill more than one block: its
    cells would grow with the square of its members.  These meet by their rare shingles instead.
    """
    placed = lambda groups: groups.join(labels, "id", "left").select(
        "id", "n", "key", F.coalesce("component", "id").alias("component"))
    now = placed(buckets)
    split = stored(_unsettled(now).where("members > 2"), "unsettled")
    cells = _cells(now, split.where("rows = 1"))
    crowded = split.where("rows > 1")
    if crowded.isEmpty():
        return cells
    members = buckets.join(crowded, "key", "left_semi").select("id").distinct()
    rare = placed(stored(_rare_shingles(texts.join(members, "id", "left_semi")), "rare-shingles"))
    return cells.unionByName(_cells(rare, _unsettled(rare)))


def _joined(cell: pa.Table) -> pa.Table:
    """Links that join the components of a cell, one for each two components that become one."""
    ids, component = cell.column("id").to_numpy(), cell.column("component").to_numpy().copy()
    sets = [np.unique(shingles(words, SHINGLE_WORDS)) for words in word_hashes(as_bytes(cell.column("text")))]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(distinct), np.uint8)
    links = []
    for i in np.flatnonzero(cell.column("probe").to_numpy()):
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[own] = 0
        for j in np.flatnonzero(SIMILAR[1] * common >= SIMILAR[0] * (sizes[i] + sizes - common)):
            if component[i] != component[j]:
                links.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of each document under links of shingle-set similarity 0.75 or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest id reachable over links, the document included) and ``kept``
    (true for that smallest one).  A missing or blank text has no shingles and links with
    nothing; a text of fewer words than a shingle is one shingle.  Ids must be unique whole
    numbers.  An empty table gives an empty result; other columns are not read.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(own.mapInArrow(
        _sketches, "id long, n long, set_a long, set_b long, keys array<long>"), "sketches")

    # Equal sets are one node from here on: copies cost nothing further.
    same = ["n", "set_a", "set_b"]
    nodes = (sketches.where("n > 0").groupBy(*same)
             .agg(F.min("id").alias("id"), F.first("keys").alias("keys")))
    nodes = stored(nodes, "nodes")
    buckets = nodes.select("id", "n", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    buckets = stored(buckets.join(shared, "key", "left_semi"), "buckets")
    texts = stored(own.join(buckets.select("id").distinct(), "id", "left_semi"), "texts")

    pairs = stored(_candidates(buckets), "candidates")
    links = stored(
        pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_confirmed, "a long, b long"), "links")
    labels = connected_components(links)
    more = stored(stored(_comparisons(buckets, labels, texts), "cells").join(texts, "id").groupBy("key", "cell")
                  .applyInArrow(_joined, "a long, b long"), "links")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    nodes = nodes.join(labels, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    # A set's node has its smallest id, so a component's smallest node is its smallest document.
    return (sketches.drop("keys").join(nodes, same, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate component, that of the smallest id."""
    gone = near_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(id_col)
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
