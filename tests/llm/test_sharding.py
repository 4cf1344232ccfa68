"""Shards: sizes, whole groups, gapless slots and stable results, on rows made up for the test."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelforge.llm.sharding import shard_documents, write_shards


def shards_of(df, **options):
    rows = shard_documents(df, **options).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r.size == len((r.doc.text or "").encode()) + 1
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return rows, sizes


def test_sizes_groups_and_slots(spark):
    docs = [(i, f"é text {i % 4000} " + "w" * (i % 4000 % 97), 0) for i in range(6000)]
    docs += [(6000 + i, "one text that a third of all rows hold, more than a shard can take", 0) for i in range(3000)]
    docs += [(9000, None, 0), (9001, "", 0), (9002, "x" * 3000, 0), (7, docs[7][1], 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, size int")  # size: a column of the same name
    rows, sizes = shards_of(df.repartition(7), shards=8)
    mean = sum(sizes.values()) / 8
    assert len(rows) == len(docs) and len(sizes) == 8
    assert max(abs(s - mean) for s in sizes.values()) < 0.12 * mean
    held = defaultdict(set)
    for r in rows:
        held[r.doc.text].add(r.shard)
    assert all(len(s) == 1 for text, s in held.items() if not (text or "").startswith("one text"))
    again, _ = shards_of(df.repartition(3), shards=8)
    assert sorted(map(repr, rows)) == sorted(map(repr, again))


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "a"), (2, "a"), (3, "b" * 500)]])
def test_few_documents(spark, docs):
    rows, _ = shards_of(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(r.doc.doc_id for r in rows) == [d[0] for d in docs]


def test_written_shards_hold_all_documents(spark, tmp_path):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.col("id").cast("string"), 9).alias("text"))
    write_shards(docs, f"{tmp_path}/shards", shards=4)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert {r.shard for r in back.select("shard").distinct().collect()} == {0, 1, 2, 3}
    assert back.select("doc.*").exceptAll(docs).isEmpty() and back.count() == 500
