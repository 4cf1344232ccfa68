"""Mixing sources to target weights by weighted fair queueing.

Every source has a target, its weighted share of the budget.  Its documents queue in shuffled
order, once per allowed repetition, and each gets a virtual finish time: the source's words up to
and including it, divided by the source's target.  Taking documents by finish time until the
budget is spent serves all sources at the pace of their targets.

No window spans a whole source or the whole table: running sums are taken inside buckets of
bounded size, and per-bucket totals supply the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[int], budget_share: float, repeats: int) -> DataFrame:
    """One row per source: ``rank``, ``source_size``, ``n_docs`` and ``target``.

    Sources in code-point order, the missing one last, take the weights in turn.  A target never
    exceeds ``repeats`` times its source's size; what it cannot take goes to the others by weight.
    The windows here hold one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = by_source.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("most", F.lit(repeats) * F.col("source_size"))

    # In order of how soon a source is full, the pace at which the rest would share what is left.
    whole = Window.partitionBy()
    fullness = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before = fullness.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullness.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * F.lit(budget_share) - F.coalesce(F.sum("most").over(before), F.lit(0))
    paced = ranked.withColumn("pace", left / F.sum("weight").over(onward))
    open_pace = F.when(F.col("pace") * F.col("weight") <= F.col("most"), F.col("pace"))
    return paced.withColumn("pace", F.max(open_pace).over(whole)).select(
        "source", "rank", "source_size", "n_docs",
        F.least(F.coalesce(F.col("pace") * F.col("weight"), F.col("most").cast("double")),
                F.col("most").cast("double")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[int] = (5, 2, 1), budget_share: float = 1.5, repeats: int = 2,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """How many words of each document the mix takes.

    ``budget_share`` times all words are taken in total, each document at most ``repeats`` times.
    Returns one row per row of ``docs``: the id, ``size`` (words), ``source_size``, ``target`` (of
    its source) and ``taken`` (words, repeats counted).  A missing text has no words; documents
    without a source form a source.  Documents of equal finish time go by id.  The order depends
    on ids only, so reruns agree.  An empty table gives an empty result.
    """
    sizes = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, budget_share, repeats), "targets")
    n_docs, budget = targets.agg(F.sum("n_docs"), F.sum("source_size") * F.lit(budget_share)).first()

    # The queue: shuffled by a hash of the id, in hash-range buckets of each source.
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    bucket = F.floor(F.col("place") * F.ceil(F.col("n_docs") / rows_per_bucket) / F.lit(1 << 40))
    queued = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source")
              .withColumn("place", place).withColumn("bucket", bucket))
    inner = Window.partitionBy("rank", "bucket").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("rank").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = queued.groupBy("rank", "bucket").agg(F.sum("size").alias("total")).select(
        "rank", "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    served = (queued.withColumn("words", F.sum("size").over(inner)).join(offsets, ["rank", "bucket"])
              .withColumn("words", F.col("words") + F.col("offset")))
    finish = [F.coalesce((F.col("words") + F.col("source_size") * i) / F.nullif("target", F.lit(0.0)), F.lit(0.0))
              for i in range(repeats)]
    served = stored(served.select("id", "size", "source_size", "target", F.array(*finish).alias("finish")), "queue")

    last = _last_taken(served, budget, max(1, (n_docs or 0) // rows_per_bucket))
    if last is None:
        taken = F.lit(repeats)
    else:
        time, doc = last
        in_time = [(F.col("finish")[i] < time) | ((F.col("finish")[i] == time) & (F.col("id") <= doc))
                   for i in range(repeats)]
        taken = sum((t.cast("long") for t in in_time), F.lit(0))
    return served.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         (F.col("size") * taken).alias("taken"))


def _last_taken(served: DataFrame, budget: float, pieces: int) -> tuple[float, int] | None:
    """Finish time and id of the last copy that fits the budget; None if all copies fit.

    Finish times are cut into ranges.  Totals per range show in which one the budget ends, and
    only the copies of that range are put in order.
    """
    copies = served.select("id", "size", F.explode("finish").alias("time")).withColumn(
        "range", F.floor(F.col("time") * pieces))
    totals = copies.groupBy("range").agg(F.sum("size").alias("total"))
    running = totals.withColumn("until", F.sum("total").over(Window.orderBy("range")))
    end = running.where(F.col("until") > F.lit(budget)).orderBy("range").first()
    if end is None:
        return None
    order = Window.partitionBy("range").orderBy("time", "id")
    inside = (copies.where(F.col("range") == end["range"])
              .withColumn("until", F.sum("size").over(order) + F.lit(end["until"] - end["total"])))
    last = inside.where(F.col("until") <= F.lit(budget)).orderBy(F.desc("time"), F.desc("id")).first()
    # Where not even the range's first copy fits, the range's start is the limit.
    return (last["time"], last["id"]) if last else (end["range"] / pieces, -(1 << 63))
