"""Ranked lexical search: the best documents for each query by BM25 scores in whole numbers.

Documents are read twice.  The first pass keeps, of every document, its length and how often each query
term occurs in it, and from that come the statistics of the whole collection.  The second pass scores
term at a time, a block of documents after the other.  A query's rarest term comes first, and each
document that holds a term gets an accumulator.  Once all remaining terms together are worth less than
the k-th best partial score, a new document could not reach the top any more: no further accumulators
are made, and the remaining terms only update the existing ones, exactly.  The k-th best score carries over
from block to block, so most blocks need few accumulators.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.hashing import as_bytes, word_hashes
from panelforge.llm.storage import stored

TOP = 10
# Queries are searched in sets of about this size, which bounds what is sent to the tasks.
QUERIES_AT_ONCE = 10_000
SCALE = 1_000_000_000


class Queries:
    """Distinct terms of a set of queries, and each query's terms with their repeats."""

    def __init__(self, rows: list[tuple[object, list[str]]]) -> None:
        self.ids = [i for i, _ in rows]
        words = list(word_hashes(["\n".join(texts).encode() for _, texts in rows], letters_only=True))
        self.terms = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
        self.queries = [np.unique(np.searchsorted(self.terms, w), return_counts=True) for w in words]

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Query terms among a document's words, and how often each occurs."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.unique(at[self.terms[at] == words], return_counts=True)


def _postings(docs: DataFrame, queries: Queries) -> DataFrame:
    """``(id, n, terms, times)`` of every document with a term at all: its length, and its query terms."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, times = [], [], []
            for words in word_hashes(as_bytes(batch.column(1)), letters_only=True):
                found, n = queries.occurrences(words)
                lengths.append(len(words))
                terms.append(found.astype(np.int32))
                times.append(n.astype(np.int32))
            rows = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int32()))], ["id", "n", "terms", "times"])
            yield rows.filter(pa.array(np.array(lengths, np.int64) > 0))

    return stored(docs.mapInArrow(read, "id long, n long, terms array<int>, times array<int>"), "postings")


def _spread(postings: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    spread = np.zeros(n_terms, np.int64)
    for term, n in postings.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        spread[term] = n
    return spread


class Scorer:
    """Scores blocks of documents and remembers each query's best ones."""

    def __init__(self, queries: Queries, spread: np.ndarray, n_docs: int, all_words: int, top: int) -> None:
        self.n_docs, self.all_words, self.top = n_docs, all_words, top
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in spread.tolist()], np.int64)
        self.plans = []
        for terms, repeats in queries.queries:
            rarest = np.lexsort((terms, spread[terms]))
            self.plans.append((terms[rarest], (weight[terms] * repeats)[rarest]))
        self.best: list[list[tuple[int, int]]] = [[] for _ in self.plans]  # (-score, id), best first

    def block(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> None:
        """``terms`` and ``times`` of all documents in a row, ``sizes`` of them for each document."""
        damping = 8 * (25 + 75 * lengths * self.n_docs // self.all_words)
        doc = np.repeat(np.arange(len(ids)), sizes)
        value = SCALE * times // (1000 * times + damping[doc])
        order = np.argsort(terms, kind="stable")
        doc, value = doc[order], value[order]
        held, first = np.unique(terms[order], return_index=True)
        last = np.append(first[1:], len(order))
        highest = np.maximum.reduceat(value, first) if len(first) else first
        place = np.full(int(max(terms.max(initial=0), *(t.max(initial=0) for t, _ in self.plans))) + 1, -1)
        place[held] = np.arange(len(held))
        for query, (wanted, factors) in enumerate(self.plans):
            at = place[wanted]
            at, factors = at[at >= 0], factors[at >= 0]
            if len(at):
                scores = self._accumulated(query, doc, value, first[at], last[at], factors, highest[at] * factors, len(ids))
                self._keep(query, ids, scores)

    def _accumulated(self, query: int, doc: np.ndarray, value: np.ndarray, first: np.ndarray, last: np.ndarray,
                     factors: np.ndarray, most: np.ndarray, n: int) -> np.ndarray:
        known = self.best[query]
        floor = -known[-1][0] if len(known) == self.top else 0
        scores = np.zeros(n, np.int64)
        remaining = np.cumsum(most[::-1])[::-1].tolist()
        accepting = True
        for a, b, factor, left in zip(first.tolist(), last.tolist(), factors.tolist(), remaining):
            docs, add = doc[a:b], factor * value[a:b]
            accepting = accepting and left >= floor
            if not accepting:
                alive = scores[docs] > 0
                docs, add = docs[alive], add[alive]
            scores[docs] += add
            if accepting and len(docs) >= self.top:
                # The k-th best among some documents is never above the k-th best of all.
                floor = max(floor, int(np.partition(scores[docs], -self.top)[-self.top]))
        return scores

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        known = self.best[query]
        floor = -known[-1][0] if len(known) == self.top else 1
        able = np.flatnonzero(scores >= floor)
        if len(able) > self.top:
            able = able[np.lexsort((ids[able], -scores[able]))[: self.top]]
        self.best[query] = sorted(known + list(zip((-scores[able]).tolist(), ids[able].tolist())))[: self.top]


def _query_sets(items: DataFrame, item_col: str, text_col: str) -> Iterator[Queries]:
    rows = items.select(F.col(item_col).alias("item"), F.col(text_col).cast("string").alias("text")).groupBy("item").agg(
        F.sort_array(F.collect_set("text")).alias("texts"))
    sets = -(-rows.count() // QUERIES_AT_ONCE)
    for k in range(sets):
        picked = rows.where(F.pmod(F.xxhash64("item"), F.lit(sets)) == k).collect()
        yield Queries(sorted(map(tuple, picked), key=repr))


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", query_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` best documents of each query: ``(item_id, rank, doc_id, score)``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, A-Z as a-z.  A term that a
    query repeats counts as often.  Only scores above 0 count; equal scores go by ascending id.  Rows that
    share a query id are one query with the terms of their different texts.  A missing or empty text
    matches nothing, and repeated documents are ranked each.  Terms are told apart by 64-bit hashes.

    Every task returns at most ``top`` documents for a query, which one last window ranks.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = items.schema[item_col].dataType
    out = items.sparkSession.createDataFrame([], f"item long, id long, score long").withColumn(item_col, F.lit(None).cast(kind))
    for queries in _query_sets(items, item_col, query_col):
        postings = _postings(own, queries)
        n_docs, all_words = postings.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        names = items.sparkSession.createDataFrame(
            [(k, str(i) if i is not None else None) for k, i in enumerate(queries.ids)], "item long, name string")
        scorer = Scorer(queries, _spread(postings, len(queries.terms)), n_docs, all_words, top)
        found = postings.mapInArrow(_search(scorer), "item long, id long, score long")
        out = out.unionByName(found.join(F.broadcast(names), "item").select(
            "item", "id", "score", F.col("name").cast(kind).alias(item_col)))
    order = Window.partitionBy(item_col).orderBy(F.desc("score"), "id")
    return (out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col(item_col).alias("item_id"), "rank", F.col("id").alias("doc_id"), "score"))


def _search(scorer: Scorer):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, terms, times = batch.columns
            scorer.block(ids.to_numpy(), lengths.to_numpy(), terms.flatten().to_numpy(),
                         times.flatten().to_numpy().astype(np.int64), terms.value_lengths().to_numpy())
        rows = [(query, doc, -score) for query, best in enumerate(scorer.best) for score, doc in best]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "id", "score"])

    return search
