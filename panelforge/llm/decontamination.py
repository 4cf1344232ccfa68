"""Benchmark decontamination: a BM25 index of test items, searched with every training passage.

Test items are the indexed side, training passages the queries.  A passage of 128 words is taken
every 64 words, so that every run of up to 64 words lies whole in some passage; longer items are
indexed in parts of that length.  Postings are kept in blocks of neighbouring parts with each block's
highest score.  As in block-max WAND, those maxima are summed over a passage's terms first, and only
blocks where the sum can reach the threshold are scored.  Each part has its own threshold: the least
score that it keeps when as many of its shingles are gone as a leak may lack, even if its rarest words
went with them.  All parts that reach it are retrieved.  An item found this way counts as leaked if most word
shingles of its question, and of its answer if it has one, are in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.hashing import as_bytes, shingles, word_hashes

PART_WORDS = 64
PASSAGE_WORDS = 2 * PART_WORDS
SHINGLE_WORDS = 5
OVERLAP = 0.75
PARTS_PER_BLOCK = 8
PASSAGES_AT_ONCE = 256
K1, B = 1.2, 0.75
ROUNDING = 1e-9
# Test items are indexed and shipped to the tasks in sets of at most about this size.
ITEMS_PER_INDEX = 20_000


class ItemIndex:
    """Inverted index of the parts of test items ``(id, question, answer)``."""

    def __init__(self, items: list[tuple[object, str | None, str | None]]) -> None:
        self.ids = [i for i, _, _ in items]
        texts = [[(t or "").encode() for t in row[1:]] for row in items]
        questions = list(word_hashes([t[0] for t in texts], letters_only=True))
        answers = list(word_hashes([t[1] for t in texts], letters_only=True))
        self.checks = [[_needed(w) for w in both if len(w)] for both in zip(questions, answers)]
        # Shingles that begin in each part; where an item's last words begin none, its other parts decide.
        parts, self.item_of, starting = [], [], []
        for i, both in enumerate(zip(questions, answers)):
            words = np.concatenate(both)
            for at in range(0, len(words), PART_WORDS):
                parts.append(np.unique(words[at : at + PART_WORDS], return_counts=True))
                starting.append(max(0, min(PART_WORDS, len(words) - at - SHINGLE_WORDS + 1)) if at else
                                max(1, min(PART_WORDS, len(words) - SHINGLE_WORDS + 1)))
                self.item_of.append(i)
        lengths = np.array([n.sum() for _, n in parts])
        terms, spread = np.unique(np.concatenate([t for t, _ in parts]) if parts else np.zeros(0, np.uint64),
                                  return_counts=True)
        rarity = np.log(1 + (len(parts) - spread + 0.5) / (spread + 0.5))
        of, part_of, shares, self.need = [], [], [], np.ones(len(parts))
        for part, (words, n) in enumerate(parts):
            at = np.searchsorted(terms, words)
            scores = rarity[at] * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[part] / lengths.mean()))
            of.append(at)
            part_of.append(np.full(len(at), part))
            shares.append(scores / scores.sum())
            # Each missing word takes a shingle of its own with it, so no more words than shingles can be gone.
            gone = int((1 - OVERLAP) * starting[part])
            if starting[part]:
                self.need[part] = 1 - np.sort(shares[-1])[::-1][:gone].sum() - ROUNDING
        self.terms, self.n_parts = terms, len(parts)
        if not parts:
            return
        # Postings by term, then part; blocks are runs of them, and each term has a run of blocks.
        order = np.lexsort((np.concatenate(part_of), np.concatenate(of)))
        of, self.part, self.share = (np.concatenate(x)[order] for x in (of, part_of, shares))
        block = self.part // PARTS_PER_BLOCK
        first = np.flatnonzero(np.diff(of, prepend=-1) | np.diff(block, prepend=-1))
        self.block, self.block_most = block[first], np.maximum.reduceat(self.share, first)
        self.postings_of_block = np.append(first, len(of))
        self.least_need = np.minimum.reduceat(self.need, np.arange(0, len(parts), PARTS_PER_BLOCK))
        self.blocks_of_term = np.searchsorted(of[first], np.arange(len(terms) + 1))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[terms >> np.uint64(44)] = True

    def search(self, passages: np.ndarray, terms: np.ndarray, n_passages: int) -> tuple[np.ndarray, np.ndarray]:
        """Parts that reach their threshold in any passage, and their scores.

        ``passages`` and ``terms`` list each passage's distinct terms.
        """
        at, owner = _runs(self.blocks_of_term, terms)
        n_blocks = self.n_parts // PARTS_PER_BLOCK + 1
        place = passages[owner] * n_blocks + self.block[at]
        bound = np.bincount(place, weights=self.block_most[at], minlength=n_passages * n_blocks)
        able = bound[place] >= self.least_need[self.block[at]]
        if not able.any():
            return np.zeros(0, np.int64), np.zeros(0)
        postings, block_owner = _runs(self.postings_of_block, at[able])
        place = passages[owner[able][block_owner]] * self.n_parts + self.part[postings]
        kinds, which = np.unique(place, return_inverse=True)
        scores = np.bincount(which, weights=self.share[postings])
        reached = scores >= self.need[kinds % self.n_parts]
        return kinds[reached] % self.n_parts, scores[reached]

    def leaks(self, words: np.ndarray) -> list[tuple[object, float, float]]:
        """``(item id, score share, overlap)`` of every item that the document leaks."""
        where = np.flatnonzero(self.maybe[words >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.terms, words[where]), len(self.terms) - 1)
        known = self.terms[at] == words[where]
        where, terms = where[known] // PART_WORDS, at[known]
        best: dict[int, float] = {}
        for low in range(0, len(words) // PART_WORDS + 1, PASSAGES_AT_ONCE):
            # A passage holds the words of two neighbouring stretches.
            a, b = np.searchsorted(where, (low, low + PASSAGES_AT_ONCE + 1))
            near, own = where[a:b] - low, terms[a:b]
            pairs = np.concatenate([near * len(self.terms) + own, (near - 1) * len(self.terms) + own])
            pairs = np.unique(pairs[pairs >= 0])
            for part, score in zip(*self.search(*divmod(pairs, len(self.terms)), PASSAGES_AT_ONCE + 1)):
                item = self.item_of[part]
                best[item] = max(float(score), best.get(item, 0.0))
        found = []
        sets: dict[int, np.ndarray] = {}
        for item, score in sorted(best.items()):
            shares = []
            for width, needed in self.checks[item]:
                if width not in sets:
                    sets[width] = shingles(words, width) if len(words) >= width else words[:0]
                shares.append(float(np.isin(needed, sets[width]).mean()))
            if min(shares) >= OVERLAP:
                found.append((self.ids[item], score, min(shares)))
        return found


def _runs(bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All indexes of the chosen runs, run k being ``bounds[k]`` to ``bounds[k + 1]``, and for each
    index the position in ``chosen`` that it comes from."""
    sizes = bounds[chosen + 1] - bounds[chosen]
    owner = np.repeat(np.arange(len(chosen)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - bounds[chosen], sizes), owner


def _needed(words: np.ndarray) -> tuple[int, np.ndarray]:
    """Shingle width and distinct shingles; a text shorter than a shingle is one, whole."""
    width = min(SHINGLE_WORDS, len(words))
    return width, np.unique(shingles(words, width))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", question_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Test items leaked into each document: ``(id, item_id, score, overlap)``, one row per leak.

    ``score`` is the best passage's share of the item's own score, ``overlap`` the smaller share of
    question and answer shingles found in the document.  Items without any word are never found,
    and neither is anything in a missing or empty text.  Repeated documents have repeated leaks.
    Items are indexed in sets of bounded size, each of which is searched with all documents.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    out = own.where("false").select("id", F.lit(None).cast("string").alias("item"),
                                     F.lit(0.0).alias("score"), F.lit(0.0).alias("overlap"))
    for index in _indexes(items, item_col, question_col, answer_col):
        out = out.unionByName(own.mapInArrow(_search(index), "id long, item string, score double, overlap double"))
    return out.select(F.col("id").alias(id_col), F.col("item").cast(items.schema[item_col].dataType).alias("item_id"),
                      "score", "overlap")


def _indexes(items: DataFrame, item_col: str, question_col: str, answer_col: str | None) -> Iterator[ItemIndex]:
    """Indexes over all items, each over a set of bounded size."""
    picked = items.select(F.col(item_col).cast("string").alias("item"), F.col(question_col).cast("string").alias("q"),
                          (F.col(answer_col) if answer_col else F.lit(None)).cast("string").alias("a"))
    sets = -(-picked.count() // ITEMS_PER_INDEX)
    for k in range(sets):
        rows = picked.where(F.pmod(F.xxhash64("item", "q"), F.lit(sets)) == k).collect()
        index = ItemIndex(sorted(map(tuple, rows), key=repr))
        if len(index.terms):
            yield index


def _search(index: ItemIndex):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *leak) for doc, words in zip(
                batch.column(0).to_pylist(), word_hashes(as_bytes(batch.column(1)), letters_only=True))
                for leak in index.leaks(words)]
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.float64())],
                ["id", "item", "score", "overlap"])

    return searched


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      question_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """``docs`` without the documents that leak a test item."""
    place = docs.columns.index(text_col)
    for index in _indexes(items, item_col, question_col, answer_col):

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = word_hashes(as_bytes(batch.column(place)), letters_only=True)
                yield batch.filter(pa.array([not index.leaks(w) for w in words], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
