"""Licence texts in documents: MinHash bands over overlapping windows, then exact containment.

A document's words are read in windows about as long as each licence template, overlapping so closely
that a template which occurs anywhere fills at least four fifths of some window.  Each band keeps the
smallest hash of the window's word shingles under its own scrambling; a template with the same smallest
hash in any band is retrieved.  Its shingles are then looked for one by one in the window, and it counts
as present if at least 0.75 of them are there.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.hashing import as_bytes, mix, shingles, word_hashes
from panelforge.llm.license_texts import TEMPLATES

SHINGLE_WORDS = 5
CONTAINED = 0.75
# A window is at most 1.25 times as long as its template.  One of which 0.75 is in a window has similarity
# of at least 0.5 with it, so that all 16 bands miss it with probability 0.5**16 = 2e-5; a complete one is
# missed with 0.2**16 = 7e-12.
BANDS = 16
# Longer texts are read in stretches of this many words, overlapping by the longest window.
STRETCH = 1 << 15
_FACTORS = mix(np.arange(900, 900 + BANDS, dtype=np.uint64)) | np.uint64(1)
_EVERY_BAND = np.arange(BANDS)[:, None]


class LicenseIndex:
    """Templates by window size, with their shingle sets and band minima.

    A window is ``blocks`` neighbouring blocks of ``block`` shingles, a power of two of at most an eighth
    of the template; one starts at every block.  Many templates share each of the few sizes.
    """

    def __init__(self, templates: Mapping[str, str]) -> None:
        texts = {name: shingles(w, SHINGLE_WORDS) for name, w in
                 zip(templates, word_hashes([t.encode() for t in templates.values()], letters_only=True)) if len(w)}
        self.names = list(texts)
        self.sets = [np.unique(t) for t in texts.values()]
        # For each size, the templates by band and minimum, and which leading 16 bits those minima have.
        self.sizes: dict[int, dict[int, dict[tuple[int, int], list[int]]]] = {}
        for i, text in enumerate(texts.values()):
            block = 1 << max(0, len(text).bit_length() - 4)
            blocks = -(-(len(text) + block - 1) // block)
            minima = self.sizes.setdefault(block, {}).setdefault(blocks, {})
            for band, least in enumerate((self.sets[i][:, None] * _FACTORS).min(axis=0).tolist()):
                minima.setdefault((band, least), []).append(i)
        self.seen = {}
        for block, sizes in self.sizes.items():
            for blocks, minima in sizes.items():
                seen = self.seen[block, blocks] = np.zeros((BANDS, 1 << 16), bool)
                for band, least in minima:
                    seen[band, least >> 48] = True
        self.longest = max((block * blocks for block, blocks in self.seen), default=0)

    def find(self, words: np.ndarray) -> list[tuple[str, float, int, int]]:
        """``(licence, share of its shingles, first word, end word)`` in order of place.

        Windows of one template that overlap are one occurrence, the best of them.
        """
        text, retrieved = shingles(words, SHINGLE_WORDS), set()
        for low in range(0, len(text), STRETCH):
            retrieved |= self._retrieve(text[low : low + STRETCH + self.longest], low)
        out, last = [], {}
        for i, low, length in sorted(retrieved):
            window = text[low : low + length]
            hits = np.flatnonzero(np.isin(window, self.sets[i]))
            share = len(np.unique(window[hits])) / len(self.sets[i])
            if share < CONTAINED:
                continue
            new = (self.names[i], share, low + int(hits[0]), min(len(words), low + int(hits[-1]) + SHINGLE_WORDS))
            old = last.get(i)
            if old and new[2] < old[3]:
                last[i] = max(old, new, key=lambda m: m[1])
            else:
                out += [old] if old else []
                last[i] = new
        return sorted([*out, *last.values()], key=lambda m: (m[2], m[0]))

    def _retrieve(self, text: np.ndarray, offset: int) -> set[tuple[int, int, int]]:
        """``(template, first shingle of the window, its length)`` of all band matches."""
        # Each band's smallest scrambled hash of every block, then of every run of ``reach`` blocks.
        least, size, out = text * _FACTORS[:, None], 1, set()
        for block, sizes in sorted(self.sizes.items()):
            while size < block:
                least, size = np.minimum.reduceat(least, np.arange(0, least.shape[1], 2), axis=1), 2 * size
            run, reach = least, 1
            for blocks, minima in sorted(sizes.items()):
                while 2 * reach <= blocks:
                    run, reach = _joined(run, reach), 2 * reach
                window = _joined(run, blocks - reach)
                for band, at in np.argwhere(self.seen[block, blocks][_EVERY_BAND, window >> np.uint64(48)]).tolist():
                    out.update((i, offset + at * block, block * blocks)
                               for i in minima.get((band, int(window[band, at])), ()))
        return out


def _joined(run: np.ndarray, shift: int) -> np.ndarray:
    """Minima of every run together with the run that starts ``shift`` blocks later, if there is one."""
    if not 0 < shift < run.shape[1]:
        return run
    out = run.copy()
    np.minimum(run[:, :-shift], run[:, shift:], out=out[:, :-shift])
    return out


def read_templates(spark: SparkSession, folder: str) -> dict[str, str]:
    """Licence texts from a folder of text files, one licence a file, named after the file.

    The folder is a curated list, read whole to the driver; files without any word are left out.
    """
    files = spark.read.text(folder, wholetext=True).select(F.input_file_name().alias("path"), "value").collect()
    return {unquote(r.path.rsplit("/", 1)[-1]).removesuffix(".txt"): r.value for r in sorted(files) if r.value.strip()}


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licences stated in every whole text.

    Returns one row per row of ``docs``: the id, ``licenses`` (distinct names, sorted) and ``matches``
    (each occurrence with the share of the template's shingles found and its first and end word).
    Words are runs of letters, digits and non-ASCII characters, A-Z read as a-z.  Missing and empty
    texts have none.  Repeated rows are scanned alike; an empty table gives an empty result.
    ``templates`` are shipped to every task and are a curated list of at most a few thousand.
    """
    index = LicenseIndex(templates)
    kind = pa.struct([("license", pa.string()), ("contained", pa.float64()),
                      ("first_word", pa.int64()), ("end_word", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.find(w) for w in word_hashes(as_bytes(batch.column(1)), letters_only=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted({m[0] for m in f}) for f in found], pa.list_(pa.string())),
                 pa.array([[dict(zip(("license", "contained", "first_word", "end_word"), m)) for m in f]
                           for f in found], pa.list_(kind))], ["id", "licenses", "matches"])

    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return own.mapInArrow(
        scanned, "id long, licenses array<string>, "
                 "matches array<struct<license: string, contained: double, first_word: long, end_word: long>>"
    ).withColumnRenamed("id", id_col)
