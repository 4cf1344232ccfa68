"""Language identification by unigram pieces, summed over all segmentations.

The pieces are the byte strings of a fixed public vocabulary, which holds every single byte, so every
word can be cut.  Each language has its own piece probabilities.  A word's probability in
a language is the sum over all ways to cut it into pieces, found by a forward pass; training
re-estimates the probabilities from expected piece counts.  Distinct words are scored once per task
and remembered within a bound.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.storage import stored

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Sums are brought back to 1 after so many bytes.  Training cuts words of more bytes.
UNIT_BYTES = 32
# Letters without a break beyond this many bytes are scored in units of this length.
LONGEST_WORD = 256
# Probabilities are fitted on about this many documents of each language, drawn by a hash.
DOCS_PER_LANGUAGE = 300
ROUNDS = 3
REMEMBERED_WORDS = 200_000
GROUP_CHARS = 1 << 20

# A word is a run of letters with their accents and vowel signs.
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _piece_key(piece: bytes) -> int:
    """64-bit hash of a piece."""
    key = 0
    for byte in piece:
        key = (key * int(_STEP) + byte + 1) % (1 << 64)
    return key


@dataclass(frozen=True)
class Pieces:
    """Sorted keys of all pieces, and the number of bytes of the longest."""

    keys: np.ndarray
    longest: int

    @classmethod
    def of(cls, texts: set[bytes]) -> Pieces:
        keys = np.array(sorted({_piece_key(t) for t in texts}), np.uint64)
        if len(keys) < len(texts):
            raise ValueError("two pieces of the vocabulary share a key")
        return cls(keys, max(map(len, texts)))

    def __len__(self) -> int:
        return len(self.keys)


def read_pieces(folder: str | None = None) -> Pieces:
    """The vocabulary's pieces of letters only, lower case, without word marks."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = {bytes([i]) for i in range(1, 256)}
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).strip()
            text = piece.decode("utf-8", "ignore")
            if text.encode() == piece and regex.fullmatch(r"[\p{L}\p{M}]+", text) and text == text.lower():
                pieces.add(piece)
    return Pieces.of(pieces)


def _ids(pieces: Pieces, words: np.ndarray) -> list[list[np.ndarray]]:
    """``ids[i][k]``: the piece from byte i of each word with k + 1 bytes, or -1."""
    n, width = words.shape
    out = []
    for i in range(width):
        key, row = np.zeros(n, np.uint64), []
        for k in range(min(pieces.longest, width - i)):
            key = key * _STEP + words[:, i + k] + np.uint64(1)
            at = np.minimum(np.searchsorted(pieces.keys, key), len(pieces) - 1)
            row.append(np.where(pieces.keys[at] == key, at, -1))
        out.append(row)
    return out


def _by_length(units: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Units of equal length as ``(positions, byte matrix)``."""
    lengths = np.array([len(u) for u in units])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer(b"".join([units[i] for i in at]), np.uint8).reshape(len(at), length)


def _forward(probs: np.ndarray, ids: list[list[np.ndarray]], n: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Probability of the first i bytes of each word, for i from 0, one column per language, and the logarithm
    of what the last sums were divided by on the way.

    ``probs`` ends with a row of zeros, which -1 selects.
    """
    sums = [np.ones((n, probs.shape[1]))] + [np.zeros((n, probs.shape[1])) for _ in ids]
    logs = np.zeros((n, probs.shape[1]))
    for i, row in enumerate(ids):
        if i and i % UNIT_BYTES == 0:
            # All that follows grows from these sums alone, so one factor fits them all.
            factor = sums[i].copy()
            logs += np.log(factor)
            for later in sums[i : i + len(ids[0]) + 1]:
                later /= factor
        for k, piece in enumerate(row):
            hit = np.flatnonzero(piece >= 0)
            if len(hit) == n:
                sums[i + k + 1] += sums[i] * probs[piece]
            elif len(hit):
                sums[i + k + 1][hit] += sums[i][hit] * probs[piece[hit]]
    return sums, logs


@dataclass
class LanguageModel:
    """Pieces, languages, and piece probabilities with one column per language."""

    pieces: Pieces
    languages: list[str]
    probs: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, all segmentations summed."""
        units, owner = [], []
        for i, word in enumerate(words):
            raw = word.encode("utf-8", "replace")
            for at in range(0, len(raw), LONGEST_WORD):
                units.append(raw[at : at + LONGEST_WORD])
                owner.append(i)
        logs = np.zeros((len(units), len(self.languages)))
        for at, matrix in _by_length(units):
            sums, divided = _forward(self.probs, _ids(self.pieces, matrix), len(at))
            logs[at] = np.log(sums[-1]) + divided
        out = np.zeros((len(words), len(self.languages)))
        np.add.at(out, owner, logs)
        return out


def expected_counts(model: LanguageModel, words: list[str], counts: np.ndarray) -> np.ndarray:
    """Expected uses of each piece by words with ``counts`` per language, over all segmentations."""
    out = np.zeros_like(model.probs)
    units, owner = [], []
    for i, word in enumerate(words):
        raw = word.encode("utf-8", "replace")
        units += [raw[at : at + UNIT_BYTES] for at in range(0, len(raw), UNIT_BYTES)]
        owner += [i] * (len(units) - len(owner))
    owner = np.array(owner)
    for at, matrix in _by_length(units):
        ids, n = _ids(model.pieces, matrix), len(at)
        front, _ = _forward(model.probs, ids, n)
        back = [np.zeros_like(front[0]) for _ in front]
        back[-1] += counts[owner[at]] / front[-1]
        for i in range(len(ids) - 1, -1, -1):
            for k, piece in enumerate(ids[i]):
                through = model.probs[piece] * back[i + k + 1]
                back[i] += through
                np.add.at(out, piece, front[i] * through)
    out[-1] = 0
    return out


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen.update((lang, w) for w in _LETTERS.findall((text or "").lower()))
        langs, words = zip(*seen) if seen else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())],
            ["lang", "word", "n"])


def train_languages(docs: DataFrame, pieces: Pieces, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id", docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Piece probabilities of every language in ``lang_col``.

    About ``docs_per_language`` whole documents of each language are drawn by a hash of their id.
    Spark counts their words and sums the expected piece counts; the driver holds one number per
    piece and language.
    """
    known = docs.where(F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    start = np.concatenate([np.full((len(pieces), len(languages)), 1 / len(pieces)), np.zeros((1, len(languages)))])
    model = LanguageModel(pieces, languages, start)
    if not languages:
        return model
    draw = F.pmod(F.xxhash64(id_col, F.lit("languages")), F.lit(1 << 30))
    limit = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, int(min(1.0, docs_per_language / n) * (1 << 30)))])[F.col(lang_col)]
    counts = stored(known.where(draw < limit).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
                    .mapInArrow(_word_counts, "lang string, word string, n long")
                    .groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")

    for _ in range(ROUNDS):
        def expected(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            column = {lang: i for i, lang in enumerate(model.languages)}
            total = np.zeros_like(model.probs)
            for batch in batches:
                n = np.zeros((batch.num_rows, len(column)))
                n[np.arange(batch.num_rows), [column[v] for v in batch.column(0).to_pylist()]] = batch.column(2).to_numpy()
                total += expected_counts(model, batch.column(1).to_pylist(), n)
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])],
                                             ["piece", "lang", "n"])

        sums = (counts.mapInArrow(expected, "piece long, lang long, n double")
                .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow())
        uses = np.full((len(pieces), len(languages)), 0.1)
        uses[sums["piece"].to_numpy(), sums["lang"].to_numpy()] += np.round(sums["n"].to_numpy(), 6)
        model = LanguageModel(pieces, languages, np.concatenate([uses / uses.sum(axis=0), np.zeros((1, len(languages)))]))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` for every document, from its whole text alone.

    ``score`` is the probability of the predicted language given the text, all languages being
    equally likely beforehand; ties go to the first language by name.  A text that is missing or
    has no letter is ``und`` with score 0, as is every text if no language was learned.  An empty
    table gives an empty result.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            langs, sure = [], []
            for texts in _groups(batch.column(1).to_pylist()):
                found = [_LETTERS.findall(t.lower()) if t else [] for t in texts]
                new = list({w for words in found for w in words if w not in known})
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known, scores = {}, scores[:0]
                    new = list({w for words in found for w in words})
                known.update(zip(new, range(len(known), len(known) + len(new))))
                scores = np.concatenate([scores, model.word_scores(new)]) if new else scores
                for words in found:
                    if not words or not model.languages:
                        langs.append("und")
                        sure.append(0.0)
                        continue
                    total = scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    best = int(total.argmax())
                    langs.append(model.languages[best])
                    sure.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(sure, pa.float64())],
                ["id", "lang_pred", "score"])

    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return own.mapInArrow(predicted, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def _groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Texts in order, in groups of about GROUP_CHARS characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group
