"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is encoded by its words
and letter triples, counted in hashed slots that each have a learned vector, by how kinds of characters
follow each other and by how often words repeat; gated attention learns which passages decide the label, and the weighted sum of the encodings gives the document's score.  Encoding and
scoring run on all documents in Spark; the small network is fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.hashing import as_bytes, word_hashes

PASSAGE_BYTES = 512
HIDDEN = 16
# The fit uses at most about this many labelled documents, drawn by a hash of their id.
MAX_LABELLED = 4000
# Of a longer document the fit sees this many passages, evenly spread.  With the limit above, the sample
# takes at most MAX_LABELLED * FITTED_PASSAGES * FEATURES * 4 bytes (about 150 MB) on the driver.
FITTED_PASSAGES = 16

_KINDS = np.full(256, 6, np.int64)  # other signs
_KINDS[ord("a") : ord("z") + 1] = 0
_KINDS[ord("A") : ord("Z") + 1] = 1
_KINDS[ord("0") : ord("9") + 1] = 2
_KINDS[[32, 9, 11, 12]] = 3
_KINDS[[10, 13]] = 4
_KINDS[[ord(c) for c in ".,;:'?-()"]] = 5
_KINDS[128:] = 7
# Words and letter triples are counted in this many slots each.
SLOTS = 256
FEATURES = 64 + 4 + 2 * SLOTS


def triple_slots(text: bytes) -> np.ndarray:
    """The slot of every three neighbouring bytes, A-Z counted as a-z."""
    codes = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    triples = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return (triples * np.uint32(2654435761) >> np.uint32(24)).astype(np.int64)


def encode(text: bytes, words: np.ndarray) -> np.ndarray:
    """One row per passage: shares of character-kind pairs, word repetition, length, shares of words and triples.

    Shares enter as square roots, which keeps frequent ones from drowning the others.
    """
    n = len(text)
    if n == 0 or len(words) == 0:
        return np.zeros((1, FEATURES), np.float32)
    passages = max(1, round(n / PASSAGE_BYTES))
    out = np.zeros((passages, FEATURES), np.float32)

    def shares(where: np.ndarray, slots: np.ndarray, width: int) -> np.ndarray:
        counts = np.bincount(where * width + slots, minlength=width * passages).reshape(-1, width)
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))

    kinds = _KINDS[np.frombuffer(text, np.uint8)]
    place = np.arange(n) * passages // n
    out[:, :64] = shares(place[1:], kinds[1:] * 8 + kinds[:-1], 64)
    # Words are spread over the passages evenly, which is close enough for counting them.
    where = np.arange(len(words)) * passages // len(words)
    counts = np.maximum(1, np.bincount(where, minlength=passages))
    for i, lag in enumerate((1, 2, 3)):
        same = words[lag:] == words[:-lag]
        out[:, 64 + i] = np.bincount(where[lag:], weights=same, minlength=passages) / counts
    out[:, 67] = np.log(n / passages / counts)
    out[:, 68 : 68 + SLOTS] = shares(where, (words % np.uint64(SLOTS)).astype(np.int64), SLOTS)
    if n > 2:
        out[:, 68 + SLOTS :] = shares(place[2:], triple_slots(text), SLOTS)
    return out


@dataclass
class QualityModel:
    """Parameters of the encoder, the gated attention and the output; see :meth:`forward`."""

    parts: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, mean: np.ndarray, spread: np.ndarray, prior: float, seed: int = 5) -> QualityModel:
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        return cls({"mean": mean, "spread": spread, "encode": small(FEATURES, HIDDEN), "shift": np.zeros(HIDDEN),
                    "content": small(HIDDEN, HIDDEN), "gate": small(HIDDEN, HIDDEN), "attend": small(HIDDEN),
                    "out": np.zeros(HIDDEN), "bias": np.array(np.log(prior / (1 - prior)))})

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All values of a pass over bags of passages; bag i begins at row ``starts[i]``."""
        p = self.parts
        x = (passages - p["mean"]) / p["spread"]
        h = np.tanh(x @ p["encode"] + p["shift"])
        content, gate = np.tanh(h @ p["content"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        energy = np.exp(np.clip((content * gate) @ p["attend"], -30, 30))
        bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(passages)]))
        weight = energy / np.add.reduceat(energy, starts)[bag]
        pooled = np.add.reduceat(h * weight[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(pooled @ p["out"] + p["bias"], -30, 30)))
        return {"x": x, "h": h, "content": content, "gate": gate, "bag": bag, "weight": weight,
                "pooled": pooled, "score": score}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log-loss with respect to every learned part."""
        p, v = self.parts, self.forward(passages, starts)
        d_logit = (v["score"] - labels) / len(labels)
        d_pooled = d_logit[:, None] * p["out"]
        along = (v["h"] * d_pooled[v["bag"]]).sum(axis=1)
        mean_along = np.add.reduceat(v["weight"] * along, starts)
        d_energy = v["weight"] * (along - mean_along[v["bag"]])
        d_mixed = d_energy[:, None] * p["attend"]
        d_content = d_mixed * v["gate"] * (1 - v["content"] ** 2)
        d_gate = d_mixed * v["content"] * v["gate"] * (1 - v["gate"])
        d_h = v["weight"][:, None] * d_pooled[v["bag"]] + d_content @ p["content"].T + d_gate @ p["gate"].T
        d_in = d_h * (1 - v["h"] ** 2)
        return {"encode": v["x"].T @ d_in, "shift": d_in.sum(axis=0), "content": v["h"].T @ d_content,
                "gate": v["h"].T @ d_gate, "attend": (v["content"] * v["gate"]).T @ d_energy,
                "out": v["pooled"].T @ d_logit, "bias": d_logit.sum()}


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 128, rate: float = 0.01,
        decay: float = 1e-4, seed: int = 5) -> QualityModel:
    """Fits the network by Adam on mini-batches of bags.

    Without labels every score is 0.5; with one class only, scores stay near that class.
    """
    if not bags:
        return QualityModel.fresh(np.zeros(FEATURES), np.ones(FEATURES), 0.5)
    every = np.concatenate(bags)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel.fresh(every.mean(axis=0), every.std(axis=0) + 0.02, prior, seed)
    rng = np.random.default_rng(seed)
    first, second, step = {}, {}, 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = [bags[i] for i in order[at : at + batch]]
            starts = np.cumsum([0, *map(len, chosen)])[:-1]
            step += 1
            for k, g in model.gradients(np.concatenate(chosen), starts, labels[order[at : at + batch]]).items():
                g = g + decay * model.parts[k]
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.999 * second.get(k, 0) + 0.001 * g * g
                model.parts[k] = model.parts[k] - rate * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def _spread(passages: np.ndarray) -> np.ndarray:
    """At most FITTED_PASSAGES of the passages, at even distances."""
    n = len(passages)
    return passages if n <= FITTED_PASSAGES else passages[np.arange(FITTED_PASSAGES) * n // FITTED_PASSAGES]


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_bytes(batch.column(2))
        bags = [_spread(encode(t, w)).astype("<f4").tobytes() for t, w in zip(texts, word_hashes(texts))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bags, pa.binary())],
                                         ["id", "label", "bag"])


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """A model fitted on labelled documents; the text is its only input.

    At most about ``max_labelled`` labelled documents are used, drawn evenly by a hash of the id, and
    ``FITTED_PASSAGES`` passages of each, so their ids may be broadcast and their encodings fit the
    driver at any corpus size and length of text.  Documents without a label are not used; without
    any labelled document every score is 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    share = max_labelled / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("id", F.lit("labels")), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(F.broadcast(drawn), "id").select("id", "label", "text")
            .mapInArrow(_encoded, "id long, label double, bag binary").collect())
    rows.sort(key=lambda r: (r.id, r.label))
    bags = [np.frombuffer(r.bag, "<f4").reshape(-1, FEATURES) for r in rows]
    return fit(bags, np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, predicted)`` for every document: the probability of label 1, and 1 from 0.5.

    The whole text is read.  Missing, empty and blank texts share one score, that of an all-zero
    passage.  Repeated rows are scored alike; an empty table gives an empty result.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = np.zeros(1, np.int64)
        for batch in batches:
            texts = as_bytes(batch.column(1))
            scores = [float(model.forward(encode(t, w), one)["score"][0]) for t, w in zip(texts, word_hashes(texts))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return own.mapInArrow(scored, "id long, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that the model scores below 0.5, all columns as they were.

    Missing and empty texts are judged as in :func:`score_quality`, and repeated rows alike.
    """
    columns = docs.columns

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = np.zeros(1, np.int64)
        for batch in batches:
            texts = as_bytes(batch.column(columns.index(text_col)))
            yield batch.filter(pa.array(
                [bool(model.forward(encode(t, w), one)["score"][0] >= 0.5) for t, w in zip(texts, word_hashes(texts))],
                pa.bool_()))

    return docs.mapInArrow(good, docs.schema)
