"""The quality and language models: exact parts against plain versions, and held-out accuracy."""

import itertools
import os
import random
import string
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from panelforge.llm import jobs, language, quality
from panelforge.llm.hashing import word_hashes


def test_quality_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = quality.QualityModel.fresh(np.zeros(quality.FEATURES), np.ones(quality.FEATURES), 0.4)
    model.parts["out"] = rng.normal(size=quality.HIDDEN)
    passages, starts, labels = rng.normal(size=(9, quality.FEATURES)), np.array([0, 1, 5]), np.array([1.0, 0, 1])

    def loss():
        score = model.forward(passages, starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in model.gradients(passages, starts, labels).items():
        place = tuple(rng.integers(0, n) for n in np.shape(gradient))
        kept, ends = model.parts[name].copy(), []
        for step in (1e-5, -1e-5):
            model.parts[name] = kept.copy()
            model.parts[name][place] += step
            ends.append(loss())
        model.parts[name] = kept
        assert np.isclose((ends[0] - ends[1]) / 2e-5, gradient[place], atol=1e-6), name


def test_quality_without_labels():
    model = quality.fit([], np.zeros(0))
    assert model.forward(quality.encode(b"", np.zeros(0)), np.array([0]))["score"][0] == 0.5


def encoded(text):
    return quality.encode(text.encode(), next(word_hashes([text.encode()])))


def test_passages_count_words_and_letter_triples():
    text = "The cat sat on the mat; the cat slept."
    (row,) = encoded(text)
    words = Counter(int(next(word_hashes([w.encode()]))[0]) % quality.SLOTS for w in text.split())
    low = text.lower().encode()
    triples = Counter(int(quality.triple_slots(low[i : i + 3])[0]) for i in range(len(low) - 2))
    for counts, at in ((words, 68), (triples, 68 + quality.SLOTS)):
        want = [np.sqrt(counts[i] / counts.total()) for i in range(quality.SLOTS)]
        assert np.allclose(row[at : at + quality.SLOTS], want)


def test_prose_and_random_letters_score_differently(spark):
    """Both kinds of text, made up for the test, have the same lengths of words."""
    rng = random.Random(2)
    common = "the of and to in is that for was with as on be at by this had not are but from or have an they".split()
    prose = [" ".join(rng.choices(common, k=60)) for _ in range(120)]
    noise = ["".join(c if c == " " else rng.choice(string.ascii_lowercase) for c in t) for t in prose]
    rows = [(i, t, i % 2) for i, t in enumerate(t for pair in zip(noise, prose) for t in pair)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    model = quality.train_quality(docs.where("doc_id < 160"), docs.selectExpr("doc_id", "score quality"))
    got = quality.score_quality(docs.where("doc_id >= 160"), model).collect()
    assert len(got) == 80 and all(r.predicted == r.doc_id % 2 for r in got)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and {r.score for r in kept.where("doc_id >= 160").collect()} == {1}


def test_quality_of_odd_texts(spark):
    model = quality.QualityModel.fresh(np.zeros(quality.FEATURES), np.ones(quality.FEATURES), 0.4)
    model.parts["out"] = np.linspace(-1, 1, quality.HIDDEN)
    texts = [None, "", " \n", "a", "ab", "word " * 200_000, "x" * 1_000_000, "same", "same"]
    docs = spark.createDataFrame([(min(i, 7), t, "k") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    got = [r.score for r in quality.score_quality(docs, model).orderBy("doc_id").collect()]
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got)
    assert got[0] == got[1] == got[2] and got[7] == got[8]
    assert quality.score_quality(docs.limit(0), model).collect() == []


def test_held_out_quality(spark, sf_mid):
    rows = jobs.document_quality(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id")
    held = rows.where("held_out and quality is not null").collect()
    assert len(held) > 50 and np.mean([r.predicted == r.quality for r in held]) > 0.95


def all_cuts(word):
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(word)]
        yield [word[a:b] for a, b in itertools.pairwise(at)]


def test_word_scores_sum_all_segmentations():
    texts = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"\xc3", b"\xa9", b"\xc3\xa9"]
    pieces = language.Pieces.of(set(texts))
    probs = np.random.default_rng(2).uniform(size=(len(texts), 2))
    model = language.LanguageModel(pieces, ["x", "y"], np.concatenate([probs, np.zeros((1, 2))]))
    place = {t: int(np.searchsorted(pieces.keys, np.uint64(language._piece_key(t)))) for t in texts}
    words = ["a", "abc", "cabbc", "aéb", "abc" * 3]
    for word, score in zip(words, model.word_scores(words)):
        cuts = [c for c in all_cuts(word.encode()) if all(p in place for p in c)]
        assert np.allclose(np.exp(score), sum(np.prod([probs[place[p]] for p in c], axis=0) for c in cuts))
    counts = np.array([[2.0, 1.0]])
    uses = language.expected_counts(model, ["abc"], counts)
    cuts = [c for c in all_cuts(b"abc") if all(p in place for p in c)]
    chance = np.array([np.prod([probs[place[p]] for p in c], axis=0) for c in cuts])
    chance /= chance.sum(axis=0)
    want = sum(p * ("ab".encode() in c) for c, p in zip(cuts, chance))
    assert np.allclose(uses[place[b"ab"]], counts[0] * want)


def test_long_words_and_pieces_are_scored_whole():
    piece = "straße".encode() * 5
    pieces = language.Pieces.of({bytes([i]) for i in range(1, 256)} | {piece})
    probs = np.full((len(pieces) + 1, 2), 1e-6)
    probs[np.searchsorted(pieces.keys, np.uint64(language._piece_key(piece))), 0] = 0.5
    probs[-1] = 0
    model = language.LanguageModel(pieces, ["x", "y"], probs)
    word = "a" + "straße" * 30
    assert np.allclose(model.word_scores([word]), [[np.log(1e-6) + 6 * np.log(0.5), 7 * np.log(1e-6)]])


def test_letters_carry_their_signs():
    assert language._LETTERS.findall("हिन्दी ½²① x1é_ e\u0301a") == ["हिन्दी", "x", "é", "e\u0301a"]


def test_held_out_languages(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    held = jobs.document_languages(spark, sf_mid).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert len(held) > 50 and np.mean([r.lang_pred == r.lang for r in held]) > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 ½²① !?", "en"), (3, "the " * 9, "en"), (4, "é" * 90_000, None)],
                                 "doc_id long, text string, lang string")
    model = language.train_languages(docs, language.read_pieces())
    got = [tuple(r) for r in language.identify_languages(docs, model).orderBy("doc_id").collect()]
    assert got == [(1, "und", 0.0), (2, "und", 0.0), (3, "en", 1.0), (4, "en", 1.0)]
    none = language.train_languages(docs.where(F.lit(False)), language.read_pieces())
    assert {r.lang_pred for r in language.identify_languages(docs, none).collect()} == {"und"}
