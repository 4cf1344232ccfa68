"""Exact and near duplicates against brute force, on texts that the tests build."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from panelforge.llm import exact_dedup, near_dedup
from panelforge.llm.components import connected_components
from panelforge.llm.hashing import PIECE_BYTES, shingles, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingle_set(text):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_docs(seed=3):
    """Families of edited copies, some close to the threshold, among unrelated texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    docs = [None, "", " \t\n", "One", "one", "two words", "Two  Words", "a b c d e", "A b c d e"]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([6, 12, 60, 150, 400]))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 20))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append(" ".join(copy))
    docs.append("ÀÉ " * 3)
    docs.append("x" * (PIECE_BYTES + 10) + " tail")
    return [(i * 7 % 1009, t) for i, t in enumerate(docs)]


def brute_components(docs):
    sets = {i: shingle_set(t) for i, t in docs}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


@pytest.mark.parametrize("seed", [3, 4])
def test_near_duplicates_match_brute_force(spark, seed):
    docs = made_up_docs(seed)
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, component_id int")
    got = {r[0]: tuple(r)[1:] for r in near_dedup.near_duplicates(df).collect()}
    assert got == brute_components(docs)


def edited(words, edits, rng):
    out = list(words)
    for i in rng.sample(range(len(out)), edits):
        out[i] = f"x{rng.random()}"
    return out


def test_similar_documents_meet_beside_others_in_all_their_buckets(spark):
    """Each bucket of the two similar documents also holds a smaller id that is similar to neither."""
    rng = random.Random(5)
    left = [f"w{i}" for i in range(400)]
    docs = [(i, " ".join(edited(left, 20, rng))) for i in range(100)]
    docs += [(100, " ".join(left)), (101, " ".join(edited(left, 8, rng)))]
    want = brute_components(docs)
    assert want[101][1] == 100 and len({root for _, root, _ in want.values()}) == 101
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in near_dedup.near_duplicates(df).collect()} == want


def test_blocks_of_a_bucket_bring_all_pairs_of_components_together(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    groups = spark.createDataFrame([(i, 50, 7, 0 if i < 30 else i) for i in range(60)],
                                   "id long, n long, key long, component long")
    cells = {}
    for r in near_dedup._cells(groups, near_dedup._unsettled(groups)).collect():
        cells.setdefault(r.cell, []).append(r)
    met = {(a.id, b.id) for c in cells.values() for a in c if a.probe for b in c}
    assert len(cells) > 1 and met >= {(a, b) for a in range(30, 60) for b in range(60)}


def test_pages_of_one_template_are_compared_by_their_rare_shingles(spark, monkeypatch):
    """Similar pages are found among many that share only the template, whose texts are not copied around."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 5000)
    copied = []
    stored = near_dedup.stored
    monkeypatch.setattr(near_dedup, "stored", lambda df, name: copied.append((name, stored(df, name))) or copied[-1][1])
    rng = random.Random(8)
    template = [f"t{i}" for i in range(210)]
    pages = [template + [f"p{n}-{i}" for i in range(90)] for n in range(150)]
    pages += [edited(pages[n], n % 12, rng) for n in range(0, 150, 10)]
    docs = [(i, " ".join(p)) for i, p in enumerate(pages)]
    rng.shuffle(docs)
    want = brute_components(docs)
    assert 150 <= len({root for _, root, _ in want.values()}) < 165
    got = near_dedup.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    tables = dict(copied)
    assert "rare-shingles" in tables and tables["cells"].count() < 2 * len(docs)


def test_near_duplicates_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.near_duplicates(empty).collect() == []


def test_dropping_near_duplicates_keeps_columns(spark):
    text = " ".join(map(str, range(50)))
    df = spark.createDataFrame([(1, text, "x"), (2, text + " more", "y"), (3, None, "z")],
                               "doc_id long, text string, id string")
    assert [tuple(r)[::2] for r in near_dedup.drop_near_duplicates(df).orderBy("doc_id").collect()] == [
        (1, "x"), (3, "z")]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 2)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {**{i: 10 for i in range(10, 61)}, 2: 2, 3: 2}


def test_word_hashes_do_not_depend_on_grouping():
    texts = [t.encode() for _, t in made_up_docs() if t]
    apart = [next(word_hashes([t])) for t in texts]
    assert all(np.array_equal(a, b) for a, b in zip(apart, word_hashes(texts), strict=True))
    assert [len(a) for a in apart] == [len(WORD.findall(t.decode())) for t in texts]
    long = b"some words here " * 40_000
    tile = next(word_hashes([b"some words here"]))
    assert np.array_equal(next(word_hashes([long])), np.tile(tile, 40_000))
    assert len(shingles(tile, 5)) == 1 and len(shingles(np.tile(tile, 2), 5)) == 2


def test_fingerprints_compose():
    rng = random.Random(1)
    for n in (0, 1, 4095, 4096, 4097, 3_000_000):
        text = rng.randbytes(n)
        cut = rng.randint(0, n)
        left, right = text[:cut], text[cut:]
        assert exact_dedup.combine(exact_dedup.fingerprint(left), exact_dedup.fingerprint(right),
                                   len(right)) == exact_dedup.fingerprint(text)
    text = b"any text"
    value = 0
    for c in text:
        value = (value * exact_dedup.BASES[0] + c) % exact_dedup.PRIME
    assert exact_dedup.fingerprint(text)[0] == value


def brute_groups(docs):
    groups = {}
    for i, t in docs:
        groups.setdefault(lower(t), []).append(i)
    return {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}


def exact_docs():
    texts = [None, "", "a", "A", "É", "é", "b " * 9000, "B " * 9000, "b " * 8999 + "c ", " a"]
    return [(i, t) for i, t in enumerate(texts)]


def test_exact_duplicates_match_brute_force(spark):
    df = spark.createDataFrame([(*d, "k") for d in exact_docs()], "doc_id long, text string, keep_id string")
    got = {r[0]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(df).collect()}
    assert got == brute_groups(exact_docs())
    assert exact_dedup.exact_duplicates(df.limit(0)).collect() == []


def test_repeated_rows_and_ids(spark):
    rows = [(1, "a", 0), (1, "a", 0), (1, "A", 0), (2, "b", 0), (2, "c", 0), (3, "c", 0), (4, None, 0), (4, None, 0), (5, "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, sha256 int")
    got = exact_dedup.exact_duplicates(df).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == 4
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == [
        (1, 1, 3), (1, 1, 3), (1, 1, 3), (2, 2, 1), (2, 3, 2), (3, 3, 2), (4, 5, 3), (4, 5, 3), (5, 5, 3)]
    left = exact_dedup.drop_exact_duplicates(df)
    assert left.columns == df.columns
    assert sorted((r.doc_id, (r.text or "").lower()) for r in left.collect()) == [(1, "a"), (2, "b"), (3, "c"), (5, "")]


def test_equal_fingerprints_of_different_texts_are_told_apart(spark):
    texts = exact_dedup._texts(spark.createDataFrame(exact_docs(), "id long, text string"), "id", "text")
    clash = texts.selectExpr("id", "1L print", "1L length", "sha256", "id row", "struct(9L id, 9L row, '' sha256) keep", "10L group_size")
    got = exact_dedup._regrouped(texts, clash, texts.select("id")).collect()
    assert {r.id: (r.keep.id, r.group_size) for r in got} == {
        i: v[:2] for i, v in brute_groups(exact_docs()).items()}
