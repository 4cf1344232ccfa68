"""Licences and benchmark leaks against brute-force containment of word shingles."""

import random
import re

import numpy as np
import pytest

from panelforge.llm import decontamination, licenses
from panelforge.llm.hashing import word_hashes
from panelforge.llm.license_texts import TEMPLATES


def words(text):
    return re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def contained(part, text):
    part, text = words(part), words(text)
    width = min(5, len(part))
    cut = lambda w: {tuple(w[i : i + width]) for i in range(len(w) - width + 1)}
    return len(cut(part) & cut(text)) / len(cut(part)) if part else 0.0


def filler(rng, n):
    return " ".join(rng.choices([f"w{i}" for i in range(400)], k=n))


def test_licenses_match_brute_force(spark):
    rng, docs = random.Random(5), [None, "", "MIT"]
    for text in TEMPLATES.values():
        for edits in (0, 0, 1, 3):
            own = text.split()
            for _ in range(edits):
                own[rng.randrange(len(own))] = "changed"
            docs.append(f"{filler(rng, rng.randint(0, 300))} {' '.join(own).upper()} {filler(rng, 90)}")
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, licenses string")
    for r in licenses.scan_licenses(df).collect():
        assert r.licenses == sorted(n for n, t in TEMPLATES.items() if contained(t, docs[r.doc_id]) >= 0.75)
    assert licenses.scan_licenses(df.limit(0)).collect() == []


def test_license_places_in_a_long_text():
    text = filler(random.Random(1), 40_000) + " Released under the MIT License. " + filler(random.Random(2), 40_000)
    found = licenses.LicenseIndex(TEMPLATES).find(next(word_hashes([text.encode()], letters_only=True)))
    assert found == [("MIT statement", 1.0, 40_000, 40_005)]


def test_edited_copies_of_long_licences_from_a_folder_are_found(spark, tmp_path):
    # Made-up licence texts of up to 6,000 words, stored as files.
    rng = random.Random(8)
    for i, n in enumerate([7, 20, 33, 90, 250, 700, 2000, 6000]):
        (tmp_path / f"Licence {i}.txt").write_text(" ".join(f"l{i}x{rng.randrange(n)}" for _ in range(n)))
    (tmp_path / "empty.txt").write_text(" ")
    templates = licenses.read_templates(spark, str(tmp_path))
    assert sorted(templates) == [f"Licence {i}" for i in range(8)]
    index, wanted, missed = licenses.LicenseIndex(templates), 0, 0
    for round_ in range(40):
        for name, text in templates.items():
            own = text.split()
            for _ in range(len(own) // 25):
                own[rng.randrange(len(own))] = "changed"
            doc = f"{filler(rng, rng.randint(0, 300))} {' '.join(own)} {filler(rng, 90)}"
            found = {m[0] for m in index.find(next(word_hashes([doc.encode()], letters_only=True)))}
            assert found <= {name}
            wanted += contained(text, doc) >= 0.75
            missed += contained(text, doc) >= 0.75 and not found
    assert wanted > 200 and missed == 0


def made_up_items(rng):
    return [(i, filler(rng, rng.choice([3, 15, 40, 150])), filler(rng, 6) if i % 3 else None) for i in range(60)] + [
        (60, None, None), (61, "", None)]


def test_leaks_match_brute_force(spark):
    rng = random.Random(9)
    items, docs = made_up_items(rng), [None, "", "w1 w2"]
    for i, question, answer in items[:60]:
        docs.append(f"{filler(rng, rng.randint(0, 500))} {question} {answer or ''} {filler(rng, 100)}".upper())
        docs.append(f"{filler(rng, 90)} {question}")
        docs.append(filler(rng, 300))
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(docs)], "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string, answer string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, tests, answer_col="answer").collect()}
    want = {(d, i) for d, t in enumerate(docs) for i, q, a in items
            if q and contained(q, t) >= 0.75 and (not a or contained(a, t) >= 0.75)}
    assert got == want
    assert decontamination.find_leaks(frame, tests.limit(0)).collect() == []
    assert decontamination.drop_contaminated(frame, tests, answer_col="answer").count() == len(docs) - len({d for d, _ in want})


def test_leaks_with_their_rarest_words_changed_are_found(spark):
    rng = random.Random(3)
    items, docs = [], []
    for i, n in enumerate([16, 16, 30, 64, 100, 200] * 20):
        # Rare words at the end, common ones before; the document has as many others as a leak may.
        own, lost = [*filler(rng, n - n // 6).split(), *[f"rare{i}x{k}" for k in range(n // 6)]], min(n // 6, (n - 4) // 4)
        items.append((i, " ".join(own)))
        docs.append((i, f"{filler(rng, 50)} {' '.join(own[: n - lost])} {filler(rng, 150)}"))
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(len(items))}


def test_search_matches_exhaustive_scoring():
    rng = random.Random(4)
    index = decontamination.ItemIndex([(i, q, a) for i, q, a in made_up_items(rng)])
    terms = np.unique(np.array([rng.randrange(len(index.terms)) for _ in range(700)]))
    term_of = np.repeat(np.arange(len(index.terms)), np.diff(index.postings_of_block[index.blocks_of_term]))
    hit = np.isin(term_of, terms)
    every = np.bincount(index.part[hit], weights=index.share[hit], minlength=index.n_parts)
    parts, scores = index.search(np.zeros(len(terms), np.int64), terms, 1)
    want = np.flatnonzero(every >= index.need)
    assert len(want) and parts.tolist() == want.tolist() and np.allclose(scores, every[want])


@pytest.mark.parametrize("n_words", [5, 6, 11, 12, 40, 45, 333])
def test_copies_of_any_length_are_found_at_any_place(n_words):
    template = [f"t{i}" for i in range(n_words)]
    index = licenses.LicenseIndex({"made up": " ".join(template)})
    for before in range(300):
        text = " ".join([f"b{before}x{i}" for i in range(before)] + template + [f"a{before}x{i}" for i in range(90)])
        found = index.find(next(word_hashes([text.encode()], letters_only=True)))
        assert found == [("made up", 1.0, before, before + n_words)]
