"""The similarity join of short texts against a comparison of all pairs."""

import random

from panelforge.operators.similarity import similar_texts


def pairs(text):
    padded = f" {text.strip(' ').lower()} "
    return {padded[i : i + 2] for i in range(len(padded) - 1)}


def similarity(a, b):
    a, b = pairs(a), pairs(b)
    return len(a & b) / len(a | b)


def test_matches_a_comparison_of_all_pairs(spark):
    # Made-up names with typing errors, among them empty, missing, repeated and very long ones.
    rng = random.Random(6)
    names = ["".join(rng.choices("abcdeñ ", k=rng.randint(1, 14))) for _ in range(60)]
    typed = [None, "", " ", "x" * 5000, *names[:5]]
    for name in names:
        at = rng.randrange(len(name))
        typed.append((name[:at] + rng.choice("abz") + name[at + 1 :]).upper())
    left = spark.createDataFrame([(t,) for t in typed], "typed string")
    right = spark.createDataFrame([(t,) for t in [None, "", *names, names[0]]], "name string")
    for threshold in (0.4, 0.6, 1.0):
        got = {(r.left_text, r.right_text): r.similarity
               for r in similar_texts(left, right, "typed", "name", threshold).collect()}
        want = {(a, b): similarity(a, b) for a in typed if a is not None for b in ["", *names]
                if similarity(a, b) >= threshold}
        assert got == want and len(got) >= 7
    assert similar_texts(left.limit(0), right, "typed", "name").count() == 0
