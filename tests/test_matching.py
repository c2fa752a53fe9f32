"""Fuzzy matching against a brute-force scorer of every pair."""

from __future__ import annotations

import random

import pytest

from visitlens.operators import matching
from visitlens.operators.matching import best_matches, prefix_budget, similar_pairs


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def ratio(a: str, b: str) -> float:
    return 100.0 if not a and not b else 200.0 * lcs(a, b) / (len(a) + len(b))


def _names(seed: int) -> tuple[list[tuple[str, str]], list[tuple[str, str, str]]]:
    # Made-up names: near copies, repeats, empty text, non-ASCII and names past one word.
    rng = random.Random(seed)
    base = ["Grand Canyon NP", "Zion NP", "Acadia NP", "Lake Mead NRA", "Gateway NRA", "Statue of Liberty NM"]
    right = [(f"U{i:02d}", n, n) for i, n in enumerate(base)]
    right += [("U90", "Zion NP", "Zion NP"), ("U91", "", ""), ("U92", "Île Royale", "Île Royale")]
    right += [("U93", "x" * 70, "x" * 70), ("U94", "Mesa Verde " * 7, "Mesa Verde " * 7)]
    left = []
    for i in range(40):
        s = rng.choice(base + ["Isle Royale", "", "qqq", "Mesa Verde " * 6, "x" * 65])
        if s and rng.random() < 0.6:
            k = rng.randrange(len(s))
            s = s[:k] + rng.choice("abcXYZ ") + s[k + 1 :]
        left.append((f"k{i}", s))
    return left, right


@pytest.mark.parametrize("threshold", [0.0, 50.0, 70.0, 85.0, 100.0])
def test_similar_pairs_equal_brute_force(spark, threshold):
    left, right = _names(7)
    ldf = spark.createDataFrame(left, "key string, text string")
    rdf = spark.createDataFrame(right, "code string, name string, text string")
    got = {
        (r["key"], r["code"], r["name"]): r["score"]
        for r in similar_pairs(ldf, rdf, threshold).collect()
    }
    want = {}
    for k, a in dict(left).items():
        for code, name, b in right:
            s = ratio(a, b)
            if s >= threshold and (threshold > 0 or s > 0 or (not a and not b)):
                want[(k, code, name)] = s
    # At level 0 only pairs sharing a character are candidates; pairs scoring 0 are absent.
    if threshold == 0:
        got = {p: s for p, s in got.items() if s > 0 or p in want}
    assert set(got) == set(want)
    for p, s in want.items():
        assert got[p] == pytest.approx(s)


def test_best_matches_equal_brute_force(spark):
    left, right = _names(11)
    ldf = spark.createDataFrame(left, "key string, text string")
    rdf = spark.createDataFrame(right, "code string, name string, text string")
    got = {r["key"]: (r["code"], r["name"], r["score"]) for r in best_matches(ldf, rdf).collect()}
    assert len(got) == len(dict(left))
    for k, a in dict(left).items():
        best = min(right, key=lambda r: (-ratio(a, r[2]), r[0], r[1]))
        code, name, score = got[k]
        assert (code, name) == best[:2], (k, a, got[k], best)
        assert score == pytest.approx(ratio(a, best[2]))


def test_prefix_budget_keeps_every_qualifying_pair():
    """A pair at or above t shares a token within both prefixes of the stated length."""
    for n in range(1, 40):
        for t in (50.0, 70.0, 85.0, 100.0):
            for m in range(1, 80):
                overlap_needed = t * (n + m) / 200.0
                if min(n, m) < overlap_needed - 1e-9:
                    continue
                # Prefix filter: n - needed + 1 tokens of the shorter side must be kept.
                assert prefix_budget(n, t) >= n - int(-(-overlap_needed // 1)) + 1 - 1e-9


@pytest.mark.parametrize("threshold", [80.0, 85.0, 90.0, 97.0])
def test_few_pairs_are_scored_and_none_is_lost(spark, threshold):
    """Long and short names with letters dropped, added and swapped, all made up."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeinorstlcdmupgb", k=rng.randint(2, 9))) for _ in range(150)]
    right = sorted({" ".join(rng.choices(words, k=rng.randint(1, 4))) + rng.choice([" National Park", " NP", ""]) for _ in range(250)})
    left = []
    for name in right[::2]:
        s = list(name)
        for _ in range(rng.randint(0, 1 + len(s) // 8)):
            at = rng.randrange(len(s))
            s[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "e"])
        left.append("".join(s))
    left = sorted({*left, "a", "ab", ""})
    ldf = spark.createDataFrame([(x, x) for x in left], "key string, text string")
    rdf = spark.createDataFrame([(x, x, x) for x in right], "code string, name string, text string")
    got = {(r["key"], r["name"]) for r in similar_pairs(ldf, rdf, threshold).collect()}
    assert got == {(a, b) for a in left for b in right if ratio(a, b) >= threshold}
    assert matching._Index(ldf, rdf).candidates(threshold).count() < 0.05 * len(left) * len(right)


def test_results_do_not_depend_on_blocks(spark, monkeypatch):
    """Each task holds a few names only, however many there are, and no pair is lost between them."""
    monkeypatch.setattr(matching, "BLOCK", 7)
    monkeypatch.setattr(matching, "CANON_BLOCK", 3)
    left, right = _names(5)
    ldf = spark.createDataFrame(left, "key string, text string")
    rdf = spark.createDataFrame(right, "code string, name string, text string")
    got = {(r["key"], r["code"], r["name"]): r["score"] for r in similar_pairs(ldf, rdf, 70.0).collect()}
    assert got == {(k, c, n): ratio(a, b) for k, a in left for c, n, b in right if ratio(a, b) >= 70.0}
    best = {r["key"]: (r["code"], r["name"], r["score"]) for r in best_matches(ldf, rdf).collect()}
    assert best == {k: min((-ratio(a, b), c, n) for c, n, b in right)[1:] + (max(ratio(a, b) for *_, b in right),) for k, a in left}
