"""Ranked search against scores of every document. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from visitlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, items, most=20):
    split = lambda x: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    held = [(i, Counter(t), len(t)) for i, x in docs if (t := split(x))]
    total, every = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        ranked = []
        for i, counts, n in held:
            m = 100 - 25 + 25 * n * total // every
            score = sum(floor(1000 * log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in split(text) if t in counts)
            ranked += [(-score, i is None, i)] if score else []
        out += [(item, r, i, -s) for r, (s, _, i) in enumerate(sorted(ranked, key=lambda x: (x[0], x[1], x[2] or 0))[:most], 1)]
    return out


@pytest.fixture(scope="module")
def docs():
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdeé1", k=pick.randint(1, 5))) for _ in range(400)]
    prose = lambda n: pick.choice([" ", "-", "\n"]).join(pick.choices(words, [1 / (i + 1) for i in range(400)], k=n))
    texts = [prose(pick.randint(1, 120)) for _ in range(500)] + [prose(30_000), None, "", "...", "Straße ÉTÉ été", "a" * 9000]
    return [(i * 3, x) for i, x in enumerate(texts)] + [(9, texts[3])] * 30 + [(None, texts[5]), (None, texts[5])]


@pytest.fixture(scope="module")
def items(docs):
    pick = random.Random(6)
    some = [" ".join(pick.choice(docs)[1][:300].upper() for _ in range(3)) if i % 4 else docs[i][1][:200] for i in range(30)]
    return [*enumerate(some)] + [(50, None), (51, "nowhere found"), (52, docs[500][1]), (53, "a a a"), (None, "a b"), (7, "a c")]


@pytest.mark.parametrize("limits", [(20_000, 1 << 21), (60, 300)])
def test_ranks_of_every_item(spark, docs, items, monkeypatch, limits):
    """Also with few terms for a block of items, and few documents for a step of the search."""
    monkeypatch.setattr(lexical_search, "TERMS", limits[0])
    table = spark.createDataFrame([(i, x, 1, "a") for i, x in docs], "doc_id long, text string, item int, terms string")
    queries = spark.createDataFrame([(i, x, "b") for i, x in items if limits[0] > 100 or i in (0, 1, 2)], "item_id long, text string, id string")
    got = lexical_search.search(table, queries)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    want = plain(docs, [(r["item_id"], r["text"]) for r in queries.collect()])
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_small_steps_give_the_same_ranks(docs, items, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(lexical_search, "TOGETHER", 500)
    number = {t: i for i, t in enumerate({t for _, x in items for t in lexical_search.terms(x)})}
    batch = pa.RecordBatch.from_pylist([{"id": i, "text": x} for i, x in docs])
    (held,) = lexical_search._count_terms(iter([batch]), number)
    asked = [(lexical_search.np.array([number[t] for t in {*lexical_search.terms(x)}], "int64"),) * 2 for _, x in items]
    one = [b.to_pydict() for b in lexical_search._best(iter([held]), asked, len(number), 500, 50_000, 5)]
    monkeypatch.setattr(lexical_search, "TOGETHER", 1 << 30)
    assert one == [b.to_pydict() for b in lexical_search._best(iter([held]), asked, len(number), 500, 50_000, 5)]


@pytest.mark.parametrize(("texts", "queries"), [([], ["a"]), (["a"], []), ([None], [None])])
def test_nothing_to_find(spark, texts, queries):
    table = lambda rows, key: spark.createDataFrame([*enumerate(rows)], f"{key} long, text string")
    assert lexical_search.search(table(texts, "doc_id"), table(queries, "item_id")).count() == 0
