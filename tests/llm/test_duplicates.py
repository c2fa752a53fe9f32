"""Duplicate operators against plain comparisons of all texts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
import xxhash
from pyspark.sql import functions as F

from visitlens.llm.components import connected_components
from visitlens.llm.exact_dedup import exact_groups
from visitlens.llm.simhash_dedup import near_groups
from visitlens.llm.span_dedup import remove_repeats

SCHEMA = "doc_id long, text string, id string, first long, size int"


def documents(spark, texts):
    """Documents with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, x, "x", 1, 2) for i, x in texts], SCHEMA)


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgé, ", k=pick.randint(1, 9))).strip() or "a" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    long = prose(1, 3000)
    texts = [" ".join(long), "\n".join(long), None, "", " \t", "a b", "a  b", "a b ", "a\u00a0b"]
    texts += [" ".join(prose(s, 200)) for s in range(2, 30)]
    changed = prose(2, 200)
    changed[100] = "other"
    texts += [" ".join(changed), " ".join(prose(2, 200)), " ".join(prose(40, 70) + prose(3, 200)[60:130] + prose(41, 30))]
    texts += [" ".join(prose(42, 9) + prose(3, 200)[70:121]), " ".join(prose(5, 200)[:49]), " ".join(["la"] * 120), " ".join(["la"] * 60)]
    return list(enumerate(texts))[::-1]


@pytest.mark.parametrize("clash", [False, True])
def test_exact_groups(spark, corpus, clash):
    weak = {"identifier": lambda chunk: F.length(chunk).cast("long") % 7} if clash else {}
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", x or "") for i, x in corpus}
    got = {r["doc_id"]: r for r in exact_groups(documents(spark, corpus), **weak).collect()}
    assert len(got) == len(corpus)
    for i, text in plain.items():
        same = [j for j, x in plain.items() if x == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(same), len(same), i == min(same))
        assert got[i]["text_sha256"] == sha256(text.encode()).hexdigest()


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups(spark, corpus):
    marks = {i: plain_fingerprint(x) for i, x in corpus}
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
    rows = near_groups(documents(spark, corpus)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{marks[i]:016x}", group[i]) for i in marks}
    assert len({*group.values()}) < len(group) - 3


def test_links_of_a_crowded_group(spark):
    from visitlens.llm.simhash_dedup import _links

    pick = random.Random(5)
    marks = {pick.getrandbits(64) if i % 3 else sum(1 << b for b in pick.sample(range(64), 3)) for i in range(4000)}
    rows = [(i, m - (m >> 63 << 64)) for i, m in enumerate(sorted(marks))]
    links = _links(spark.createDataFrame(rows, "node long, mark long"), 3)
    assert links.count() < 3 * 4 * len(rows)
    found = connected_components(links).count()
    near = [m for m in sorted(marks) if m.bit_count() <= 3]
    joined = sum(any(0 < (a ^ b).bit_count() <= 3 for b in near) for a in near)
    assert joined - 5 < found < joined


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(7, 7), (100, 99), (100, 98), (98, 99), (98, 99), (None, 3)]
    random.Random(1).shuffle(chain)
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(1, 61)}, 99: 98, 100: 98}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_removal(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """What should be left of each row, window by window."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", x or "")) for i, x in rows]
    first: dict[tuple, int] = {}
    for i, own in words:
        for s in range(len(own) - 49 if i is not None else 0):
            window = tuple(own[s : s + 50])
            first[window] = min(i, first.get(window, i))
    out = []
    for i, own in words:
        starts = [s for s in range(len(own) - 49) if i is not None and first[tuple(own[s : s + 50])] < i]
        gone = {s + k for s in starts for k in range(50)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out.append((i, len(own), len(gone), sha256(kept.encode()).hexdigest(), kept if gone else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("ids", ["unique", "repeated"])
def test_remove_repeats(spark, corpus, ids):
    rows = corpus
    if ids == "repeated":  # every id three times, some rows twice, some without an id
        rows = [(i // 3 if i % 7 else None, x) for i, x in corpus] + corpus[::5] + [(0, corpus[3][1]), (90, corpus[-1][1]), (90, corpus[-1][1])]
    expected = plain_removal(rows)
    got = remove_repeats(documents(spark, rows)).select("doc_id", "n_words", "n_removed", "kept_sha256", "kept_text")
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected
    assert sum(bool(r[2]) for r in expected) > 5


@pytest.mark.parametrize("operator", [exact_groups, near_groups, remove_repeats])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).count() == 0
