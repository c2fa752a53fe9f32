"""Repeated lines against a plain comparison of all lines. All texts are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from visitlens.llm import line_dedup


def plain(docs: list[tuple[int | None, str | None]], least: int) -> list[tuple]:
    key = lambda line: line.encode().strip(b" \t\n\v\f\r").lower().decode()
    rank = lambda i: -1 if i is None else i
    holders: dict[str, list[int]] = {}
    for i, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(rank(i))
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := key(x)) < 20 or len(holders[k]) < least or rank(i) == max(holders[k])]
        out.append((i, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def docs():
    pick = random.Random(4)
    pool = [f"Line number {i} of the pool, é" + "x" * (i % 5) for i in range(40)] + ["short one", "", "é" * 19, "É" * 20, "e" * 20]
    dress = [lambda x: x, str.upper, lambda x: f" \t{x}\r", lambda x: f" {x}"]
    texts = ["\n".join(pick.choice(dress)(pick.choice(pool)) for _ in range(pick.randint(1, 9))) for _ in range(60)]
    texts += [None, "", "\n\n", "\n".join([pool[3]] * 5000), "Everyone has this line of text\n" * 2]
    rows = [*enumerate(texts)] + [(i, "Everyone has this line of text\nbut not this one") for i in range(100, 300)]
    return rows + [(7, texts[9]), (7, texts[9]), (299, rows[-1:] and "Everyone has this line of text"), (None, texts[2]), (None, texts[2])]


@pytest.mark.parametrize(("batches", "least"), [(1, 3), (4, 3), (9, 2)])
def test_repeated_lines_go(spark, docs, batches, least):
    table = spark.createDataFrame([(i, x, 1, "a") for i, x in docs], "doc_id long, text string, at int, line string")
    got = line_dedup.drop_repeated_lines(table, least=least, batches=batches).collect()
    assert sorted((tuple(r)[:4] for r in got), key=repr) == plain(docs, least)
    assert all(sha256(r["kept_text"].encode()).hexdigest() == r["kept_sha256"] for r in got)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_each_hash_is_in_one_run(spark):
    runs = line_dedup.LineRuns(spark, per_level=2)
    for first in (90, 60, 30, 0):
        runs.add(spark.range(first, first + 40).selectExpr("encode(string(id % 50), 'utf-8') AS line", "id"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    (run,) = runs.runs()
    assert (run.count(), run.select("line").distinct().count()) == (50, 50)
    plan = run.hint("merge").join(run, "line", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    runs.close()


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_nothing_to_drop(spark, rows):
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["n_lines"], r["n_dropped"]) for r in out] == [(1, 0)] * len(rows)
