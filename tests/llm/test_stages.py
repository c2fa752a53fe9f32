"""Stages of the corpus pipeline on documents with null and repeated ids."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import corpus_pipeline as stages
from visitlens.llm.common import numbered


def prose(i: int, n: int = 60) -> str:
    """Made up for the test: different words for each document."""
    letters = hashlib.shake_256(str(i).encode()).digest(3 * n)
    return " ".join("".join("bdklmnrstv"[b % 10] + "aeiou"[b // 10 % 5] for b in letters[3 * k : 3 * k + 3]) for k in range(n))


#: Each text with the ids of the rows that hold it: null, one id for two texts, and one row loaded many times.
ROWS = {prose(i): [i] for i in range(100, 160)} | {
    prose(1): [None], prose(2): [None, None], prose(3): [7], prose(4): [7], prose(5): [8] * 50, prose(6): [None, 9, 5],
}


SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module", params=["rows in memory", "several files"])
def docs(spark, request, tmp_path_factory):
    rows = spark.createDataFrame([(i, text, "en", "a") for text, ids in ROWS.items() for i in ids], SCHEMA)
    if request.param == "rows in memory":
        return rows
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    rows.repartition(5).write.parquet(path)
    return spark.read.parquet(path)


def test_numbers_are_unique_and_stay(spark, docs):
    rows = numbered(docs)
    some = {r["row"]: r["text"] for r in rows.select("row", "text").collect()}
    assert len(some) == docs.count()
    assert {r["row"]: r["text"] for r in rows.repartition(3).collect()} == some
    assert len({row >> 40 for row in some}) == max(1, len(docs.inputFiles()))  # rows of files aren't stored again


@pytest.mark.parametrize("stage", [stage for _, stage in stages.STAGES])
def test_every_stage_takes_an_empty_table(spark, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0


def test_good_rows_stay(spark, docs):
    good = stages.keep_good(spark, docs, "")
    assert good.columns == docs.columns
    assert Counter(r["text"] for r in good.collect()) == {text: len(ids) for text, ids in ROWS.items()}


@pytest.mark.parametrize("stage", [stages.keep_first_copies, stages.keep_one_of_similar])
def test_one_of_equal_rows_stays(spark, docs, stage):
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((r["text"], r["doc_id"]) for r in kept.filter("doc_id IS NOT NULL").collect())
    named = {text: min(i for i in ids if i is not None) for text, ids in ROWS.items() if any(ids)}
    assert found == sorted(named.items())
    assert sorted(r["text"] for r in kept.filter("doc_id IS NULL").collect()) == sorted([prose(1), prose(2)])


def test_mix_draws_each_row_twice_at_most(spark, docs):
    mixed = stages.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    times = Counter(r["text"] for r in mixed.collect())
    assert all(times[text] in (len(ids), 2 * len(ids)) for text, ids in ROWS.items())


def test_packing_holds_every_row(spark, docs):
    packed = stages.pack_sequences(spark, docs, "")
    assert packed.filter("piece = 0").count() == docs.count()
    assert packed.filter("piece = 0 AND doc_id IS NULL").count() == 4
