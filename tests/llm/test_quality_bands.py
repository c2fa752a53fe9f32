"""Perplexity bands of the quality rules on made-up texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from visitlens.llm import ngram_model, quality_rules

SCHEMA = "doc_id long, text string, lang string"


SYLLABLES = {
    "de": ["ba", "den", "ko", "lu", "mir", "san", "te", "vo", "ri", "gal"],
    "el": ["βα", "δεν", "κο", "λυ", "μιρ", "σαν", "τε", "φο", "ρι", "γαλ"],
    "ru": ["ба", "ден", "ко", "лу", "мир", "сан", "те", "во", "ри", "гал"],
}


def prose(rng: np.random.Generator, n: int, lang: str = "de") -> str:
    """Made up for the test: words of random syllables."""
    syllables = SYLLABLES[lang]
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(n))


def test_copies_of_one_text_do_not_narrow_the_band(spark):
    rng = np.random.default_rng(5)
    texts = [prose(rng, 80) for _ in range(60)]
    copies = [texts[0].replace(" ", " " * (1 + i % 2)) for i in range(300)]
    docs = spark.createDataFrame([(i, x, "de") for i, x in enumerate(texts + copies)], SCHEMA)
    kept = {r["doc_id"] for r in quality_rules.judge(docs).filter("kept").collect()}
    assert len(kept & set(range(60))) >= 58


def respelled(text: str) -> str:
    """The same text with every letter replaced by the next but one of its alphabet: word lengths and repeats stay."""
    return "".join(x if x == " " else chr(ord(x) + 2) for x in text)


def test_misspelt_texts_go_in_every_alphabet(spark):
    rng = np.random.default_rng(6)
    good = [(prose(rng, 80, lang), lang) for lang in SYLLABLES for _ in range(60)]
    bad = [(respelled(x), lang) for x, lang in good[::12]]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(good + bad)], SCHEMA)
    kept = {r["doc_id"] for r in quality_rules.judge(docs).filter("kept").collect()}
    for at in range(0, len(good), 60):
        assert len(kept & set(range(at, at + 60))) >= 57
    assert not kept & set(range(len(good), len(good) + len(bad)))


def test_model_grows_and_is_the_same_however_it_is_split(spark, monkeypatch):
    rng = np.random.default_rng(7)
    letters = [chr(0x4E00 + i) for i in range(3000)]
    texts = [" ".join("".join(rng.choice(letters, 2)) for _ in range(300)) for _ in range(40)] + [None, "", "a"]
    texts += texts[:9]  # copies are not counted
    keys, counts = np.unique(np.concatenate([ngram_model.grams(x) for x in texts[:43]]), return_counts=True)
    assert len(keys) > 0.9 * counts.sum()  # nearly every group of characters is new and has its own count
    known = ngram_model.NgramModel(keys, counts).log_probability(keys, again=True)
    want = [-known[np.searchsorted(keys, ngram_model.grams(x))].mean() if x else 0 for x in texts]
    docs = spark.createDataFrame([(i, x, "zh") for i, x in enumerate(texts)], SCHEMA)
    for size in (4_000_000, 500):
        monkeypatch.setattr(ngram_model, "BLOCK", size)
        found = {r["doc_id"]: r["log_perplexity"] for r in quality_rules.judge(docs).collect()}
        assert [found[i] for i in range(len(texts))] == pytest.approx(want, abs=0.005)


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the sample tables")
def test_most_labelled_junk_goes_and_good_documents_stay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = quality_rules.judge(spark.read.parquet(f"{folder}/documents.parquet")).filter("NOT base_failed")
    rows = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("kept", "quality").collect()
    junk, good = ([r["kept"] for r in rows if r["quality"] == q] for q in (0, 1))
    assert sum(junk) < 0.4 * len(junk) and sum(good) > 0.99 * len(good)
