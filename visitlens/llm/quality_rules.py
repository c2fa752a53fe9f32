"""Quality rules for whole documents: repetition, length, and perplexity bands per language."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm import ngram_model
from visitlens.llm.common import SPACES, durable
from visitlens.llm.windows import Words, covered

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity"]
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when found twice.
WINDOW = 5
#: Symbols at which a text's perplexity strays from its language's twice as far as a long text's.
SHORT = 200


def repeated_words(words: Words) -> int:
    """Words in windows of five that the text holds twice or more, the first included."""
    hashes = words.hashes(WINDOW)
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order[1:]] == hashes[order[:-1]]
    if not equal.any():
        return 0
    twins = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    text = lambda i: tuple(words.parts[i : i + WINDOW])
    seen: dict[tuple, int] = {}
    for i in twins.tolist():
        seen[text(i)] = seen.get(text(i), 0) + 1
    starts = np.array([i for i in twins.tolist() if seen[text(i)] > 1], np.int64)
    return int(covered(starts, WINDOW, len(words)).sum())


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    text = text or ""
    words = Words(text)
    lines: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if line in lines:
            repeats += 1
        elif line.encode().split():
            lines.add(line)
    blanks = sum(text.count(c) for c in " \t\n\v\f\r")
    return len(words), len(text) - blanks, sum(text.count(c) for c in SYMBOLS), repeats, repeated_words(words)


def judge(
    docs: DataFrame, width: float = 2.0, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Measure every document and decide whether it stays.

    A document fails the base rules (``base_failed``) with fewer than 10 words, or if over 20 % of its words
    are in repeated windows of five. The others are scored by an n-gram model of all different texts; a document goes if
    its log perplexity lies further from the quartiles of its language than ``width`` times their distance, on
    either side. The quartiles are those of different texts, so copies of one text do not narrow the band, however many
    there are. The band is wider for short texts, whose perplexity strays more by chance.

    Returns one row per input row: the id, the measures, ``base_failed``, ``kept`` and ``log_perplexity``. A null text
    counts as empty and fails. A null language is a language of its own. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    # The model counts each text once: if it knew one text by heart, it would find that one, or all others, odd.
    text_hash = F.xxhash64(F.regexp_replace("text", SPACES, " "))
    found = ngram_model.measure_texts(rows, "text", text_hash, F.xxhash64("id", F.length("text")), measures, MEASURES[:-1])
    short = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = durable(found.withColumn("base_failed", short))
    quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), F.lit(1000))
    different = measured.filter("NOT base_failed").groupBy("lang", "text_hash").agg(F.min("log_perplexity").alias("log_perplexity"))
    bands = different.groupBy(F.col("lang").alias("of")).agg(quartiles.alias("q"))
    slack = width * (F.col("q")[1] - F.col("q")[0]) * F.sqrt(1 + 3 * SHORT / F.greatest("word_chars", F.lit(1))) + 0.01
    inside = F.col("log_perplexity").between(F.col("q")[0] - slack, F.col("q")[1] + slack)
    joined = measured.join(bands, measured["lang"].eqNullSafe(bands["of"]), "left")
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    return joined.select(F.col("id").alias(id_col), *MEASURES[:-1], "base_failed", kept.alias("kept"), "log_perplexity")
