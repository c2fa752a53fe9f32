"""Text cleaning expressions: edge trimming and count parsing on awkward inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from visitlens.functions.text import parse_count, trim_ws

# (raw text, trimmed text, parsed count); the inputs are made up for the test.
CASES = [
    ("1,234", "1,234", 1234),
    (" 1,234 ", "1,234", 1234),
    (" 987 ", "987", 987),
    ("\t42\n", "42", 42),
    ("007", "007", 7),
    ("", "", None),
    (",", ",", None),
    ("   ", "", None),
    ("N/A", "N/A", None),
    ("-", "-", None),
    ("-5", "-5", None),
    ("+5", "+5", None),
    ("1 234", "1 234", None),
    ("12.5", "12.5", None),
    ("99999999999999999999", "99999999999999999999", None),
    ("été ", "été", None),
    ("Yellowstone NP", "Yellowstone NP", None),
    (None, None, None),
]


def test_trim_and_parse_match_expected(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, raw string")
    got = {
        r["i"]: (r["t"], r["n"])
        for r in df.select("i", trim_ws("raw").alias("t"), parse_count("raw").alias("n")).collect()
    }
    for i, (_, trimmed, parsed) in enumerate(CASES):
        assert got[i] == (trimmed, parsed), CASES[i]


def test_fast_and_pattern_paths_agree(spark):
    """The regex-free fast path gives what the pattern path gives on digit-and-comma text."""
    df = spark.range(0, 2000).select(F.format_number(F.col("id") * 7919, 0).alias("raw"))
    rows = df.select("raw", parse_count("raw").alias("n")).collect()
    for r in rows:
        assert r["n"] == int(r["raw"].replace(",", ""))
