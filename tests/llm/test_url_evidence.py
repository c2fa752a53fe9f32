"""Rules from few bad pages among very many. All addresses are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from visitlens.llm import url_rules


def test_small_bad_sites_are_found_in_large_tables(spark):
    site = F.when(F.col("id") < 20, "s://small-bad.com/a/").when(F.col("id") < 40, "s://shared.com/junk/")
    site = site.when(F.col("id") < 60, "s://shared.com/fine/").when(F.col("id") < 80, "s://other.com/junk/")
    fine = F.concat(F.lit("s://site"), F.col("id") % 50, F.lit(".com/a/"))
    pages = spark.range(40_000).select(F.col("id").alias("page_id"), F.concat(F.coalesce(site, fine), "id").alias("url"))
    labels = pages.select("page_id", (F.col("page_id") < 40).alias("bad"))
    blocked = url_rules.judge_urls(pages, labels).filter("verdict = 'block'")
    assert {r["page_id"] for r in blocked.select("page_id").collect()} == set(range(40))


def judged(spark, pages):
    """Pages that mined rules block; ``pages`` lists the address and whether it's known as bad."""
    table = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(pages)], "page_id long, url string")
    labels = spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(pages)], "page_id long, bad boolean")
    return {r["page_id"] for r in url_rules.judge_urls(table, labels).filter("rule IS NULL AND verdict = 'block'").collect()}


@pytest.mark.parametrize("bad", [1, 4, 10])
def test_deep_folders(spark, bad):
    """Few bad pages make no rule. Many in one folder do, however deep it is and whatever lies on the way to it."""
    folders = [f"f{i}" for i in range(300)]
    deep = [("s://a.com/" + "/".join(folders) + f"/{i}", True) for i in range(bad)]
    beside = [("s://a.com/" + "/".join(folders[: i + 1]) + "/x", False) for i in range(0, 290, 10) for _ in range(4)]
    assert judged(spark, deep + beside) == (set(range(bad)) if bad >= 5 else set())


def test_rules_block_what_all_combinations_would(spark):
    pick = random.Random(8)
    url = lambda: f"s://{pick.choice('abc')}.com/" + "".join(f"{f}/" for f in "uvwxy" if pick.random() < 0.4) + str(pick.random())
    pages = [(u := url(), "a.com" in u and "/v/" in u or pick.random() < 0.1) for _ in range(300)]
    tokens = [{*u.split("://")[1].split("/")[:-1]} for u, _ in pages]
    want = set()
    for size in range(1, 7):
        for some in combinations(sorted(set.union(*tokens)), size):
            at = [i for i, t in enumerate(tokens) if t.issuperset(some)]
            if sum(pages[i][1] for i in at) >= max(5, 0.8 * len(at)):
                want |= {*at}
    got = judged(spark, pages)
    assert {i for i in want if pages[i][1]} <= got <= want
