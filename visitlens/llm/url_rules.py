"""URL filtering by written rules and by association rules that Spark mines from labelled pages."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import durable

#: Written rules: host with its subdomains, start of the path, verdict.
WRITTEN = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path, as written; both empty for null or a text without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^([^?#]*)", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """What rules are made of: the host with each of its parents, and the folders and file ending of the path."""
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), "."))
    )
    parts = F.transform(F.regexp_extract_all(path, F.lit(r"[^/]+(?=/)"), F.lit(0)), lambda x: F.concat(F.lit("path:"), x))
    ending = F.array(F.concat(F.lit("ending:"), F.regexp_extract(path, r"(\.[A-Za-z0-9]+)$", 1)))
    return F.array_distinct(F.concat(hosts, parts, ending))


def mine_rules(labelled: DataFrame, least: int = 5, confidence: float = 0.8) -> DataFrame:
    """Token combinations that mark bad pages, from columns ``tokens`` and ``bad`` (boolean).

    At least ``least`` bad pages hold all tokens of a rule, however many pages there are, and the share ``confidence`` of all pages that
    hold them is bad. Tokens that are rules by themselves take no part in longer ones. Others that the same bad pages hold count as
    one item: a longer rule needs them all, as nothing tells which of them matters, so a folder of any depth is cheap to mine. Rules that
    hold all tokens of another are dropped. Returns ``rule_id`` and ``needs`` (tokens).
    """
    # Equal token lists are counted first: pages of one site mostly differ in their last part only.
    lists = labelled.groupBy("tokens").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"))
    lists = durable(lists.withColumn("key", F.monotonically_increasing_id()))
    held = lists.select("key", "n", "n_bad", F.explode("tokens").alias("token"))
    where = [F.bit_xor(F.when(F.col("n_bad") > 0, h)).alias(name) for name, h in (("a", F.xxhash64("key")), ("b", F.xxhash64(F.lit(1), "key")))]
    counted = held.groupBy("token").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"), *where)
    frequent = durable(counted.filter(F.col("n_bad") >= least).withColumn("sure", F.col("n_bad") >= confidence * F.col("n")))
    single = frequent.filter("sure").select(F.array("token").alias("needs"))

    items = frequent.filter("NOT sure").groupBy("n_bad", "a", "b").agg(F.min("token").alias("item"), F.array_sort(F.collect_list("token")).alias("needs"))
    items = durable(items.select("item", "needs"))
    baskets = held.filter("n_bad > 0").join(items, F.col("token") == F.col("item")).groupBy("key").agg(F.collect_list("item").alias("items"))
    baskets = durable(lists.join(baskets, "key").select("tokens", "items"))
    bad = durable(labelled.filter("bad").select("tokens").join(baskets, "tokens").select("items"))
    if (n := bad.count()) < least:
        return single.withColumn("rule_id", F.monotonically_increasing_id())
    sets = durable(FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(bad).freqItemsets.withColumn("rule_id", F.monotonically_increasing_id()))
    parts = sets.select("rule_id", "freq", F.explode("items").alias("item")).join(items, "item")
    longer = parts.groupBy("rule_id", "freq").agg(F.flatten(F.collect_list("needs")).alias("needs"))
    longer = durable(longer.filter("size(needs) > 1"))
    pages = holding(lists, longer).join(lists.select("key", "n"), "key").groupBy("rule_id").agg(F.sum("n").alias("n"))
    sure = durable(longer.join(pages, "rule_id").filter(F.col("freq") >= confidence * F.col("n")).select("rule_id", "needs"))
    inside = holding(sure.select(F.col("rule_id").alias("key"), F.col("needs").alias("tokens")), sure).filter("key != rule_id")
    least_ones = sure.join(inside, sure["rule_id"] == inside["key"], "left_anti").select("needs")
    return durable(single.union(least_ones).withColumn("rule_id", F.monotonically_increasing_id()))


def holding(lists: DataFrame, rules: DataFrame) -> DataFrame:
    """Which token lists (``key``, ``tokens``) hold all tokens of which rules (``rule_id``).

    The rules are an inverted index: each is filed under its rarest token among the rules, and only lists with that token meet it.
    """
    listed = rules.select("rule_id", "needs", F.explode("needs").alias("token"))
    spread = listed.groupBy("token").agg(F.count("*").alias("n"))
    rarest = listed.join(spread, "token").groupBy("rule_id").agg(F.min(F.struct("n", "token"))["token"].alias("token"))
    index = durable(rarest.join(rules.select("rule_id", "needs"), "rule_id"))
    posted = lists.select("key", "tokens", F.explode("tokens").alias("token"))
    return posted.join(index, "token").filter(F.size(F.array_except("needs", "tokens")) == 0).select("key", "rule_id")


def judge_urls(
    pages: DataFrame, labels: DataFrame, written: list[tuple[str, str, str]] = WRITTEN, id_col: str = "page_id", url_col: str = "url", **mining: float
) -> DataFrame:
    """Allow or block every page by its URL.

    The longest written rule whose host and path fit decides; other pages are blocked if a mined rule matches and
    allowed if none does. ``labels`` has the page id and ``bad`` (boolean, null: not labelled); it may be empty.
    Returns one row per page: the id, ``host``, ``path``, ``rule`` (host and path of the written rule, else null) and ``verdict``.
    A null URL, or one without ``://``, has an empty host and path and fits no written rule. Other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    fitting = [
        F.when(
            F.concat(F.lit("."), "host").endswith("." + h) & F.col("path").startswith(p),
            F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for h, p, v in written
    ]
    nothing = F.lit(None).cast("struct<size: int, rule: string, verdict: string>")
    best = F.array_max(F.array(*fitting, nothing))
    tokens = parts.withColumn("tokens", url_tokens(F.col("host"), F.col("path"))).withColumn("best", best)
    known = labels.filter("bad IS NOT NULL").select(F.col(id_col).alias("id"), "bad")
    rules = mine_rules(durable(tokens.join(known, "id").select("tokens", "bad")), **mining)
    # Equal token lists are judged once: pages of one site mostly differ in their last part only.
    open_lists = tokens.filter("best IS NULL").select(F.col("tokens").alias("key"), "tokens").distinct()
    # Stored, so that Spark can split the join on a list that very many pages share.
    hits = durable(holding(open_lists, rules).select("key", F.lit("block").alias("hit")).distinct())
    judged = tokens.join(hits, tokens["tokens"] == hits["key"], "left")
    return judged.select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", "hit", F.lit("allow")).alias("verdict")
    )
