"""Mixing the sources of a corpus to target weights, in exact numbers of blocks.

Each source is cut into blocks of random documents. Its target becomes a list of blocks to draw, some
twice. A splitting tree deals the length of that list to the output shards: at each fork, the left half's part is drawn
from a hypergeometric distribution. Each shard then takes its own stretch of the list, so shards never share a draw.
Only lists of blocks are handled per source, so a source of any size is one row of bounded length.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import durable, stored, word_count
from visitlens.operators.ranking import global_row_number

BLOCKS = 1024


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total: float = 1.5,
    most: float = 2.0,
    levels: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Decide how often each document goes into the mix, and to which of the 2 ** ``levels`` shards.

    Sources in code point order, null last, have ``weights`` in turn. They share ``total`` times all words; no source gives
    more than ``most`` times its size, and what it can't give goes to the others by weight. Returns one row per input row: the
    id, ``size`` (words; 0 for null text), ``source_size``, ``target`` (of its source), ``taken`` (size times draws) and ``places``: for each draw its
    ``shard`` and ``place``, the random order within the shard. A source's taken words miss the target by less than one
    small block. The same ids, words and seed give the same mix. Columns in ``carry`` come along in the struct ``row``; they aren't moved as
    long as the plan, one short row per source and block, is small enough for Spark to broadcast. Other columns are ignored.
    """
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BLOCKS)).cast("int")
    parts = [F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), block.alias("block")]
    sized = durable(docs.select(*parts))
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("size"))
    listed = F.array_sort(F.collect_list(F.struct("block", "size")))
    sources = blocks.groupBy("source").agg(F.sum("size").alias("source_size"), listed.alias("blocks"))
    drawn = _draws(_targets(sources, weights, total, most), most)
    plan = _dealt(drawn, levels, seed)
    if carry:
        sized, plan = docs.select(*parts, F.struct(*carry).alias("row")), stored(plan)
    places = F.transform("shards", lambda s, i: F.struct(s.alias("shard"), F.xxhash64("id", i, F.lit(seed + 1)).alias("place")))
    joined = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source AND d.block = p.block"))
    return joined.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), places.alias("places"), *(["row"] if carry else [])
    )


def _targets(sources: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """Share the words by weight; the level of words per weight rises until sources at their limit leave nothing over."""
    turn = F.pmod(F.col("nth") - 1, F.lit(len(weights))).cast("int")
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], "nth")
    ranked = durable(ranked.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn]))
    limit, level = most * F.col("source_size"), 0.0
    while True:
        full = limit <= level * F.col("weight")
        row = ranked.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(full, limit)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weight")
        ).first()
        if not row["weight"] or (after := (total * row["all"] - (row["given"] or 0)) / row["weight"]) <= level:
            break
        level = after
    return ranked.withColumn("target", F.least(limit, level * F.col("weight")))


def _draws(sources: DataFrame, most: float) -> DataFrame:
    """Add ``draws``: all blocks as often as the target holds the whole source, then those that fill the rest."""
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    state = lambda room, taken: F.struct(room.alias("room"), taken.alias("taken"))
    fit = F.aggregate(
        "blocks",
        state(F.col("target") - F.col("rounds") * F.col("source_size"), F.array().cast("array<int>")),
        lambda s, b: F.when(b["size"] <= s["room"], state(s["room"] - b["size"], F.array_append(s["taken"], b["block"]))).otherwise(s),
    )
    left = F.filter("blocks", lambda b: ~F.array_contains("fit.taken", b["block"]) & (F.col("rounds") < most))
    last = F.array_min(F.transform(left, lambda b: F.struct(F.abs(b["size"] - F.col("fit.room")).alias("miss"), b["block"].alias("block"))))
    rest = F.when(last["miss"] < F.col("fit.room"), F.array_append("fit.taken", last["block"])).otherwise(F.col("fit.taken"))
    whole = F.flatten(F.array_repeat(F.transform("blocks", lambda b: b["block"]), F.col("rounds")))
    filled = sources.withColumn("rounds", rounds).withColumn("fit", fit)
    return durable(filled.select("source", "source_size", "target", "blocks", F.concat(whole, rest).alias("draws")))


def _dealt(sources: DataFrame, levels: int, seed: int) -> DataFrame:
    """One row per source and block with the shards that draw it."""
    shards = 1 << levels
    room = 2 * F.ceil(F.size("draws") / shards)  # places for the source in each shard
    nodes = sources.select("source", room.alias("room"), F.size("draws").cast("long").alias("n"), F.lit(0).alias("node"))
    for level in range(levels):
        half = F.col("room") * (shards >> (level + 1))
        chance = (F.pmod(F.xxhash64("source", "node", F.lit(level), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        forks = nodes.withColumn("left", hypergeometric(2 * half, half, F.col("n"), chance))
        children = F.array(
            F.struct((2 * F.col("node")).alias("node"), F.col("left").alias("n")),
            F.struct((2 * F.col("node") + 1).alias("node"), (F.col("n") - F.col("left")).alias("n")),
        )
        nodes = forks.select("source", "room", F.explode(children).alias("c")).select("source", "room", "c.*")
    shares = nodes.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("node", "n"))).alias("shares"))
    owner = F.flatten(F.transform("shares", lambda s: F.array_repeat(s["node"], s["n"].cast("int"))))
    both = sources.alias("s").join(shares.alias("t"), F.expr("s.source <=> t.source")).select(
        "s.source", "source_size", "target", "blocks", F.arrays_zip("draws", owner.alias("owner")).alias("draws")
    )
    mine = lambda b: F.transform(F.filter("draws", lambda d: d["draws"] == b), lambda d: d["owner"])
    each = both.select("source", "source_size", "target", "draws", F.explode("blocks.block").alias("block"))
    return each.select("source", "source_size", "target", "block", mine(F.col("block")).alias("shards"))


def hypergeometric(population: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items are marked, for a uniform ``chance`` between 0 and 1 (inverse distribution function)."""
    ways = lambda n, k: _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    low, high = F.greatest(F.lit(0), drawn + marked - population), F.least(drawn, marked)
    every = ways(population, drawn)
    odds = F.transform(F.sequence(low, high), lambda k: F.exp(ways(marked, k) + ways(population - marked, drawn - k) - every))
    state = lambda rest, k: F.struct(rest.alias("rest"), k.alias("k"))
    step = lambda s, p: state(s["rest"] - p, F.when(s["rest"] > p, s["k"] + 1).otherwise(s["k"]))
    return F.least(F.aggregate(odds, state(chance, low.cast("long")), step, lambda s: s["k"]), high.cast("long"))


def _log_factorial(n: Column) -> Column:
    """Stirling's series from 8 on, exact below."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.ln(x) - x + F.ln(6.283185307179586 * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * reduce(lambda a, b: a * b, [x] * 5))
    return F.when(n < 8, F.ln(F.factorial(F.least(n, F.lit(8)).cast("int")).cast("double"))).otherwise(series)
