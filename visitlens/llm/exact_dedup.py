"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own content says so, which gives equal texts equal chunks. Chunk
texts are moved once, to prove that each chunk identifier stands for one chunk text.
After that, documents are compared by their short ordered lists of identifiers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.common import SPACES, durable

#: A chunk has 256 to 4,096 characters and ends where two letters a-f, a character that is
#: no small letter and two letters a-f meet: about every 600 characters of European text.
#: Text without such a place is cut at the greatest length.
CHUNK = r"(?s).{256,4096}?[a-f]{2}[^a-z][a-f]{2}|.{1,4096}"


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    identifier: Callable[[Column], Column] = lambda chunk: F.xxhash64(chunk),
) -> DataFrame:
    """Group documents whose texts are equal once each run of white space is one blank.

    Returns one row per input row: the id, ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept`` (whether this is the row that stays) and ``text_sha256`` of
    the normalised text in UTF-8. A null text counts as empty, and empty texts are equal to
    each other. Rows that repeat an id and its text count in the group size and are all kept.
    Other columns are ignored. ``identifier`` maps a chunk to a long; where two chunk
    texts share one, they are told apart by number, so any function gives right groups.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACES, " ")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    recipes = durable(
        texts.select(
            "id",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(chunks, identifier).alias("recipe"),
            F.lit(None).cast("array<int>").alias("variants"),
        )
    )
    known = texts.select(F.explode(chunks).alias("chunk")).distinct().withColumn("chunk_id", identifier(F.col("chunk")))
    shared = durable(known.groupBy("chunk_id").count().filter("count > 1").select("chunk_id"))
    if not shared.isEmpty():
        recipes = recipes.drop("variants").join(_variants(texts, chunks, known, shared, identifier), "id", "left")
    keys = ["recipe", "variants"]
    # Stored, so that Spark can split the join on a recipe that very many documents share.
    groups = durable(recipes.groupBy(keys).agg(F.min("id").alias("first"), F.count("*").alias("size")).filter("size > 1"))
    same = [recipes[k].eqNullSafe(groups[k]) if k == "variants" else recipes[k] == groups[k] for k in keys]
    keep = F.coalesce("first", "id")
    return recipes.join(groups, same, "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def _variants(texts: DataFrame, chunks: Column, known: DataFrame, shared: DataFrame, identifier: Callable) -> DataFrame:
    """Per document, in text order, the numbers of its chunks among chunks with the same identifier."""
    numbered = known.join(shared, "chunk_id").withColumn(
        "variant", F.row_number().over(Window.partitionBy("chunk_id").orderBy("chunk"))
    )
    places = texts.select("id", F.posexplode(chunks).alias("at", "chunk"))
    found = places.join(numbered.select("chunk", "variant"), "chunk")
    listed = F.array_sort(F.collect_set(F.struct("at", "variant")))
    return found.groupBy("id").agg(F.transform(listed, lambda x: x["variant"]).alias("variants"))
