"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it left and the folder of raw tables. All but the last
return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import exact_dedup, mixing, packing, quality_rules, simhash_dedup, tokens
from visitlens.llm.common import durable, numbered
from visitlens.session import run_dir


def _first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Of each ``group`` of rows, the one with the smallest ``doc_id``; one without an id only if no other has one."""
    named = rows.select("row", "doc_id").join(groups, "row")
    first = named.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").drop("row")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or fall outside the perplexity band of their language."""
    rows = numbered(docs)
    return rows.join(quality_rules.judge(rows, id_col="row").filter("kept").select("row"), "row", "left_semi").drop("row")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents whose texts differ in white space only."""
    rows = numbered(docs)
    return _first_of_each(rows, exact_dedup.exact_groups(rows, id_col="row").select("row", F.col("keep_id").alias("group")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = numbered(docs)
    groups = simhash_dedup.near_groups(rows, id_col="row", words=3, radius=3)
    return _first_of_each(rows, groups.select("row", F.col("component_id").alias("group")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents by source weights, some twice, into shards in random order.

    The draws depend on what a document holds and not on its place in the table. Equal rows are drawn equally often.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    levels = max(1, (tasks - 1).bit_length())
    rows = docs.withColumn("key", F.struct("doc_id", "source", F.sha2("text", 256)))
    drawn = mixing.mix(rows, levels=levels, id_col="key", carry=docs.columns).select("row", F.inline("places"))
    return drawn.repartition(1 << levels, "shard").sortWithinPartitions("shard", "place").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each piece of each document its place in a training sequence of 2,048 tokens."""
    pieces = packing.token_pieces(docs, tokens.vocabulary(), 2048)
    return packing.pack(durable(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), 2048)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_first_copies),
    ("near dedup", keep_one_of_similar),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
