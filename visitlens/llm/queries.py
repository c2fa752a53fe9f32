"""The corpus operators applied to whole tables of one folder.

Each function takes a session and the folder that holds the tables as Parquet, and returns a digest of
the operator's result for every row: counts and checksums in place of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from secrets import token_hex

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import (
    chat_format,
    exact_dedup,
    lexical_search,
    line_dedup,
    mixing,
    packing,
    pseudonyms,
    quality_rules,
    simhash_dedup,
    span_dedup,
    tokens,
    url_rules,
    whitening,
)
from visitlens.llm.common import durable

#: Documents longer than this do not fit a training sequence.
SEQUENCE = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays, the size of its group and a checksum of its text."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash over three-word shingles and its group of documents at most 3 bits apart."""
    return simhash_dedup.near_groups(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: bytes and tokens of its text, and whether it is too long for a sequence."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = tokens.with_token_counts(docs, tokens.vocabulary(vocabulary))
    size = F.octet_length("text").cast("long").alias("n_bytes")
    return counted.select("doc_id", size, "n_tokens").withColumn("over_limit", F.col("n_tokens") > SEQUENCE)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: allow or block by its URL. A page's label is that of the document with its id: bad if toxic or of low quality."""
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return url_rules.judge_urls(table(spark, folder, "pages"), labels)


def personal_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, and the number of values replaced.

    Without a key, one is drawn for this call and forgotten: equal values stay linked within the result, and nobody can take them back.
    """
    return pseudonyms.pseudonymize(table(spark, folder, "documents"), key or token_hex(32))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    return mixing.mix(table(spark, folder, "documents")).drop("places")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: measures of repetition and symbols, and whether it passes the quality rules."""
    return quality_rules.judge(table(spark, folder, "documents"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words removed because an earlier document holds them in a sequence of 50, and a checksum of the rest."""
    return span_dedup.remove_repeats(table(spark, folder, "documents")).drop("kept_text")


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per piece of a document: its tokens' checksum and its place in a training sequence."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokens.vocabulary(vocabulary), SEQUENCE)
    return packing.pack(durable(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), SEQUENCE)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per benchmark item: the 20 documents that share its most telling terms."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its place along the four directions of greatest variance, in standard deviations."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines dropped because at least three documents hold them, and a checksum of the rest."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents")).drop("kept_text")


def chat_digest(rows: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the output.

    Returns per conversation ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed per turn), ``loss_chars`` and ``loss_sha256``
    (of the texts that a model learns from) and ``formatted_chars``.
    """
    fields = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turns arrive in order, conversation by conversation."""
        state = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if state is None or row["position"] == 0:
                    out += [] if state is None else [_closed(state)]
                    state = {"conv_id": row["conv_id"], "turns": sha256(), "loss": sha256(), "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                for turn in chat_format.read_back(row["formatted"]):
                    state["n_turns"] += 1
                    state["turns"].update(f"{turn['role']}\n{turn['text']}\n".encode())
                state["formatted_chars"] += len(row["formatted"])
                if row["loss_start"] is not None:
                    learnt = chat_format.unescape(row["formatted"][row["loss_start"] : row["loss_start"] + row["loss_length"]])
                    state["loss"].update(learnt.encode())
                    state["loss_chars"] += len(learnt)
            yield pa.RecordBatch.from_pylist(out, schema=fields)
        if state is not None:
            yield pa.RecordBatch.from_pylist([_closed(state)], schema=fields)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chat_format.format_turns(rows).mapInArrow(read, schema)


def _closed(state: dict) -> dict:
    return state | {"turns_sha256": state["turns"].hexdigest(), "loss_sha256": state["loss"].hexdigest()}
