"""Packing tokenized documents into as few training sequences as possible.

Documents become pieces of at most one sequence. Pieces are dealt to tasks at random, and each task
packs its own by vector best fit: a sequence has a capacity of tokens, of documents and of attention
cost, and a piece goes to the sequence that it fills best among those that hold it under every capacity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.tokens import word_encoder

#: Pieces that one task packs; each task leaves a few sequences part empty.
PER_TASK = 20_000
#: Bytes of ids that leave a Python process together.
PER_BATCH = 1 << 22


def token_pieces(
    docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than ``size``.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids`` (binary, little-endian unsigned 32-bit). A null or empty text is one piece with the end id
    alone. Rows that repeat an id are documents of their own. Other columns are ignored.
    """

    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            rows, places, pieces, held = [], [], [], 0
            for row, (ids, _) in enumerate(encoder.encode(x.as_py() for x in batch.column(1))):
                data = np.append(ids, end_id).astype("<u4").tobytes()
                for place, at in enumerate(range(0, len(data), 4 * size)):
                    rows.append(row)
                    places.append(place)
                    pieces.append(data[at : at + 4 * size])
                held += len(data)
                if held > PER_BATCH or row == batch.num_rows - 1:
                    columns = [batch.column(0).take(pa.array(rows)), pa.array(places, pa.int32()), pa.array(pieces, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, [id_col, "piece", "ids"])
                    rows, places, pieces, held = [], [], [], 0

    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(cut, f"`{id_col}` {kind}, piece int, ids binary").select(
        id_col,
        "piece",
        (F.lit(size) * F.col("piece").cast("long")).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def pack(pieces: DataFrame, size: int = 2048, max_docs: int | None = None, max_cost: int | None = None) -> DataFrame:
    """Give each piece a place: adds ``sequence_id`` and ``offset`` (gapless from 0) to the columns of ``pieces``.

    ``pieces`` needs a column ``length`` (1 to ``size``). ``max_docs`` bounds the pieces of a sequence and ``max_cost`` the sum of
    their squared lengths, which is what attention within documents costs; by default neither binds.
    Pieces as long as a sequence get one each. Sequence ids have no meaning and no order. The table should be stored,
    not computed anew by each read; it is counted once to choose the number of tasks. Repeated rows
    are packed one by one; an empty table gives an empty one. Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    limits = np.array([size, max_docs or size, max_cost or size * size], np.float64)
    tasks = 1 + pieces.filter(F.col("length") < size).count() // PER_TASK

    def place(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        order = np.lexsort([group["__key"].to_numpy(), -lengths])
        sequence, offset = best_fit(lengths[order], limits)
        sequence += group["__task"].to_numpy().astype(np.int64) << 32
        placed = group.select(names).take(pa.array(order))
        return placed.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("__key", F.xxhash64(*names)).withColumn("__task", F.pmod("__key", F.lit(tasks)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    alone = F.col("length") >= size
    packed = dealt.filter(~alone).groupBy("__task").applyInArrow(place, schema)
    whole = pieces.filter(alone).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )
    return packed.unionByName(whole)


def best_fit(lengths: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length (longest first) under limits of tokens, pieces and squared lengths.

    Of the open sequences that hold a piece under every limit, it goes to the one whose remaining shares of the limits,
    after it, have the smallest norm.
    """
    room = np.empty((len(limits), len(lengths)))
    shortest = lengths.min(initial=limits[0])
    open_at, used = np.empty(0, np.int64), 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        need = np.array([n, 1, n * n])
        left = room[:, open_at] - need[:, None]
        fits = np.flatnonzero((left >= 0).all(axis=0))
        if len(fits):
            share = left[:, fits] / limits[:, None]
            best = fits[np.argmin((share * share).sum(axis=0))]
            at = open_at[best]
        else:
            at, used = used, used + 1
            room[:, at] = limits
            best, open_at = len(open_at), np.append(open_at, at)
        sequence[i], offset[i] = at, limits[0] - room[0, at]
        room[:, at] -= need
        if room[0, at] < shortest or room[1, at] < 1 or room[2, at] < shortest * shortest:
            open_at = np.delete(open_at, best)
    return sequence, offset
