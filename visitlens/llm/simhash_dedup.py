"""Near duplicates by SimHash fingerprints that differ in a few bits.

Fingerprints are compared exactly, tile against tile, with numpy. Two fingerprints within
the radius agree on at least three of radius + 3 blocks of bits, so only fingerprints that share
three blocks meet (33 bits or so for a radius of 3); there they are sorted by population count, and a tile meets no tile whose
counts lie beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import durable
from visitlens.llm.components import connected_components

TILE = 512
#: Blocks of bits that two fingerprints must share to be compared. More make chance meetings rarer, and copies of each fingerprint more.
SHARED = 3


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash over the shingles of ``words`` words, each hashed with XXH64 (seed 42)."""
    from xxhash import xxh64_intdigest

    parts = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not parts:
        return 0
    shingles = zip(*(parts[i:] for i in range(words)), strict=False) if len(parts) > words else [parts]
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest id that its links reach, itself included. Texts are compared in lower case
    (A-Z). A text of fewer words is one shingle; a text without words, or null, has the
    fingerprint zero, which is linked like any other. Rows that repeat an id or a text are
    linked like others. Other columns are ignored.
    """

    def marks(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, words) for x in texts], np.uint64).view(np.int64))

    mark = F.pandas_udf(marks, "long")(text_col)
    marked = durable(docs.select(F.col(id_col).alias("id"), mark.alias("mark")))
    nodes = durable(marked.groupBy("mark").agg(F.min("id").alias("node")))
    groups = connected_components(_links(nodes, radius))
    named = nodes.join(groups, "node", "left").select("mark", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "mark").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join everything within the radius, without every pair of a crowded group."""
    count = min(radius + SHARED, 64)
    edges = [64 * i // count for i in range(count + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    shared = np.array([sum(some) for some in combinations(masks, max(count - radius, 0))], np.uint64).view(np.int64).tolist()
    blocks = [F.struct(F.lit(i).alias("block"), F.col("mark").bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(shared)]
    rows = nodes.select("node", "mark", F.bit_count("mark").alias("ones"), F.explode(F.array(*blocks)).alias("b"))
    dealt = rows.select("b.*", "ones", "mark", "node").repartition("block", "bits")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            if rest is not None:
                frame = pd.concat([rest, frame], ignore_index=True)
            if frame.empty:
                continue
            found = _within(frame, radius, 0 if rest is None else len(rest))
            yield pd.DataFrame(found, columns=["a", "b"])
            last = frame.iloc[-1:]
            near = (frame.block == last.block.iat[0]) & (frame.bits == last.bits.iat[0]) & (frame.ones >= last.ones.iat[0] - radius)
            rest = frame[near]

    return dealt.sortWithinPartitions("block", "bits", "ones", "mark").mapInPandas(compare, "a long, b long")


def _within(frame: pd.DataFrame, radius: int, old: int) -> np.ndarray:
    """Links among sorted rows; the first ``old`` rows have met each other before."""
    marks, nodes = frame.mark.to_numpy().view(np.uint64), frame.node.to_numpy()
    group = ((frame.block != frame.block.shift()) | (frame.bits != frame.bits.shift())).cumsum().to_numpy()
    place = group * 128 + frame.ones.to_numpy()  # ascending; rows of other groups are over 64 away
    reach = np.searchsorted(place, place + radius, side="right")
    label = np.arange(len(marks))
    links = []
    for top in range(0, len(marks), TILE):
        end = min(top + TILE, len(marks))
        for left in range(max(top, old // TILE * TILE), reach[end - 1], TILE):
            right = min(left + TILE, reach[end - 1])
            i, j = np.nonzero(np.bitwise_count(marks[top:end, None] ^ marks[None, left:right]) <= radius)
            i, j = i + top, j + left
            apart = label[i] != label[j]
            while apart.any():
                i, j = i[apart], j[apart]
                # One link for each row that starts one, then again for those still apart.
                high, first = np.unique(np.maximum(label[i], label[j]), return_index=True)
                links.append(np.stack([nodes[i[first]], nodes[j[first]]], axis=1))
                below = np.arange(len(label))
                below[high] = np.minimum(label[i], label[j])[first]
                while (below[below] != below).any():
                    below = below[below]
                label = below[label]
                apart = label[i] != label[j]
    return np.concatenate(links) if links else np.empty((0, 2), np.int64)
