"""Best-fit packing of documents into sequences of several permitted lengths.

Pieces are placed largest first, each into the open bin that it fills best.
When none has room, a bin opens at the length that is cheapest per token the
remaining pieces could still put into it: short sequences cost more by their
number, long ones by attention, which grows with the square of the length.  At the end every bin shrinks to
the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096)
SEQUENCE_COST = 32
#: Length at which attention costs as much as all other work on a token: six times a model's width, here 4,096.
ATTENTION_LENGTH = 24_576
ROWS_PER_SHARD = 50_000


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, sequence_cost: int = SEQUENCE_COST) -> tuple[list[int], list[int]]:
    """Bin number of each piece and the final length of each bin.

    Every size is between 1 and the largest length.  ``sequence_cost`` is what
    a sequence costs besides its tokens, in tokens.
    """
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    left = int(sum(sizes))
    bins, used = [0] * len(sizes), []
    room: list[tuple[int, int]] = []  # (free tokens, bin) of the open bins, in order
    for i in order:
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            fitting = [n for n in lengths if n >= size]
            free = min(fitting, key=lambda n: ((n + n * n / ATTENTION_LENGTH + sequence_cost) / min(n, left), n))
            b = len(used)
            used.append(0)
        bins[i] = b
        used[b] += size
        left -= size
        if free > size:
            insort(room, (free - size, b))
    return bins, [lengths[bisect_left(lengths, n)] for n in used]


def pack_documents(sizes: DataFrame, lengths: Sequence[int] = LENGTHS, sequence_cost: int = SEQUENCE_COST,
                   rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """Place every document's tokens: one row per piece.

    ``sizes`` has doc_id and size.  A document longer than the largest length
    is cut into pieces of that length and a rest.  Returns doc_id, copy,
    first_token and n_tokens of the piece, its sequence (shard and bin), its
    position there and the sequence's length.

    Documents spread over shards by hash, and each shard is packed on its
    own, so no task sees more than its share.  Only ids and sizes travel.
    A NULL, zero or negative size needs no room and gives no row.  Repeated
    doc_ids are told apart by ``copy``, which counts from 0 in order of size.
    """
    longest = max(lengths)
    rows = sizes.select("doc_id", F.col("size").cast("bigint").alias("size")).where("size > 0")
    shards = max(1, -(-sizes.count() // rows_per_shard))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "size"], kind="stable")
        group["copy"] = group.groupby("doc_id", dropna=False).cumcount()
        parts = -(-group["size"].to_numpy() // longest)
        out = group.loc[group.index.repeat(parts)].reset_index(drop=True)
        nth = np.arange(len(out)) - np.repeat(np.cumsum(parts) - parts, parts)
        out["first_token"] = nth * longest
        out["n_tokens"] = np.minimum(out["size"] - out["first_token"], longest)
        out["bin"], ends = pack(out["n_tokens"].tolist(), lengths, sequence_cost)
        out["sequence_length"] = [ends[b] for b in out["bin"]]
        out["position"] = out.groupby("bin")["n_tokens"].cumsum() - out["n_tokens"]
        return out[["doc_id", "copy", "first_token", "n_tokens", "shard", "bin", "position", "sequence_length"]]

    kind = sizes.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("shard").applyInPandas(
        place, f"doc_id {kind}, copy bigint, first_token bigint, n_tokens bigint, shard bigint, bin bigint, "
               "position bigint, sequence_length bigint")
