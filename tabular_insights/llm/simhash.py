"""Near duplicates by SimHash fingerprints and deletion variants.

A fingerprint has one bit per bit of a 64-bit hash: 1 where more than half of
the text's shingles have it.  Fingerprints that differ in at most ``bits``
places link their documents.

Equal segments would need more segments than differing bits.  Cut into about
half as many, one segment differs by one bit at most, so every segment is
indexed once for each of its bits with that bit left out.  Linked
fingerprints then share a key, an equality join brings them together, and
counting their differing bits confirms or rejects the link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.components import connected_components, join_keys
from tabular_insights.workspace import cut_lineage

BITS = 64
SEED = 42
HASHES_AT_ONCE = 100_000
#: Groups up to this size are compared pair by pair, larger ones by following links.
FEW = 32
CROWD = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text whose A-Z are lower case already; 0 without words."""
    words = text.split()
    width = min(shingle, len(words))
    if not words:
        return 0
    n = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), SEED) for i in range(at, min(n, at + HASHES_AT_ONCE))]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def segments(bits: int) -> list[tuple[int, int]]:
    """First and last-but-one bit of the segments, of which one differs by at most one bit."""
    n = max(2, bits // 2 + 1)
    ends = [BITS * i // n for i in range(n + 1)]
    return list(zip(ends[:-1], ends[1:]))


def variant_keys(prints: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint its 64 keys: a segment without one of its bits, marked with that bit's number."""
    keys = []
    for first, end in segments(bits):
        for bit in range(first, end):
            segment = prints & np.uint64((1 << end) - (1 << first) - (1 << bit))
            # Moved to the lowest places, the segment leaves the highest ones free for the mark.
            keys.append(segment >> np.uint64(first) | np.uint64(bit << BITS - 6))
    return np.stack(keys, axis=1)


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def links_of_crowd(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of a large group which differ in at most ``bits`` places.

    Those reached by a link leave the search.  A very large group is parted
    first: of ``bits`` + 1 parts of a fingerprint a linked pair shares one.
    """
    if len(prints) > CROWD:
        ends = [BITS * i // (bits + 1) for i in range(bits + 2)]
        masks = [np.uint64((1 << end) - (1 << first)) for first, end in zip(ends[:-1], ends[1:])]
    else:
        masks = [np.uint64(0)]
    for mask in masks:
        part = prints & mask
        order = np.argsort(part, kind="stable")
        for left in np.split(prints[order], np.flatnonzero(np.diff(part[order])) + 1):
            queue: list[np.uint64] = []
            while len(left):
                if not queue:
                    queue, left = [left[0]], left[1:]
                one = queue.pop()
                near = differing(left, one) <= bits
                if near.any():
                    yield np.full(near.sum(), one), left[near]
                    queue += list(left[near])
                    left = left[~near]


def links(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) among fingerprints with equal keys; rows (key, print) arrive in order of key."""
    key, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in chain(batches, [None]):
        if batch is not None:
            key = np.concatenate([key, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
        if not len(key) or (batch is not None and key[0] == key[-1]):
            continue
        begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        # The last key may go on in the next batch.
        end = len(key) if batch is None else begins[-1]
        sizes = np.diff(np.append(begins, len(key)))
        group = np.repeat(np.arange(len(begins)), sizes)[:end]
        found = []
        few = np.flatnonzero(sizes[group] <= FEW)
        for step in range(1, FEW):
            one, other = few[:-step], few[step:]
            same = group[one] == group[other]
            if not same.any():
                break
            a, b = prints[one[same]], prints[other[same]]
            near = differing(a, b) <= bits
            found.append((a[near], b[near]))
        for g in np.flatnonzero(sizes > FEW):
            if begins[g] < end:
                found += links_of_crowd(prints[begins[g]:begins[g] + sizes[g]], bits)
        key, prints = key[end:], prints[end:]
        if found:
            pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*found)], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, i].astype(np.int64)) for i in (0, 1)], names=["a", "b"])


def simhash_components(docs: DataFrame, shingle: int = 5, bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id reachable by links.

    Two documents link when their fingerprints differ in at most ``bits``
    places.  A text with fewer words than a shingle is one shingle.  NULL,
    empty and blank texts have fingerprint 0 and link like any other.
    Repeated rows stay, each with the same result; columns other than doc_id
    and text are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch.column("text"), "")).cast(pa.large_binary())
            prints = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    def variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy().view(np.uint64)
            keys = variant_keys(prints, bits)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(prints, keys.shape[1]).view(np.int64))],
                                             names=["key", "print"])

    text = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    described = cut_lineage(text.mapInArrow(describe, f"doc_id {id_type}, print bigint"), "fingerprints")
    # Equal fingerprints are linked through their smallest doc_id and compared once.
    prints = cut_lineage(described.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "distinct_fingerprints")
    pairs = (prints.select("print").mapInArrow(variants, "key bigint, print bigint").repartition("key").sortWithinPartitions("key")
             .mapInArrow(lambda batches: links(batches, bits), "a bigint, b bigint"))
    linked = connected_components(pairs)
    classes = prints.join(linked, prints["print"] == linked["node"], "left").select("print", "first", "n", F.coalesce("component", "print").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("n"))
    n_prints, n_docs = prints.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    labelled = join_keys(classes.select("component", "print", F.col("n").alias("n_docs")), smallest, "component", n_prints)
    joined = join_keys(described, labelled.select("print", "component_id", F.col("n_docs").alias("n")), "print", n_docs)
    return joined.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
