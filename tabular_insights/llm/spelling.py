"""Group spelling variants: rare words one letter away from a much more frequent one.

Words meet by parts.  Cut into segments, two words that are one edit apart
agree on everything but one segment, so sorting by "all but one segment"
brings them together.  A block of such neighbours is indexed by position and
letter: one bit set per pair tells which words have that letter there.  All
words of the block then run through the index at once.  Per position, a few
bitwise operations move on the set of words matched without an error and the
sets matched with one, whose positions may be shifted from there on.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.workspace import cut_lineage

SEGMENTS = 3
BLOCK = 1024
LETTERS_PER_BLOCK = 1 << 24
WORDS_HELD = 500_000


def count_words(batches: Iterable[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    """Occurrences (word, n) of the words in some texts; A-Z count as lower case."""
    word, counts = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}"), Counter()

    def counted() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        counts.clear()
        return found

    for batch in batches:
        for text in pc.ascii_lower(pc.drop_null(batch.column("text"))):
            counts.update(word.findall(text.as_py()))
            if len(counts) > WORDS_HELD:
                yield counted()
    yield counted()


def part_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (length, part, word, n): each word under all but one of its segments.

    A word meets words of its own length under ``length``, and words that
    lack one of its letters under one less.  Segments are cut for the shorter
    of the two, so the extra letter belongs to the segment that is left out.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            some = batch.slice(at, BLOCK)
            rows = []
            for word, n in zip(some.column("word").to_pylist(), some.column("n").to_pylist()):
                for length in (len(word), len(word) - 1):
                    for i in range(SEGMENTS):
                        first, end = length * i // SEGMENTS, length * (i + 1) // SEGMENTS
                        rows.append((length, f"{i}{word[:first]} {word[len(word) - length + end:]}", word, n))
            length, part, word, n = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(length, pa.int32()), pa.array(part), pa.array(word), pa.array(n, pa.int64())],
                                             names=["length", "part", "word", "n"])


def near_pairs(words: list[str], others: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of each of the ``words``, all of ``length`` letters, and of those ``others`` that are one edit away.

    ``others`` have as many letters or one more.
    """
    letters = np.array([w.encode("latin-1") for w in others], f"S{length + 1}").view(np.uint8).reshape(len(others), length + 1)
    queries = np.array([w.encode("latin-1") for w in words], f"S{length}").view(np.uint8).reshape(len(words), length)
    alphabet, queries = np.unique(queries, return_inverse=True)
    queries = queries.reshape(len(words), length)
    width = -(-len(others) // 64)

    def bit_sets(rows: np.ndarray) -> np.ndarray:
        packed = np.packbits(rows, axis=1, bitorder="little")
        return np.pad(packed, ((0, 0), (0, 8 * width - packed.shape[1]))).view(np.uint64)

    def having(position: int) -> np.ndarray:
        """For each letter the set of the others with it at the position."""
        return bit_sets(letters[:, position] == alphabet[:, None])

    exact = np.full((len(words), width), ~np.uint64(0))
    replaced, longer = np.zeros_like(exact), np.zeros_like(exact)
    here = having(0)
    for i in range(length):
        after = having(i + 1)
        same, shifted = here[queries[:, i]], after[queries[:, i]]
        # One letter more: it stands at i or before, and the rest is shifted by one.
        longer = (longer | exact) & shifted
        replaced = replaced & same | exact & ~same
        exact &= same
        here = after
    is_longer = bit_sets((letters[:, length] != 0)[None])
    near = replaced & ~is_longer | (longer | exact) & is_longer
    found = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little", count=len(others))
    return np.nonzero(found)


def variants(batches: Iterable[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """Pairs (word, near, n) of words one edit apart, n being the near one's; rows arrive in order of length and part.

    A block ends where a part ends, so that all words with equal parts meet.
    """
    def compared(block: list[tuple]) -> Iterator[pa.RecordBatch]:
        length = block[0][0]
        counts = {word: n for _, _, word, n in block}
        words, others = [w for w in counts if len(w) == length], list(counts)
        step = max(64, min(block_rows, LETTERS_PER_BLOCK // length))
        for at in range(0, len(words), step):
            for start in range(0, len(others), step):
                some, index = words[at:at + step], others[start:start + step]
                pairs = [(some[i], index[j]) for i, j in zip(*near_pairs(some, index, length))]
                pairs += [(b, a) for a, b in pairs if len(b) > length]
                yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in pairs], pa.string()), pa.array([b for _, b in pairs], pa.string()),
                                                  pa.array([counts[b] for _, b in pairs], pa.int64())], names=["word", "near", "n"])

    block: list[tuple] = []
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    for row in rows:
        if block and (row[0] != block[-1][0] or len(block) >= block_rows and row[1] != block[-1][1]):
            yield from compared(block)
            block = []
        block.append(row)
    if block:
        yield from compared(block)


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, block_rows: int = BLOCK) -> DataFrame:
    """Every word with the usual spelling it is a variant of: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters (A-Z, a-z and those from U+00C0 to
    U+00FF) with at least ``least_length`` letters and ``least_count``
    occurrences ``n``.  Of the ``n_near`` words that differ by one inserted,
    deleted or replaced letter, ``form`` is the most frequent one, if it
    occurs at least ``times`` as often; equally frequent ones go by code
    point.  ``root`` follows forms to the last.

    NULL and empty texts have no words.  Repeated rows count as often as they
    come; columns other than text are left out.
    """
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: count_words(batches, least_length), "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = cut_lineage(counted.where(F.col("n") >= least_count), "word_counts")
    pairs = (words.mapInArrow(part_keys, "length int, part string, word string, n bigint").repartition("length", "part")
             .sortWithinPartitions("length", "part").mapInArrow(
                 lambda batches: variants(batches, block_rows), "word string, near string, n bigint"))
    # Pairs that agree on several parts are found more than once.
    nearest = pairs.groupBy("word").agg(F.size(F.collect_set("near")).cast("bigint").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= times * F.col("n")
    found = cut_lineage(words.join(nearest, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "spelling_forms")

    # Each form is so much more frequent that chains are short; every round doubles how far a word looks.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    longest = math.log(max(1.0, most / least_count), times) if times > 1 else most
    for _ in range(math.ceil(math.log2(max(1.0, longest)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
