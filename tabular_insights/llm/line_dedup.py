"""Remove passages that repeat across documents.

A passage is two neighbouring lines of text or more, or one line of over 50
words.  A digest rolls over every pair of neighbouring lines, so a repeated
passage is found wherever it starts and whatever surrounds it.  The first
occurrence of a pair, by doc_id and position, stays; lines of later ones go.
The first occurrence of a line is never part of a later pair, so no line is
lost altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.text import WORD, let, whole

#: Matches over 50 words.  Its parts never give back what they took, so long lines take linear time.
LONG_LINE = r"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){50}+[^\x20\x09-\x0D]"


def digest(value: Column) -> Column:
    """SHA-256, which stands for the text itself: no two texts are known to share one."""
    return F.unhex(F.sha2(value, 256))


def passages(lines: Column) -> Column:
    """Array of (first, last, hash) of all pairs of neighbouring lines and all long lines.

    Blank lines don't part neighbours.  They belong to the line before them,
    or to the first line of text when they lead.
    """
    def found(lines: Column, at: Column, digests: Column) -> Column:
        first = lambda k: F.when(k == 0, 0).otherwise(F.get(at, k))
        last = lambda k: F.coalesce(F.get(at, k + 1), F.size(lines)) - 1
        passage = lambda begin, end, value: F.struct(first(begin).alias("first"), last(end).alias("last"), value.alias("hash"))
        pairs = F.transform(digests, lambda d, k: passage(k - 1, k, digest(F.concat(F.get(digests, k - 1), d))))
        single = F.transform(digests, lambda d, k: passage(k, k, F.when(F.get(lines, F.get(at, k)).rlike(LONG_LINE), d)))
        return F.filter(F.concat(pairs, single), lambda p: p["hash"].isNotNull())

    def with_text(lines: Column) -> Column:
        return F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(WORD), i)), lambda i: i.isNotNull())
    return let(lines, lambda lines: let(with_text(lines), lambda at: let(
        F.transform(at, lambda i: digest(F.get(lines, i))), lambda digests: found(lines, at, digests))))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Numbers (from 0) of the lines that occurred before: doc_id and the array gone, for documents that have any."""
    found = docs.select("doc_id", F.inline(passages(F.split(whole(F.col("text")), "\n"))))
    repeated = (found.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("kept"))
                .where("n > 1").select("hash", "kept"))
    # A pair may overlap its own first occurrence, as in three equal lines; what they share stays.
    begin = F.when(F.col("doc_id") == F.col("kept.doc_id"), F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    return (found.join(repeated, "hash").select("doc_id", begin.alias("first"), "last").where("first <= last")
            .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("gone")))


def without_lines(text: Column, gone: Column) -> Column:
    """The text without the lines of the given numbers; unchanged where ``gone`` is NULL."""
    def rest(lines: Column) -> Column:
        numbers = F.array_except(F.transform(lines, lambda line, i: i), gone)
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")
    return F.when(gone.isNull(), text).otherwise(let(F.split(text, "\n"), rest))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document without the passages that occurred before: doc_id, text, n_lines and n_removed.

    A NULL text counts as one empty line.  Rows that share a doc_id can't be
    told apart, so they should be made unique first; given all the same, each
    such row loses what any of them repeats.  Columns other than doc_id and
    text are left out.
    """
    texts = docs.select("doc_id", whole(F.col("text")).alias("text"))
    return texts.join(repeated_lines(docs), "doc_id", "left").select(
        "doc_id", without_lines(F.col("text"), F.col("gone")).alias("text"),
        F.size(F.split("text", "\n")).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_removed"))
