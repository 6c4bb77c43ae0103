"""Finding documents that a table names, without shuffling all texts.

Bitmaps of fixed size tell for most documents whether they are named.  Only
the others are joined with the table, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.text import number_array

PLACES = 1 << 20


def may_be_named(docs: DataFrame, named: DataFrame, key: str = "doc_id", places: int = PLACES) -> Column:
    """Whether a row's key may be among those of ``named``: true for all of them, and for others that share a place."""
    # Equal keys of different types have different hashes.
    place = F.pmod(F.xxhash64(F.col(key).cast(docs.schema[key].dataType)), F.lit(places))
    words = named.select(place.alias("place")).groupBy(F.expr("cast(place div 64 as int)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    bits = [0] * (places // 64)
    for row in words.collect():
        bits[row["word"]] = row["bits"]
    word = F.get(number_array(bits, "bigint"), (place / 64).cast("int"))
    return F.getbit(word, (place % 64).cast("int")) == 1


def mark_named(docs: DataFrame, named: DataFrame, out: str, key: str = "doc_id", places: int = PLACES) -> DataFrame:
    """Every row of ``docs``, with a column ``out`` that tells whether its key is in ``named``; a NULL key never is.

    Rows that the bitmap of ``named`` lets through by chance go into a second
    one, so a row has to be joined only if it is in both.
    """
    keys = named.select(F.col(key).cast(docs.schema[key].dataType)).where(F.col(key).isNotNull()).distinct()
    may = may_be_named(docs, keys, key, places)
    by_chance = docs.where(may).select(key).join(keys, key, "left_anti")
    unsure = may & may_be_named(docs, by_chance, key, places)
    joined = docs.where(unsure).join(keys.withColumn(out, F.lit(True)), key, "left")
    return docs.where(~unsure).withColumn(out, may).unionByName(joined.withColumn(out, F.coalesce(out, F.lit(False))))
