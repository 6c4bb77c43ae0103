"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns documents again, except
the last, which returns the pieces of the sequences.  Stages can be run one
by one with their results stored in between; ``run`` chains them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_insights.llm.jaccard_join import jaccard_components
from tabular_insights.llm.line_dedup import repeated_lines, without_lines
from tabular_insights.llm.mixing import mix_sources
from tabular_insights.llm.packing import pack_documents
from tabular_insights.llm.quality import quality_verdict
from tabular_insights.llm.queries import source_targets, table, trusted_documents
from tabular_insights.llm.text import WORD, let, spaced_words, whole, word_count, word_slice
from tabular_insights.workspace import cut_lineage


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs``, kept in the struct ``doc``, with another text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return [new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Each row is judged on its own, also among equal ones; NULL and empty texts fail.
    """
    return docs.where(quality_verdict(docs, trusted_documents(spark, data_dir))["kept"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages found earlier; those that had nothing else go, and so do NULL and empty texts.

    Rows that share a doc_id each lose what any of them repeats; rows without one lose nothing.
    """
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(repeated_lines(docs), "doc_id", "left")
    rest = rows.select("doc", without_lines(whole(F.col("doc.text")), F.col("gone")).alias("rest"))
    return rest.where(F.col("rest").rlike(WORD)).select(*with_text(docs, F.col("rest")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Rows that share a doc_id are one document, so they stay or go together.
    Rows without a doc_id and documents without words have no copies and stay.
    """
    copies = jaccard_components(docs, shingle=5, percent=80).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the shares of the mix.

    A row holds what one pass over its source takes of a document, so a
    document may come twice, and in part.  Rows that share a doc_id but not
    their text or source are documents of their own; of equal rows, each
    gives what one alone would.  Documents without words give nothing.
    """
    key = F.struct("doc_id", F.xxhash64("source", "text").alias("content"))
    sized = cut_lineage(docs.select(key.alias("doc_id"), "source", word_count(whole(F.col("text"))).alias("size")).distinct(), "mix_documents")
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    taken = mix_sources(sized, source_targets(sizes)).groupBy(F.col("doc_id").alias("key"), "pass_no").agg(
        F.sum("n_tokens").alias("taken"), F.sort_array(F.collect_list(F.struct("first_token", "n_tokens"))).alias("runs"))
    text = F.col("doc.text")
    mixed = let(spaced_words(text), lambda spaced: F.when(F.size(spaced) == F.col("taken"), text).otherwise(
        F.array_join(F.transform("runs", lambda r: word_slice(spaced, r["first_token"], r["n_tokens"])), "")))
    return (docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc")).join(taken, "key")
            .select("doc", mixed.alias("mixed")).select(*with_text(docs, F.col("mixed"))))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all sequences with their texts and places.

    Every row is packed, also among equal ones; ``copy`` tells rows with the
    same doc_id apart.  Documents without words need no place.
    """
    sized = docs.select("doc_id", "text", word_count(whole(F.col("text"))).alias("size")).where("size > 0")
    pieces = pack_documents(sized.select("doc_id", "size"))
    places = [c for c in pieces.columns if c not in ("doc_id", "copy")]
    of_row = pieces.groupBy("doc_id", "copy").agg(F.collect_list(F.struct(*places)).alias("pieces"))
    copies = sized.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("size")) - 1)
    cut = let(spaced_words(F.col("text")), lambda spaced: F.transform("pieces", lambda p: F.struct(
        *[p[c].alias(c) for c in places], word_slice(spaced, p["first_token"], p["n_tokens"]).alias("text"))))
    whole_text = F.transform("pieces", lambda p: F.struct(*[p[c].alias(c) for c in places], F.col("text").alias("text")))
    rows = copies.join(of_row, (copies["doc_id"].eqNullSafe(of_row["doc_id"])) & (copies["copy"] == of_row["copy"])).select(
        copies["doc_id"], copies["copy"], F.explode(F.when(F.size("pieces") == 1, whole_text).otherwise(cut)).alias("piece"))
    return rows.select("doc_id", "copy", "piece.*")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents table, each stage's result stored before the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
