"""The corpus operators applied to whole tables: each takes (spark, data_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.jaccard_join import jaccard_components
from tabular_insights.llm.line_dedup import remove_repeated_lines
from tabular_insights.llm.mixing import mix_sources, target_sizes
from tabular_insights.llm.packing import pack_documents
from tabular_insights.llm.personal_data import find_personal_data
from tabular_insights.llm.quality import judge_quality
from tabular_insights.llm.secret_scan import scan_secrets
from tabular_insights.llm.simhash import simhash_components
from tabular_insights.llm.source_divergence import source_divergence
from tabular_insights.llm.text import whole, word_count
from tabular_insights.llm.token_records import read_records, write_records
from tabular_insights.llm.urls import judge_urls
from tabular_insights.workspace import cut_lineage, work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that people labelled as good."""
    return table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, likelihood-ratio score and verdict of every document."""
    return judge_quality(table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


URL_RULES = [("com", "/", True), ("example.com", "/en/", False), ("www.example.com", "/en/", True),
             ("net", "/es/", False), ("net", "/fr/", False)]


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def source_targets(sizes: dict, share: float = 1.5) -> dict:
    """Tokens that each source gives the mix: weights 3, 1, 2 in turn by name, NULL last, 1.5 times all tokens."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    return target_sizes(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, share * sum(sizes.values()))


def sized_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(whole(F.col("text"))).alias("size"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of its words every document gives the mix, beside its source's target."""
    sized = cut_lineage(sized_documents(table(spark, data_dir, "documents")), "document_sizes")
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(sizes)
    taken = mix_sources(sized, targets).groupBy("doc_id").agg(F.sum("n_tokens").alias("taken"))
    def of_source(values: dict) -> Column:
        return F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(s)), F.lit(v)) for s, v in values.items()], F.lit(0))

    return sized.join(taken, "doc_id", "left").select(
        "doc_id", "size", of_source(sizes).cast("bigint").alias("source_size"), of_source(targets).cast("double").alias("target"),
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and position of every document's words."""
    return pack_documents(sized_documents(table(spark, data_dir, "documents")))


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Base spans counted by kind and as a digest, and all spans, each written kind:start:end."""
    def listed(which: str) -> str:
        return f"array_join(transform(filter(spans, s -> {which}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select("doc_id", *[F.expr(f"cast(size(filter(spans, s -> s.base and s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in kinds],
                        F.sha2(F.expr(listed("s.base")), 256).alias("base_sha256"), F.expr(listed("true")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of e-mail addresses, IP addresses, cards and phones in every document, with their places."""
    return span_report(find_personal_data(table(spark, data_dir, "documents")), ("email", "ip", "card", "phone"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each kind in every document, with their places."""
    return span_report(scan_secrets(table(spark, data_dir, "documents")), ("assign", "access", "hex"))


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, length and checksum of every document's token ids, read back from record files."""
    folder = work_path(spark, "token_records", uuid.uuid4().hex)
    index = write_records(table(spark, data_dir, "documents"), folder)
    return read_records(spark, folder, index)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    return remove_repeated_lines(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document: those linked by 90 % equal three-word shingles."""
    return jaccard_components(table(spark, data_dir, "documents"), shingle=3, percent=90)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document: those linked by SimHash fingerprints that differ in four bits at most."""
    return simhash_components(table(spark, data_dir, "documents"), shingle=4, bits=4)


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's word use lies from the others' in its language, and by which terms."""
    return source_divergence(table(spark, data_dir, "documents"))
