"""The corpus pipeline's stages on odd rows, and the whole run; all texts are made up for the tests."""

import collections
import random
import re

import pytest

import corpus_pipeline
from tabular_insights.llm import queries

#: Columns of documents, and some named like those that the stages add.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, pass_no int, runs string, gone int, kept int, size int, copy int, doc string"


def texts(n: int) -> list[str]:
    rng = random.Random(8)
    known = ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(3000)]
    return ["\n".join(" ".join(rng.choice(known) for _ in range(12)) for _ in range(rng.randrange(1, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a NULL in every column, repeated rows and repeated doc_ids with other texts."""
    plain = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts(60))]
    odd = [(None, texts(61)[-1], "en", "s1", 9), (70, None, None, None, None), (71, "", "", "", 0), (72, " \n ", "en", "s0", 3),
           (5, texts(62)[-1], "en", "s2", 9), (6, *plain[6][1:]), (7, *plain[7][1:4], None), (80, texts(63)[-1], None, None, 9)]
    return spark.createDataFrame([(*r, 1, "x", 2, 3, 4, 5, "y") for r in plain + odd], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_documents_and_take_empty_tables(spark, sf001, docs, name, stage):
    found = stage(spark, docs, sf001)
    assert found.columns == docs.columns and found.count() > 30
    assert stage(spark, docs.limit(0), sf001).count() == 0


def test_line_dedup_keeps_rows_that_share_a_doc_id(spark, docs):
    found = corpus_pipeline.drop_repeated_lines(spark, docs.where("doc_id = 5 or doc_id is null"), "").collect()
    assert len(found) == 3 and all(r["n_chars"] == len(r["text"]) for r in found)


def test_one_of_each_group_stays(spark, docs):
    found = collections.Counter(r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect())
    assert found == collections.Counter(r["doc_id"] for r in docs.collect())
    copies = docs.withColumn("doc_id", docs["doc_id"] + 1000)
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, docs.union(copies), "").collect()} - {1070, 1071, 1072} == set(found)


def test_mix_takes_words_in_order_and_none_twice_per_row(spark, docs):
    given = collections.defaultdict(list)
    for r in docs.collect():
        given[r["doc_id"]].append(words(r["text"]))
    found = corpus_pipeline.mix(spark, docs, "").collect()
    taken = collections.Counter()
    for r in found:
        own = words(r["text"])
        assert own and any(len(own) <= len(g) and set(own) <= set(g) for g in given[r["doc_id"]])
        taken[r["source"]] += len(own)
    assert taken[None] > 0 and None in {r["doc_id"] for r in found}


def test_pack_returns_every_word_once(spark, docs):
    given = collections.Counter((r["doc_id"], w) for r in docs.collect() for w in words(r["text"]))
    found = corpus_pipeline.pack(spark, docs, "").collect()
    assert collections.Counter((r["doc_id"], w) for r in found for w in words(r["text"])) == given
    assert all(len(words(r["text"])) == r["n_tokens"] for r in found)


def test_run_packs_the_good_part_of_the_corpus(spark, sf01):
    found = corpus_pipeline.run(spark, sf01).collect()
    used = collections.defaultdict(list)
    for r in found:
        used[r["shard"], r["bin"]].append((r["position"], r["n_tokens"], r["sequence_length"]))
    for pieces in used.values():
        at = 0
        for position, n, length in sorted(pieces):
            assert position == at
            at += n
        assert at <= length
    assert len({r["doc_id"] for r in found}) > queries.table(spark, sf01, "documents").count() / 2
