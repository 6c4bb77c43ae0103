"""Documents named by a table, found with few joined rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabular_insights.llm.sparing_joins import mark_named, may_be_named


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, f"text {i}") for i in [None, None, 5, 5, *range(3000)]], "doc_id bigint, text string")


@pytest.mark.parametrize("places", [64, 1 << 14])
@pytest.mark.parametrize("named", [[], [None], [5, 7, 7, None, 9999], list(range(0, 3000, 2))])
def test_marks_every_row_once(spark, docs, named, places):
    other = spark.createDataFrame([(i,) for i in named], "doc_id int")
    found = mark_named(docs, other, "found", places=places).collect()
    assert Counter(found) == Counter((*r, r["doc_id"] is not None and r["doc_id"] in named) for r in docs.collect())


def test_few_other_documents_reach_the_join(spark, docs):
    named = docs.where("doc_id % 10 = 0").select("doc_id")
    reaching = [r["doc_id"] for r in docs.where(may_be_named(docs, named)).collect()]
    assert set(range(0, 3000, 10)) <= set(reaching) and len(reaching) < 310


def test_places_cover_every_bit(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"))
    assert docs.where(may_be_named(docs, docs, places=128)).count() == 500
