"""Document quality rules: text statistics, then a hashed n-gram likelihood ratio.

A document that passes the plain rules is scored by how much likelier its
words and word pairs are among trusted documents than in the whole corpus.
Both n-gram distributions are multinomials over a fixed number of hash
buckets, so their size doesn't grow with the vocabulary.  The score is the
mean log ratio per n-gram, and every document is held against one threshold:
no draw is involved, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.sparing_joins import mark_named, may_be_named
from tabular_insights.llm.text import WORD, let, number_array, pieces, whole, words
from tabular_insights.operators.ranking import exact_quantiles
from tabular_insights.workspace import cut_lineage

SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 14
TRUSTED_KEPT = 0.995
WINDOW = 5


def repeated_window_words(hashes: Column, size: int = WINDOW) -> Column:
    """Number of words covered by windows of ``size`` words found at least twice.

    ``hashes`` holds one number per word.  Windows are compared by 64-bit
    hash; only texts with an equal pair go on to sort theirs by position.
    """
    # Near the end a window holds fewer words; each such length occurs once, so it equals no other.
    windows = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, size)]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.coalesce(F.get(starts, i + 1) - p, F.lit(size)), F.lit(size)))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeats(found: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(found, i - 1)["h"] == x["h"], F.lit(False)) \
                | F.coalesce(F.get(found, i + 1)["h"] == x["h"], F.lit(False))
        return let(F.sort_array(F.transform(F.filter(found, twin), lambda x: x["i"])), covered)

    def counted(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(F.sort_array(placed), repeats))

    return let(windows, counted)


def pair_hashes(hashes: Column) -> Column:
    """A number for each word and its successor."""
    return F.transform(hashes, lambda h, i: F.hash(h, F.get(hashes, i + 1)))


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.hash(w))


def half_of(doc_id: str) -> Column:
    """The half (0 or 1) that a trusted document is in."""
    return F.pmod(F.hash(doc_id), F.lit(2))


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> tuple[list[float], ...]:
    """Log of trusted over corpus probability per hash bucket, with add-one smoothing.

    Counts cover every document, and again those with a doc_id in ``trusted``.
    The first result is fitted on both halves of these, the others on half 0
    and on half 1.  Only bucket totals, whose number is fixed, come back to
    the driver.
    """
    ngrams = let(word_hashes(whole(F.col("text"))), lambda h: F.concat(h, pair_hashes(h)))
    counts = (mark_named(docs, trusted, "trusted").select(F.when(F.col("trusted"), half_of("doc_id")).alias("half"), F.explode(ngrams).alias("ngram"))
              .select("half", F.pmod("ngram", F.lit(buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count_if(F.col("half") == 0).alias("first"),
                                     F.count_if(F.col("half") == 1).alias("second")).collect())
    corpus, first, second = [1] * buckets, [1] * buckets, [1] * buckets
    for row in counts:
        corpus[row["bucket"]] += row["corpus"]
        first[row["bucket"]] += row["first"]
        second[row["bucket"]] += row["second"]

    def ratios(target: list[int]) -> list[float]:
        shift = math.log(sum(corpus) / sum(target))
        return [math.log(t / c) + shift for t, c in zip(target, corpus)]
    return ratios([a + b - 1 for a, b in zip(first, second)]), ratios(first), ratios(second)


def likelihood_ratio(hashes: Column, log_ratios: list[float]) -> Column:
    """Mean log ratio over the n-grams of a text's word hashes; 0 for a text without words."""
    weights = number_array(log_ratios, "double")
    weight = lambda ngram: F.get(weights, F.pmod(ngram, F.lit(len(log_ratios))))
    gains = F.transform(hashes, lambda h, i: weight(h) + weight(F.hash(h, F.get(hashes, i + 1))))
    total = F.aggregate(gains, F.lit(0.0), lambda so_far, gain: so_far + gain)
    return F.when(F.size(hashes) == 0, 0.0).otherwise(total / (2 * F.size(hashes)))


def quality_verdict(docs: DataFrame, trusted: DataFrame, trusted_kept: float = TRUSTED_KEPT, buckets: int = BUCKETS) -> Column:
    """What the rules say of a document, as an expression over its column text.

    The models and the threshold are fitted on ``docs``, which has doc_id and
    text; ``trusted`` has the doc_ids of documents known to be good.  All of
    them shape the target distribution.  The threshold lets through the share
    ``trusted_kept`` of them, each scored by a distribution of the half that
    it isn't in, so that no n-gram of its own has raised its score.  Without
    trusted documents only the plain rules decide.  A NULL text counts as
    empty and fails them.

    The result is a struct of n_words, n_repeat_words, score, base_failed and kept.
    """
    docs = docs.select("doc_id", "text")
    trusted = trusted.select("doc_id").where("doc_id is not null").distinct()
    ratios, first, second = fit_log_ratios(docs, trusted, buckets)
    text = whole(F.col("text"))
    score = lambda fitted: let(word_hashes(text), lambda h: likelihood_ratio(h, fitted))
    # Texts are scored before the join, which then shuffles numbers only.
    scores = (docs.where(may_be_named(docs, trusted)).select("doc_id", F.when(half_of("doc_id") == 0, score(second)).otherwise(score(first)).alias("score"))
              .join(trusted, "doc_id").select("score"))
    found = exact_quantiles(cut_lineage(scores, "trusted_scores"), [], "score", {"threshold": 1 - trusted_kept}).first()
    threshold = found and found["threshold"]
    threshold = -math.inf if threshold is None else threshold

    def judged(found: Column) -> Column:
        failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
        return F.struct(*[found[c].alias(c) for c in ("n_words", "n_repeat_words", "score")], failed.alias("base_failed"),
                        (~failed & (found["score"] >= F.lit(threshold))).alias("kept"))
    return let(word_hashes(text), lambda h: let(F.struct(
        F.size(h).cast("bigint").alias("n_words"), repeated_window_words(h).cast("bigint").alias("n_repeat_words"),
        likelihood_ratio(h, ratios).alias("score")), judged))


def judge_quality(docs: DataFrame, trusted: DataFrame, **settings) -> DataFrame:
    """Statistics, score and verdict of every document.

    Arguments are those of ``quality_verdict``.  Repeated rows are judged one
    by one, and columns other than doc_id and text are left out.
    """
    text = whole(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return docs.select(
        "doc_id", quality_verdict(docs, trusted, **settings).alias("_found"),
        # Each white-space character ends one piece, and the text's end the last.
        (F.length(text) - F.size(pieces(text)) + 1).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")).select(
        "doc_id", "_found.n_words", "word_chars", "n_symbols", "n_dup_lines", "_found.n_repeat_words", "_found.score",
        "_found.base_failed", "_found.kept")
