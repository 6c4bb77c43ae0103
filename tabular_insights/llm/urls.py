"""URL filters: host and path rules, and a character language-model ratio for the rest.

URLs that the rules accept or reject train one smoothed variable-order Markov
model each.  A URL without a rule is judged by the difference of its
log-likelihoods under the two, divided by its length and held against a
threshold calibrated on rule-judged URLs that the models haven't seen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.text import ascii_lower

#: (host, path prefix, accepted)
Rule = tuple[str, str, bool]
ORDER = 3
PAD = "^" * ORDER
CLASSES = ("accepted", "rejected")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for a URL without ``://``."""
    cut = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, cut, 1)), F.regexp_extract(url, cut, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and outcome of the longest rule that fits, or NULLs; meant for lists written by hand."""
    text, outcome = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for name, prefix, accepted in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        text, outcome = F.when(fits, name + prefix).otherwise(text), F.when(fits, accepted).otherwise(outcome)
    return text, outcome


def model_text(host: Column, path: Column) -> Column:
    """What the models read: host and path over 37 characters, digits alike, with a start mark."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.concat(host, path)), "[0-9]", "0"), "[^a-z0./:_=~%-]", "*")
    return F.concat(F.lit(PAD), plain)


def grams(text: Column) -> Column:
    """Each character with the three before it."""
    return F.transform(F.sequence(F.lit(1), F.length(text) - ORDER), lambda i: F.substring(text, i, F.lit(ORDER + 1)))


def log_ratios(counts: DataFrame) -> DataFrame:
    """Log ratio of a character's smoothed probabilities after its context, per gram.

    ``counts`` has gram and a count per class, for every gram to be scored.
    Each order mixes its own relative frequencies with the next lower order's
    probability, which weighs as much as the context had different successors;
    a context never seen leaves the lower order as it is.
    """
    lower = None
    for k in range(ORDER + 1):
        level = counts.groupBy(F.expr(f"right(gram, {k + 1})").alias("gram")).agg(*[F.sum(c).alias(c) for c in CLASSES])
        level = level.withColumn("context", F.expr(f"left(gram, {k})"))
        context = level.groupBy("context").agg(*[F.sum(c).alias(f"{c}_n") for c in CLASSES],
                                               *[F.sum((F.col(c) > 0).cast("int")).alias(f"{c}_kinds") for c in CLASSES])
        level = level.join(context, "context")
        if lower is None:
            p = {c: (F.col(c) + 1) / (F.col(f"{c}_n") + 40) for c in CLASSES}
        else:
            level = level.withColumn("suffix", F.expr(f"right(gram, {k})")).join(lower, "suffix")
            p = {c: F.when(F.col(f"{c}_n") > 0, (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_p"))
                           / (F.col(f"{c}_n") + F.col(f"{c}_kinds"))).otherwise(F.col(f"{c}_p")) for c in CLASSES}
        level = level.select("gram", *[p[c].alias(f"{c}_p") for c in CLASSES])
        lower = level.withColumnRenamed("gram", "suffix")
    return level.select("gram", (F.log("accepted_p") - F.log("rejected_p")).alias("gain"))


def best_threshold(scored: DataFrame) -> float:
    """The score that best parts accepted from rejected URLs, both classes weighing alike."""
    bins = scored.groupBy(F.floor(F.col("score") * 50).alias("bin")).agg(
        F.sum(F.col("outcome").cast("int")).alias("good"), F.sum((~F.col("outcome")).cast("int")).alias("bad")).orderBy("bin").collect()
    good, bad = sum(r["good"] for r in bins), sum(r["bad"] for r in bins)
    if not good or not bad:
        return 0.0 if good == bad else -math.inf if good else math.inf
    best, threshold, below_good, below_bad = -1.0, 0.0, 0, 0
    for r in bins:
        if (value := (good - below_good) / good + below_bad / bad) > best:
            best, threshold = value, r["bin"] / 50
        below_good, below_bad = below_good + r["good"], below_bad + r["bad"]
    return threshold


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and score of every page.

    ``pages`` has page_id and url.  ``score`` is NULL where a rule decides.
    A URL without host and path has no characters to score and counts 0.
    Repeated rows are judged alike; other columns are left out.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, outcome = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), outcome.alias("outcome"),
                         model_text(F.col("host"), F.col("path")).alias("read"))
    held_out = F.pmod(F.xxhash64("read"), F.lit(5)) == 0
    seen = F.coalesce(F.col("outcome") & ~held_out, F.lit(False)), F.coalesce(~F.col("outcome") & ~held_out, F.lit(False))
    counts = (ruled.where(F.length("read") > ORDER)
              .select(*[s.cast("int").alias(c) for s, c in zip(seen, CLASSES)], F.explode(grams(F.col("read"))).alias("gram"))
              .groupBy("gram").agg(*[F.sum(c).alias(c) for c in CLASSES]))
    # At most 38 ** 4 grams exist, so the model has a fixed largest size.
    model = F.broadcast(log_ratios(counts))
    texts = (ruled.where((F.col("outcome").isNull() | held_out) & (F.length("read") > ORDER)).groupBy("read")
             .agg(F.max("outcome").alias("outcome")))
    scores = (texts.select("read", "outcome", F.explode(grams(F.col("read"))).alias("gram")).join(model, "gram")
              .groupBy("read").agg(F.first("outcome").alias("outcome"), F.avg("gain").alias("score")))
    threshold = best_threshold(scores.where("outcome is not null"))
    # URLs may read alike although a rule fits only some of them, as rules tell upper from lower case.
    judged = ruled.join(scores.select("read", "score"), "read", "left")
    allowed = F.coalesce(F.col("outcome"), F.coalesce("score", F.lit(0.0)) >= F.lit(threshold))
    return judged.select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"),
                         F.when(F.col("rule").isNull(), F.coalesce("score", F.lit(0.0))).alias("score"))
