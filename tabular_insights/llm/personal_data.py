"""Find personal data by aggregating weak labels.

Exact patterns give spans that are always reported.  Looser patterns propose
more, such as a phone number without a country code.  Three labelers vote on
every span: a strict format (regex), a list of known values (gazetteer) and
the words before it (context).  Expectation-maximisation estimates how
reliable each labeler is without any labelled text, and the resulting
probabilities train a logistic classifier over the spans' features, which
decides about the proposed ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.text import let, whole
from tabular_insights.workspace import cut_lineage

KINDS = ("email", "ip", "card", "phone")
#: Possessive repeats match what greedy ones would here and need no memory per repeat.
#: A match begins where a run of its characters does, or where the last match ended, so long runs take linear time.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9./])[0-9]{4}(?:[./][0-9]{4}){3}(?![0-9./])",
    "phone": r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
}
#: What a text must contain for a pattern to match at all.
MARKS = {"email": ("@", r"[(\[]at[)\]]"), "ip": (r"[0-9]\.[0-9]", r":[0-9A-Fa-f]{1,4}:"), "card": (r"[0-9]{2}|[0-9][\x20-][0-9]", r"[0-9]{4}[./][0-9]{4}"),
         "phone": (r"\+[0-9]", r"[0-9]{3}[.-][0-9]{4}")}
KNOWN = {
    "email": r"(?i)(?:com|net|org|edu|gov|info|io|de|fr|es|uk|eu|us)$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.|^[23][0-9A-Fa-f]{3}:",
    "card": r"^(?:4|5[1-5]|3[47]|6011|65)",
    "phone": r"^(?:\+(?:1|33|34|44|49)[^0-9]|\(?[2-9][0-9]{2})",
}
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|login)\b",
    "card": r"(?i)\b(?:card|visa|credit|payment|mastercard)\b",
    "phone": r"(?i)\b(?:tel|telephone|phone|call|fax|mobile)\b",
}
REACH = 40
BLOCK = 256
VOTES = ("format", "known", "context")


def is_exact(kind: str, match: Column) -> Column:
    """Whether a match of the exact pattern has valid numbers."""
    digits = F.translate(match, " -().+", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
        luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))
        return F.when(F.length(digits).between(12, 19), luhn % 10 == 0).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, match, before): every match with its offset and the text just before it.

    A text without its matches falls into gaps; adding up the lengths gives
    the offsets.  The sums run over blocks, so many matches stay affordable.
    """
    def placed(found: Column, gaps: Column) -> Column:
        lengths = F.transform(found, lambda m, i: F.length(m) + F.length(F.get(gaps, i)))
        total = lambda xs: F.aggregate(xs, F.lit(0), lambda so_far, x: so_far + x)
        sums = lambda xs: F.transform(F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / BLOCK).cast("int")),
                                      lambda b: total(F.slice(xs, b * BLOCK + 1, F.lit(BLOCK))))
        return let(lengths, lambda xs: let(sums(xs), lambda blocks: let(
            F.transform(blocks, lambda n, b: total(F.slice(blocks, F.lit(1), b))), lambda starts: F.transform(found, lambda m, i: F.struct(
                (F.get(starts, F.floor(i / BLOCK).cast("int")) + total(F.slice(xs, F.floor(i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK))
                 + F.length(F.get(gaps, i))).alias("start"),
                m.alias("match"), F.right(F.get(gaps, i), F.lit(REACH)).alias("before"))))))
    none = F.array().cast("array<struct<start:int,match:string,before:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(
        let(F.split(text, pattern), lambda gaps: placed(found, gaps))))


def candidates(text: Column) -> Column:
    """All exact and proposed spans of a text with their votes and features, by start, kind and end."""
    def described(kind: str, exact: bool, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (m["start"] + F.length(m["match"])).alias("end"),
            F.lit(exact).alias("format"), m["match"].rlike(KNOWN[kind]).alias("known"), m["before"].rlike(CONTEXT[kind]).alias("context"),
            F.least(F.regexp_count(m["match"], F.lit("[0-9]")), F.lit(20)).alias("n_digits"),
            F.least(F.regexp_count(m["match"], F.lit("[^0-9A-Za-z]")), F.lit(10)).alias("n_marks"),
            F.least(F.length(m["match"]), F.lit(40)).alias("length")))

    def of_kind(kind: str) -> Column:
        none = F.array().cast("array<struct<start:int,kind:int,end:int,format:boolean,known:boolean,context:boolean,"
                              "n_digits:int,n_marks:int,length:int>>")
        exact = F.when(text.rlike(MARKS[kind][0]), described(kind, True, F.filter(
            matches(text, EXACT[kind]), lambda m: is_exact(kind, m["match"])))).otherwise(none)
        proposed = F.when(text.rlike(MARKS[kind][1]), described(kind, False, matches(text, PROPOSED[kind]))).otherwise(none)
        return let(exact, lambda e: F.concat(e, F.filter(proposed, lambda p: ~F.exists(
            e, lambda x: (x["start"] < p["end"]) & (p["start"] < x["end"])))))
    return F.array_sort(F.concat(*[of_kind(k) for k in KINDS]))


def estimate_reliabilities(counts: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """Probability that a span is personal data, for each pattern of votes.

    Expectation-maximisation for labelers that err independently.  It starts
    from the share of votes in favour, and a weak prior keeps every rate
    between 0 and 1.
    """
    sure = {votes: (sum(votes) + 0.5) / (len(votes) + 1) for votes in counts}
    for _ in range(rounds):
        yes = sum(n * sure[v] for v, n in counts.items())
        no = sum(counts.values()) - yes
        rates = [((sum(n * sure[v] for v, n in counts.items() if v[j]) + 2) / (yes + 3),
                  (sum(n * (1 - sure[v]) for v, n in counts.items() if v[j]) + 1) / (no + 3)) for j in range(len(VOTES))]
        for votes in counts:
            odds = math.log((yes + 1) / (no + 1)) + sum(
                math.log(a / b) if vote else math.log((1 - a) / (1 - b)) for vote, (a, b) in zip(votes, rates))
            sure[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return sure


def span_features(field: Callable[[str], Column]) -> dict[str, Column]:
    """The classifier's inputs, given how to read a field of a span."""
    return {k: field(k) for k in ("n_digits", "n_marks", "length")} | {
        f"is_{k}": (field("kind") == i).cast("int") for i, k in enumerate(KINDS) if i}


def fit_classifier(spans: DataFrame) -> dict[str, float]:
    """Weight of each feature, and ``intercept``, in the log odds of a span being personal data.

    Spans with equal votes and features are counted first; the rows of that
    table are few and bounded.  Without spans there are no weights.
    """
    features = span_features(F.col)
    cells = cut_lineage(spans.groupBy("kind", *VOTES, "n_digits", "n_marks", "length").agg(F.count(F.lit(1)).alias("n")), "span_cells")
    counts = {tuple(r[v] for v in VOTES): r["n"] for r in cells.groupBy(*VOTES).agg(F.sum("n").alias("n")).collect()}
    if not counts:
        return {}
    sure = F.coalesce(*[F.when(F.concat(*[F.col(v).cast("int").cast("string") for v in VOTES]) == "".join(str(int(v)) for v in votes), F.lit(p))
                        for votes, p in estimate_reliabilities(counts).items()])
    rows = cells.select(*[c.cast("double").alias(k) for k, c in features.items()], F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * sure).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - sure)).alias("weight")))).alias("y")).select(*features, "y.*")
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(rows))
    return dict(zip(features, map(float, model.coefficients))) | {"intercept": float(model.intercept)}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Each document's spans of personal data: doc_id and ``spans`` of (kind, start, end, base).

    Offsets are code points, the end exclusive; ``base`` marks exact spans.
    A NULL text has none.  Repeated rows are searched one by one; columns
    other than doc_id and text are left out.
    """
    found = cut_lineage(docs.select("doc_id", candidates(whole(F.col("text"))).alias("found")), "personal_data_candidates")
    weights = fit_classifier(found.select(F.explode("found").alias("s")).select("s.*"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def accepted(s: Column) -> Column:
        odds = sum((x.cast("double") * weights.get(k, 0.0) for k, x in span_features(s.getField).items()), F.lit(weights.get("intercept", 0.0)))
        return s["format"] | (odds >= 0)

    return found.select("doc_id", F.transform(F.filter("found", accepted), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["format"].alias("base"))).alias("spans"))
