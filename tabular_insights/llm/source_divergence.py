"""How far the word use of each source departs from that of the others in its language.

The first pass counts in how many documents of a language each term occurs
and keeps the frequent ones.  The second counts the kept terms per source.
Most occurrences belong to a bounded number of terms, so these get minimal
perfect hashes, sharded by language and checksum and broadcast to all tasks:
a term's slot is its place in a dense array per source, and the term stored
for the slot confirms that the right one was found.  The many rarer terms
that a large corpus keeps besides are counted by shuffling them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.workspace import cut_lineage

LEAST_DOCUMENTS = 3
RANKS = 200
SCALE = 1_000_000_000
#: Bounds of the broadcast: terms in all shards, and characters of a term.
MOST_HASHED = 1 << 20
LONGEST_HASHED = 64
TERMS_PER_SHARD = 1 << 16
TEXTS_AT_ONCE = 2_000
#: Counters of 8 bytes that a task holds before it passes its counts on.
MOST_SLOTS = 1 << 24
CELLS_AT_ONCE = 1 << 20

#: Lower-cases A-Z and blanks every other ASCII byte but a-z; terms are what blanks part.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, pa.Array]]:
    """Per language of some documents: distinct terms, then for each occurrence its term's and its row's number, and the rows' sources."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            rows = batch.slice(at, TEXTS_AT_ONCE)
            languages = rows.column("lang")
            for lang in pc.unique(languages):
                own = rows.filter(pc.equal(languages, lang))
                plain = pa.array([t.as_py().translate(TERM_BYTES) for t in own.column("text").cast(pa.large_binary())], pa.large_binary())
                split = pc.ascii_split_whitespace(plain.cast(pa.large_string()))
                numbered = split.flatten().dictionary_encode()
                row = np.repeat(np.arange(own.num_rows), pc.list_value_length(split).to_numpy())
                term = numbered.indices.to_numpy()
                real = pc.not_equal(numbered.dictionary, "").to_numpy(zero_copy_only=False)[term] if len(term) else np.empty(0, bool)
                yield lang.as_py(), numbered.dictionary, term[real], row[real], own.column("source")


def document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents with each term, per language and some rows."""
    for lang, terms, term, row, _ in terms_by_language(batches):
        once = np.unique(row.astype(np.int64) * max(1, len(terms)) + term) % max(1, len(terms))
        n = np.bincount(once, minlength=len(terms))
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), terms.take(pa.array(found)).cast(pa.string()), pa.array(n[found])],
                                         names=["lang", "term", "n_docs"])


def places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of the given size puts the hashes."""
    x = (hashes + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ x >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> list[np.ndarray]:
    """Levels of slot numbers that give n different hashes the slots 0 to n - 1.

    A hash that is alone at its place in a level takes that place; the others
    go on to the next level.  Free places hold -1.
    """
    levels, used = [], 0
    while len(hashes):
        at = places(hashes, len(levels), 2 * len(hashes))
        alone = np.bincount(at, minlength=2 * len(hashes))[at] == 1
        slots = np.full(2 * len(hashes), -1, np.int32)
        slots[at[alone]] = np.arange(used, used := used + int(alone.sum()))
        levels.append(slots)
        hashes = hashes[~alone]
    return levels


def slots_of(hashes: np.ndarray, levels: Iterable[np.ndarray]) -> np.ndarray:
    """The slot of each hash; one that was not among the hashed ones gets any slot, or -1."""
    slots = np.full(len(hashes), -1, np.int64)
    for number, level in enumerate(levels):
        open_ = np.flatnonzero(slots < 0)
        slots[open_] = level[places(hashes[open_], number, len(level))]
    return slots


def term_hashes(terms: pa.Array) -> np.ndarray:
    return pd.util.hash_array(terms.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def build_shard(group: pd.DataFrame) -> pd.DataFrame:
    """One shard: its terms in order of their slots, and the levels of its perfect hash."""
    terms = pa.array(group["term"], pa.string())
    hashes = term_hashes(terms)
    # Of terms with equal hashes one gets a slot; the others are counted like rare ones.
    _, first = np.unique(hashes, return_index=True)
    levels = perfect_hash(hashes[first])
    stored = terms.take(pa.array(first[np.argsort(slots_of(hashes[first], levels))]))
    return pd.DataFrame({"lang": group["lang"].iloc[:1], "shard": group["shard"].iloc[:1], "shards": group["shards"].iloc[:1],
                         "terms": [stored.to_pylist()], "slots": [np.concatenate(levels)], "sizes": [[len(x) for x in levels]]})


class TermSlots:
    """The shards of one language; slots of later shards follow those of earlier ones."""

    def __init__(self, shards: list[dict]):
        self.n_shards = shards[0]["shards"] if shards else 1
        self.terms = pa.concat_arrays([s["terms"] for s in shards]) if shards else pa.array([], pa.string())
        starts = np.cumsum([0, *(len(s["terms"]) for s in shards)])
        self.shards = {s["shard"]: (start, np.split(s["slots"], np.cumsum(s["sizes"])[:-1])) for s, start in zip(shards, starts)}

    def find(self, terms: pa.Array) -> np.ndarray:
        """The slot of each term, -1 where the stored term is another one."""
        slots = np.full(len(terms), -1, np.int64)
        if not self.shards or not len(terms):
            return slots
        hashes = term_hashes(terms)
        shard = np.array([zlib.crc32(t.encode()) % self.n_shards for t in terms.to_pylist()])
        for number, (start, levels) in self.shards.items():
            own = np.flatnonzero(shard == number)
            found = slots_of(hashes[own], levels)
            slots[own] = np.where(found < 0, -1, found + start)
        stored = self.terms.take(pa.array(slots, mask=slots < 0))
        return np.where(pc.fill_null(pc.equal(stored, terms.cast(pa.string())), False).to_numpy(zero_copy_only=False), slots, -1)


def term_slots(shards: pa.Table) -> dict[str, TermSlots]:
    """The collected shards by language."""
    found: dict[str, list[dict]] = {}
    for row in range(shards.num_rows):
        shard = {k: shards.column(k)[row] for k in shards.column_names}
        found.setdefault(shard["lang"].as_py(), []).append({
            "shard": shard["shard"].as_py(), "shards": shard["shards"].as_py(), "terms": shard["terms"].values,
            "slots": shard["slots"].values.to_numpy(), "sizes": shard["sizes"].values.to_numpy()})
    return {lang: TermSlots(parts) for lang, parts in found.items()}


def count_terms(batches: Iterable[pa.RecordBatch], shards: pa.Table, with_others: bool) -> Iterator[pa.RecordBatch]:
    """Occurrences (lang, source, term, n) of the hashed terms, and of all others on request."""
    known, none = term_slots(shards), TermSlots([])
    counts: dict[tuple[str, str], np.ndarray] = {}

    def rows(lang: str, source: str, terms: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), terms.cast(pa.string()), pa.array(n)],
                                          names=["lang", "source", "term", "n"])

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), dense in counts.items():
            slots = np.flatnonzero(dense)
            yield rows(lang, source, known[lang].terms.take(pa.array(slots)), dense[slots])
        counts.clear()

    for lang, terms, term, row, sources in terms_by_language(batches):
        hashed = known.get(lang, none)
        slot = hashed.find(terms)[term] if len(terms) else term
        numbered = sources.dictionary_encode()
        source = numbered.indices.to_numpy()[row]
        for number, name in enumerate(numbered.dictionary.to_pylist()):
            own = source == number
            if len(hashed.terms):
                if (lang, name) not in counts:
                    if sum(map(len, counts.values())) + len(hashed.terms) > MOST_SLOTS:
                        yield from counted()
                    counts[lang, name] = np.zeros(len(hashed.terms), np.int64)
                slots, n = np.unique(slot[own & (slot >= 0)], return_counts=True)
                counts[lang, name][slots] += n
            if with_others:
                others, n = np.unique(term[own & (slot < 0)], return_counts=True)
                yield rows(lang, name, terms.take(pa.array(others)), n)
    yield from counted()


def scaled(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * n / total), exact although SCALE * n may exceed 64 bits; n is ``total`` at most."""
    quotient = np.zeros_like(n)
    for _ in range(3):
        n = n * 1000
        quotient, n = quotient * 1000 + n // total, n % total
    return quotient + 1


def share(n: Column, total: Column) -> Column:
    """The same for columns."""
    return 1 + F.call_function("div", SCALE * n.cast("decimal(20,0)"), total.cast("decimal(20,0)"))


def pair_distances(batches: Iterable[pa.RecordBatch], sources: dict[str, dict[str, int]]) -> Iterator[pa.RecordBatch]:
    """Distance (lang, source, item, value) between any two sources of a language, summed over some terms.

    ``sources`` has each source's occurrences plus one per kept term; each
    row of the batches holds a term's counts in the sources that use it.
    """
    order = {lang: {source: i for i, source in enumerate(totals)} for lang, totals in sources.items()}
    sums = {}
    for batch in batches:
        rows = pd.DataFrame({"lang": batch.column("lang").to_pylist(), "counts": batch.column("counts").to_pylist()})
        for lang, own in rows.groupby("lang"):
            place, total = order[lang], np.array(list(sources[lang].values()))
            distance = sums.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
            step = max(1, CELLS_AT_ONCE // len(place))
            for at in range(0, len(own), step):
                part = own["counts"].iloc[at:at + step]
                n = np.ones((len(part), len(place)), np.int64)
                for i, counts in enumerate(part):
                    for c in counts:
                        n[i, place[c["source"]]] += c["n"]
                p = scaled(n, total)
                for j in range(len(place)):
                    q = p[:, j:j + 1]
                    distance[:, j] += ((p - q) * (p - q) // q).sum(axis=0)
    for lang, distance in sums.items():
        names = list(order[lang])
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names) ** 2), pa.array(np.repeat(names, len(names)).tolist(), pa.string()),
                                          pa.array(names * len(names), pa.string()), pa.array(distance.ravel())], names=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, ranks: int = RANKS, most_hashed: int = MOST_HASHED) -> DataFrame:
    """Per source of a language, its distance from every other one and the terms it overuses most.

    Columns: lang, source, part, item, value, rank.  Part ``pair`` has a row
    per other source, part ``term`` the ``ranks`` terms that lie furthest
    above the language's average.  Terms are runs of letters in any script,
    of which A-Z count as lower case; only those in at least
    ``least_documents`` documents of the language count.  Shares are smoothed
    by one occurrence per kept term and scaled to integers, so results are exact.

    NULL text, language and source are read as empty text.  Repeated rows
    count as documents of their own; other columns than these three are left
    out.  The driver holds one number per language and source.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = cut_lineage(docs.select("text", "lang", "source").mapInArrow(document_counts, "lang string, term string, n_docs bigint")
                       .groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= least_documents), "kept_terms")

    # The most frequent terms are hashed: whole powers of two of their frequency, as long as the bound allows.
    power = F.when(F.length("term") <= LONGEST_HASHED, F.floor(F.log2("n_docs")))
    classes = {r["power"]: r["n"] for r in kept.groupBy(power.alias("power")).agg(F.count(F.lit(1)).alias("n")).collect()}
    lowest, n_hashed = 64, 0
    for number in sorted((c for c in classes if c is not None), reverse=True):
        if n_hashed + classes[number] > most_hashed:
            break
        lowest, n_hashed = number, n_hashed + classes[number]
    n_shards = max(1, -(-n_hashed // TERMS_PER_SHARD))
    shards = (kept.where(power >= lowest).select("lang", "term", F.pmod(F.crc32("term"), F.lit(n_shards)).cast("int").alias("shard"), F.lit(n_shards).alias("shards"))
              .groupBy("lang", "shard").applyInPandas(
                  build_shard, "lang string, shard int, shards int, terms array<string>, slots array<int>, sizes array<int>").toArrow())
    broadcast, with_others = spark.sparkContext.broadcast(shards), n_hashed < sum(classes.values())

    found = docs.mapInArrow(lambda batches: count_terms(batches, broadcast.value, with_others), "lang string, source string, term string, n bigint")
    counted = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    if with_others:
        counted = counted.join(kept, ["lang", "term"], "left_semi")
    terms = cut_lineage(counted.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("n").alias("n_lang")), "source_terms")

    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    uses = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    groups = cut_lineage(docs.select("lang", "source").distinct().join(uses, ["lang", "source"], "left").join(F.broadcast(sizes), "lang", "left").select(
        "lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_terms", F.lit(0)).alias("n_terms")), "source_sizes")
    totals: dict[str, dict[str, int]] = {}
    for r in groups.collect():
        totals.setdefault(r["lang"], {})[r["source"]] = r["n"] + r["n_terms"]

    distances = terms.select("lang", "counts").mapInArrow(
        lambda batches: pair_distances(batches, totals), "lang string, source string, item string, value bigint").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
             .join(distances, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    languages = groups.groupBy("lang").agg((F.sum("n") + F.max("n_terms")).alias("lang_total"))
    p, q = F.col("p"), F.col("q")
    overused = (terms.select("lang", "term", "n_lang", F.explode("counts").alias("c")).select("lang", "term", "n_lang", "c.*")
                .join(F.broadcast(groups.select("lang", "source", (F.col("n") + F.col("n_terms")).alias("total")).join(languages, "lang")), ["lang", "source"])
                .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                        share(F.col("n") + 1, F.col("total")).alias("p"), share(F.col("n_lang") + 1, F.col("lang_total")).alias("q"))
                .where(p > q).select("lang", "source", "part", "item", F.call_function("div", (p - q) * (p - q), q).alias("value")))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(overused).where(F.col("rank") <= ranks))
