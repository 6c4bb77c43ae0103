"""Mix sources to target weights by drawing fixed-length token blocks.

Each source's documents, laid end to end, are cut into blocks of equal
length.  A source's draws are dealt over the output shards by hash, so its
counts there are one multinomial draw and add up to its target exactly.  The
n-th draw maps to a block through a pseudorandom permutation of the source's
block numbers, another one in each pass; when the blocks run out the next pass begins.  Draws and
blocks then meet in a join by block number.  Every random choice is a hash of
the seed and a number, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.llm.text import let, number_array
from tabular_insights.workspace import cut_lineage

BLOCK = 256
BLOCKS_PER_SHARD = 8192
ROWS_PER_RANGE = 20_000
#: More than twice the binary digits of a source's number of blocks, so that draws land independently.
ROUNDS = 64


def target_sizes(sizes: Mapping, weights: Mapping, total: float, most: float = 2.0) -> dict:
    """Share ``total`` among sources by weight, each getting at most ``most`` times its size.

    What a capped source can't take goes to the others by weight, until none
    is above its cap.
    """
    targets, open_ = {}, {s for s in sizes if sizes[s] > 0 and weights.get(s, 0) > 0}
    left = total
    while open_:
        by_weight = sum(weights[s] for s in open_)
        above = {s for s in open_ if left * weights[s] / by_weight > most * sizes[s]}
        if not above:
            targets |= {s: left * weights[s] / by_weight for s in open_}
            break
        targets |= {s: float(most * sizes[s]) for s in above}
        left -= sum(targets[s] for s in above)
        open_ -= above
    return {s: targets.get(s, 0.0) for s in sizes}


def permuted(number: Column, n: Column, *key: Column) -> Column:
    """The place of ``number`` in a pseudorandom permutation of 0 to ``n`` - 1 that depends on the key.

    Each round pairs the numbers that add up to a keyed sum modulo ``n``, and
    a hash of the pair decides whether its two numbers change places.  That
    permutes any range, so nothing has to be sorted or drawn again.
    """
    def swapped(n: Column, mark: Column) -> Column:
        def swap(x: Column, i: Column) -> Column:
            return let(F.pmod(F.pmod(F.xxhash64(mark, i), n) - x, n), lambda other: F.when(
                F.xxhash64(mark, i, F.greatest(x, other)) % 2 == 0, x).otherwise(other))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number, swap)
    return let(n, lambda n: let(F.xxhash64(*key), lambda mark: swapped(n, mark)))


def mix_sources(docs: DataFrame, targets: Mapping, seed: int = 0, block: int = BLOCK,
                blocks_per_shard: int = BLOCKS_PER_SHARD, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """The mix: one row per run of a document's tokens in a drawn block.

    ``docs`` has doc_id, source and size (tokens); ``targets`` gives each
    source's tokens in the mix, and its entries are few (one per source).
    Returns shard, draw, pass_no, source, block_no, doc_id, first_token and
    n_tokens.  Sources without a target, and documents without tokens, give
    no row.  Of repeated doc_ids each row counts as a document of its own.
    """
    spark = docs.sparkSession
    names = [s for s, n in targets.items() if n and n > 0]
    number = F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(s)), F.lit(i)) for i, s in enumerate(names)], F.lit(None)) \
        if names else F.lit(None).cast("int")
    sized = cut_lineage(docs.select("doc_id", "source", F.col("size").cast("bigint").alias("size"), number.alias("_s"))
                        .where("size > 0 and _s is not null"), "mix_sizes")
    ranges = max(1, -(-sized.count() // rows_per_range))
    sized = sized.withColumn("_range", F.pmod(F.xxhash64("doc_id"), F.lit(ranges)))
    before = Window.partitionBy("_s").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sized.groupBy("_s", "_range").agg(F.sum("size").alias("n"))
              .select("_s", "_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("_s", "_range").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["_s", "_range"])
              .withColumn("_at", F.col("_start") + F.col("_inside")))
    first, last = F.expr(f"_at div {block}"), F.expr(f"(_at + size - 1) div {block}")
    begin = F.greatest(F.col("_at"), F.col("block_no") * block)
    runs = (placed.withColumn("block_no", F.explode(F.sequence(first, last)))
            .select("_s", "source", "block_no", "doc_id", (begin - F.col("_at")).alias("first_token"),
                    (F.least(F.col("_at") + F.col("size"), (F.col("block_no") + 1) * block) - begin).alias("n_tokens")))

    totals = {r["_s"]: r["n"] for r in sized.groupBy("_s").agg(F.sum("size").alias("n")).collect()}
    blocks = [-(-totals.get(i, 0) // block) for i in range(len(names))]
    draws = [round(targets[s] / totals[i] * blocks[i]) if totals.get(i) else 0 for i, s in enumerate(names)]
    ends = [sum(draws[:i + 1]) for i in range(len(names))]
    shards = max(1, -(-sum(draws) // blocks_per_shard))
    source = F.size(F.filter(number_array(ends, "bigint"), lambda end: end <= F.col("id")))
    nth = F.col("id") - F.get(number_array([0, *ends], "bigint"), F.col("_s"))
    n = F.col("_n")
    slots = (spark.range(sum(draws)).withColumn("_s", source)
             .withColumn("draw", nth).withColumn("_n", F.get(number_array(blocks, "bigint"), F.col("_s")))
             .withColumn("pass_no", F.expr("draw div _n"))
             .withColumn("block_no", permuted(F.pmod("draw", n), n, F.lit(seed), F.col("_s"), F.col("pass_no")))
             .select(F.pmod(F.xxhash64(F.lit(seed), "_s", "draw"), F.lit(shards)).alias("shard"), "draw", "pass_no", "_s", "block_no"))
    return slots.join(runs, ["_s", "block_no"]).select("shard", "draw", "pass_no", "source", "block_no", "doc_id",
                                                       "first_token", "n_tokens")
