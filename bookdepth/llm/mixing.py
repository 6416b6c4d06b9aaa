"""Mixing sources to target weights.

How much each source gives is settled first (`source_targets`). Its documents
fall into ``BLOCKS`` blocks by hash; as many blocks, in a fixed random order,
are drawn as meet the target, once more for each further pass over the source.
A binary tree then deals the drawn blocks to output shards: every node splits
each source's exact quota between its halves by a multivariate hypergeometric
draw, as if all blocks of the node had been shuffled and cut in the middle. So
all shards have the same number of blocks and, but for chance, the same
mixture, and no shard's documents have to pass through any other's.

Only counts per source and block enter windows or the tree. Documents get their
draws by one join with the table of blocks, which is broadcast unless there are
so many sources that it is large; so texts stay where they were read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdepth.llm.common import WORD, read_table

BLOCKS = 512
LEVELS = 4
WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
FILLS = 5
#: The table of blocks is broadcast up to this many rows (some 200 bytes each).
BROADCAST_BLOCKS = 200_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words wanted of each source: (source, source_size) -> the same with target.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the
    sum of all sizes by weight. No source gives more than ``MOST_PASSES`` times
    its size; what it can't give goes to the others by weight. Equivalently, a
    target is the lower of that cap and weight x level, with one level for all.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    rank = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank % len(WEIGHTS) + 1).cast("int"))
    t = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * MOST_PASSES)
    t = t.withColumn("full_at", F.col("cap") / F.col("weight"))
    upto = Window.orderBy("full_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    level = (total("source_size", everything) - total("cap", upto)) / (total("weight", everything) - total("weight", upto))
    t = t.withColumn("level", level)
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    level = F.coalesce(first["level"], F.max("full_at").over(everything))
    return t.select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * level).alias("target"))


def _log_factorial(n: Column) -> Column:
    n = n.cast("double")
    return F.when(n < 1, 0.0).otherwise((n + 0.5) * F.log(n) - n + 0.5 * math.log(2 * math.pi) + 1 / (12 * n) - 1 / (360 * n * n * n))


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def hypergeometric(good: Column, total: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``good`` among ``total`` items are in a draw of ``drawn``.

    ``chance`` in [0, 1) picks the value by the inverse of the distribution,
    which is summed over all values within 12 standard deviations.
    """
    share = good / F.greatest(total, F.lit(1))
    mean, spread = drawn * share, 12 * F.sqrt(F.greatest(drawn * share * (1 - share), F.lit(0.0))) + 2
    low = F.greatest(F.lit(0), drawn - (total - good), F.floor(mean - spread)).cast("int")
    high = F.least(good, drawn, F.ceil(mean + spread)).cast("int")
    weigh = lambda k: F.exp(_log_choose(good, k) + _log_choose(total - good, drawn - k) - _log_choose(total, drawn))
    start = F.struct(F.lit(0.0).alias("below"), high.alias("pick"))

    def step(s: Column, k: Column) -> Column:
        upto = s["below"] + weigh(k)
        return F.struct(upto.alias("below"), F.when((s["below"] <= chance) & (chance < upto), k).otherwise(s["pick"]).alias("pick"))

    return F.aggregate(F.sequence(low, high), start, step, lambda s: s["pick"])


def _deal(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """(source, quota) -> (source, shard, n): the splitting tree over 2**levels shards."""
    by_name = F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", F.col("quota").cast("int").alias("n"))))
    nodes = quotas.agg(by_name.alias("all")).select(F.lit(0).alias("node"), F.col("all.source").alias("sources"), F.col("all.n").alias("counts"))
    total = lambda c: F.aggregate(c, F.lit(0), lambda a, b: a + b)
    for level in range(levels):

        def split(s: Column, i: Column) -> Column:
            n = F.get(F.col("counts"), i)
            chance = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "node", i), F.lit(2**52)) / float(2**52)
            got = hypergeometric(n, s["total"], s["room"], chance)
            return F.struct((s["total"] - n).alias("total"), (s["room"] - got).alias("room"), F.concat(s["left"], F.array(got)).alias("left"))

        all_blocks = total(F.col("counts"))
        start = F.struct(all_blocks.alias("total"), F.floor(all_blocks / 2).cast("int").alias("room"), F.array().cast("array<int>").alias("left"))
        each = F.when(F.size("counts") > 0, F.sequence(F.lit(0), F.size("counts") - 1)).otherwise(F.array().cast("array<int>"))
        nodes = nodes.withColumn("left", F.aggregate(each, start, split, lambda s: s["left"]))
        halves = F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("counts")),
            F.struct((F.col("node") * 2 + 1).alias("node"), F.zip_with("counts", "left", lambda a, b: a - b).alias("counts")),
        )
        nodes = nodes.select("sources", F.explode(halves).alias("half")).select("sources", "half.node", "half.counts")
    pairs = F.explode(F.arrays_zip("sources", "counts")).alias("of")
    return nodes.select(F.col("node").alias("shard"), pairs).select("shard", F.col("of.sources").alias("source"), F.col("of.counts").alias("n"))


def _drawn_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Adds to (source, block, words, source_size, target) how often each block is taken.

    Whole passes first. Of what is then wanted, blocks in random order fill up
    to nine tenths; then the largest that still fit follow, again and again, so
    that the rest is less than the smallest block left out.
    """
    of_source = Window.partitionBy("source")
    at_random = of_source.orderBy("order", "block").rowsBetween(Window.unboundedPreceding, 0)
    largest_first = of_source.orderBy(F.desc("words"), "order", "block").rowsBetween(Window.unboundedPreceding, 0)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("int")
    t = blocks.withColumn("order", F.xxhash64(F.lit(seed), "source", "block")).withColumn("passes", passes)
    t = t.withColumn("more", F.lit(0)).withColumn("gap", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    for order, share in ((at_random, 0.9), *[(largest_first, 1.0)] * FILLS):
        room = F.col("gap") * share
        fits = (F.col("more") == 0) & (F.col("words") <= room) & (F.col("words") > 0)
        t = t.withColumn("sum", F.sum(F.when(fits, F.col("words")).otherwise(0)).over(order))
        t = t.withColumn("now", F.when(fits & (F.col("sum") <= room), 1).otherwise(0))
        t = t.withColumn("gap", F.col("gap") - F.sum(F.col("now") * F.col("words")).over(of_source)).withColumn("more", F.col("more") + F.col("now"))
    return t.select("source", "block", "order", (F.col("passes") + F.col("more")).alias("times"))


def with_draws(
    docs: DataFrame, levels: int = LEVELS, seed: int = 1, keep: str = "*", broadcast_blocks: int = BROADCAST_BLOCKS
) -> DataFrame:
    """What the mixture takes of each document.

    Takes documents with doc_id, text and source; returns (doc, size,
    source_size, target, draws): the row as a struct (its column ``keep``, or
    all), its words, its source's words and target, and one (pass, shard) for
    each time it is taken.
    A null or blank text has size 0; its draws follow its block. A null source
    is a source of its own. Repeated rows share a block. The same rows give the
    same mixture, whatever their order or partitioning.
    """
    parts = F.struct(keep).alias("doc")
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(BLOCKS)).cast("int")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(parts, F.col("source").cast("string").alias("source"), block.alias("block"), size.alias("size"))
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    same = lambda a, b, *more: [a["source"].eqNullSafe(b["source"]), *(a[c] == b[c] for c in more)]
    blocks = blocks.join(targets, same(blocks, targets), "left").select(blocks["*"], "source_size", "target").checkpoint()

    taken = _drawn_blocks(blocks, seed).checkpoint()
    turns = taken.where("times > 0").select("source", "block", "order", F.explode(F.sequence(F.lit(1), "times")).alias("pass"))
    turns = turns.withColumn("turn", F.row_number().over(Window.partitionBy("source").orderBy("pass", "order", "block")))
    dealt = _deal(taken.groupBy("source").agg(F.sum("times").alias("quota")), levels, seed)
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    dealt = dealt.withColumn("upto", F.sum("n").over(before)).where("n > 0")
    dealt = dealt.select("source", "shard", F.explode(F.sequence(F.col("upto") - F.col("n") + 1, F.col("upto"))).alias("turn"))
    draws = turns.join(dealt, same(turns, dealt, "turn")).select(turns["source"], "block", F.struct("pass", "shard").alias("draw"))
    draws = draws.groupBy("source", "block").agg(F.sort_array(F.collect_list("draw")).alias("draws"))
    of_block = blocks.join(draws, same(blocks, draws, "block"), "left").select(blocks["*"], "draws").checkpoint()

    if of_block.count() <= broadcast_blocks:
        of_block = F.broadcast(of_block)
    draws = F.coalesce("draws", F.array().cast("array<struct<pass:int,shard:int>>")).alias("draws")
    return sized.join(of_block, same(sized, of_block, "block"), "left").select("doc", "size", "source_size", "target", draws)


def mixture(docs: DataFrame, levels: int = LEVELS, seed: int = 1) -> DataFrame:
    """The mixed corpus: documents with their own columns, once for each time taken.

    Partitions follow the shards; rows inside one are in random order.
    """
    rows = with_draws(docs, levels, seed).select("doc", F.explode("draws").alias("draw"))
    place = F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text", "draw.pass")
    rows = rows.withColumn("shard", F.col("draw.shard")).withColumn("place", place)
    return rows.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").select("doc.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mixture takes of it."""
    drawn = with_draws(read_table(spark, folder, "documents"), keep="doc_id")
    taken = (F.col("size") * F.size("draws")).alias("taken")
    return drawn.select("doc.doc_id", "size", "source_size", "target", taken, F.col("draws.shard").alias("shards"))
