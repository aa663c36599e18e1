"""Mixing of sources to target weights.

Each source is cut into blocks of documents by a hash, and its target is a
quota of blocks.  A splitting tree deals the quotas over the output shards:
every node halves its shards and draws, without replacement, how many blocks
of each source go left, so that all splits follow the multivariate
hypergeometric law of a fully shuffled corpus while only counts are handled.
The shards then take disjoint ranges of each source's permuted blocks, and
rows are shuffled within a shard.

Everything is built from DataFrame functions and follows from the input, so a
rerun gives the same mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.llm.common import utf8_size, word_count
from labelscope.session import saved
from labelscope.sources.tables import read_table

WEIGHTS = (5, 2, 1)
BUDGET, MOST = 1.5, 2.0  # words of the mixture as a part of all words; most uses of a source
BUCKETS = 256  # finest blocks of a source
BLOCKS = 1_024  # blocks of all sources together, about
LEVELS = 4  # of the splitting tree: 2**LEVELS shards
TOGETHER = 256  # sources whose blocks are dealt in one row
SLICE_SHIFT = 50  # bits of a key below its slice: 2**14 slices
BROADCAST_ROWS = 100_000
SLICE_BYTES = 8 << 20  # of a shard that are shuffled together, about


def mixture_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most: float = MOST) -> DataFrame:
    """``number`` and ``target`` beside the ``source`` and ``source_size`` of every source.

    Sources take ``weights`` in turn, in code-point order with null last.  They
    share ``budget`` times all words by weight, none above ``most`` times its own
    size; what a source can't take is shared by the others.  With the sources
    sorted by how early they fill up, the common level of the rest is the
    highest of the levels that follow from each number of full sources.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1)
    cap = F.col("source_size") * most
    filling = Window.orderBy(cap / F.col("weight"), "number")
    full = F.coalesce(F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes.withColumn("number", number).withColumn("weight", turn)
            .withColumn("level", (F.sum("source_size").over(everything) * budget - full) / rest)
            .withColumn("target", F.least(cap, F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "number", "target"))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items are marked, when ``marked`` of ``total`` are, by inversion at ``chance`` in [0, 1)."""
    least = F.greatest(F.lit(0).cast("long"), drawn - (total - marked))
    most = F.least(marked, drawn)

    def ratio(k):  # of the probabilities of k + 1 and k
        return F.log((marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1)))

    logs = F.aggregate(F.filter(F.sequence(least, most), lambda k: k < most), F.array(F.lit(0.0)),
                       lambda known, k: F.concat(known, F.array(F.element_at(known, -1) + ratio(k))))
    odds = _let(logs, lambda known: _let(F.array_max(known), lambda top: F.transform(known, lambda x: F.exp(x - top))))

    def pick(odds):
        start = F.struct((chance * F.aggregate(odds, F.lit(0.0), lambda a, x: a + x)).alias("rest"), F.lit(0).cast("long").alias("n"))
        past = F.aggregate(odds, start, lambda a, x: F.when(
            a["rest"] >= x, F.struct((a["rest"] - x).alias("rest"), (a["n"] + 1).alias("n"))).otherwise(
            F.struct(F.lit(-1.0).alias("rest"), a["n"].alias("n"))))
        return F.least(most, least + past["n"])

    return _let(odds, pick)


def _total(values) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def split_quotas(groups: DataFrame, levels: int) -> DataFrame:
    """``shard``, ``member`` and ``quota``: how many blocks of each member every leaf of a splitting tree gets.

    A row of ``groups`` has a ``group``, its ``members`` with their ``quotas`` of blocks, and the ``sizes`` of its leaves, which
    add up to the same number.  Each group has a tree of its own.
    """
    nodes = groups.select("group", "members", "sizes", F.lit(0).alias("shard"), "quotas")
    for level in range(levels):
        half = 1 << levels - level - 1  # leaves on each side
        drawn = _total(F.slice("sizes", F.col("shard") * 2 * half + 1, F.lit(half)))
        chance = lambda done: (F.pmod(F.xxhash64(F.lit(level), F.col("group"), F.col("shard"), F.size(done)), F.lit(1 << 53))
                               / float(1 << 53))
        start = F.struct(_total("quotas").alias("total"), drawn.alias("drawn"), F.array().cast("array<long>").alias("left"))

        def draw(a, quota):
            return _let(hypergeometric(a["total"], quota, a["drawn"], chance(a["left"])), lambda n: F.struct(
                (a["total"] - quota).alias("total"), (a["drawn"] - n).alias("drawn"),
                F.concat(a["left"], F.array(n)).alias("left")))

        nodes = nodes.withColumn("left", F.aggregate("quotas", start, draw)["left"])
        rest = F.zip_with("quotas", "left", lambda q, n: q - n)
        halves = F.array(F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("quotas")),
                         F.struct((F.col("shard") * 2 + 1).alias("shard"), rest.alias("quotas")))
        nodes = saved(nodes.select("group", "members", "sizes", F.explode(halves).alias("n"))
                      .select("group", "members", "sizes", "n.*"))
    dealt = F.explode(F.arrays_zip(F.col("members").alias("member"), F.col("quotas").alias("quota")))
    return nodes.select("shard", dealt.alias("d")).select("shard", "d.member", "d.quota")


def deal_quotas(quotas: DataFrame, levels: int = LEVELS, together: int = TOGETHER) -> DataFrame:
    """``shard``, ``member`` and ``quota`` for the ``quota`` of blocks of every source ``number``; shards get equally many blocks.

    Blocks are first dealt to groups of sources and then within each group.  That is the same law as
    dealing them to all sources at once, but no row lists more than one group.
    """
    def listed(rows, member):
        return rows.agg(F.sort_array(F.collect_list(F.struct(F.col(member).cast("long").alias("member"), "quota"))).alias("own"))

    group = F.floor(F.col("number") / together)
    groups = saved(listed(quotas.groupBy(group.alias("group")), "number")
                   .select("group", F.col("own.member").alias("members"), F.col("own.quota").alias("quotas")))
    leaves = 1 << levels
    even = F.transform(F.sequence(F.lit(1), F.lit(leaves)), lambda i: (
        F.floor(i * _total("quotas") / leaves) - F.floor((i - 1) * _total("quotas") / leaves)))
    every = listed(groups.select("group", _total("quotas").alias("quota")), "group").select(
        F.lit(-1).cast("long").alias("group"), F.col("own.member").alias("members"), F.col("own.quota").alias("quotas"))
    sizes = split_quotas(every.withColumn("sizes", even), levels).groupBy(F.col("member").alias("group")).agg(
        F.sort_array(F.collect_list(F.struct("shard", "quota"))).alias("own")).select("group", F.col("own.quota").alias("sizes"))
    return split_quotas(groups.join(sizes, "group"), levels)


def mix_documents(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``uses``.

    ``size`` is the number of words (0 for null texts) and ``taken`` the words
    that the mixture uses, repeats counted.  ``uses`` lists the shard and words
    of each use.  A source takes its target rounded to whole words: whole
    documents, but for one that is cut.  Repeated rows are used alike; existing
    columns of these names are replaced.
    """
    docs = docs.withColumn("size", word_count(F.col("text"))).withColumn("_key", F.xxhash64("doc_id", "size"))
    docs = docs.withColumn("_bucket", F.pmod("_key", F.lit(BUCKETS)).cast("int"))
    sums = saved(docs.groupBy("source", "_bucket").agg(F.sum("size").alias("words"), F.count("*").alias("rows")))
    sources = saved(mixture_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size"))))
    share = F.col("source_size") / F.greatest(F.sum("source_size").over(Window.partitionBy()), F.lit(1))
    sources = sources.withColumn("blocks", F.greatest(F.lit(1), F.least(F.lit(BUCKETS), F.ceil(share * BLOCKS))))
    sources = sources.withColumnRenamed("source", "_source")
    buckets = sums.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "number", "_source", "source_size", "target", F.col("_bucket").alias("_in"), "words",
        F.floor(F.col("_bucket") * F.col("blocks") / BUCKETS).alias("block"))

    # Every pass over a source takes its blocks in another order, until the target is reached.
    stream = (buckets.groupBy("number", "block", "target", "source_size").agg(F.sum("words").alias("words"))
              .where("words > 0").withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(int(-(-MOST // 1)))))))
    order = Window.partitionBy("number").orderBy("turn", F.xxhash64("number", "turn", "block"), "block")
    stream = (stream.withColumn("place", F.row_number().over(order).cast("long") - 1)
              .withColumn("room", F.round("target").cast("long") - F.sum("words").over(order) + F.col("words"))
              .where("room > 0").select("number", "block", "turn", "place", "words", "room"))
    stream = saved(stream)

    # The tree deals counts; each shard then takes the next range of a source's permuted blocks.
    upto = F.sum("quota").over(Window.partitionBy("member").orderBy("shard"))
    ranges = (deal_quotas(stream.groupBy("number").agg(F.count("*").alias("quota")), levels).withColumn("end", upto)
              .groupBy(F.col("member").alias("number")).agg(F.sort_array(F.collect_list("end")).alias("ends")))
    stream = stream.join(ranges, "number").withColumn(
        "shard", F.size(F.filter("ends", lambda end: end <= F.col("place"))))

    # Of the one block a source uses in part, documents are taken in order of their key.
    part = stream.where("words > room").join(buckets.select("number", "_source", "block", "_in"), ["number", "block"])
    inside = docs.select("source", "_bucket", "_key", "size").join(
        part.select("number", "_source", "_in", "room"), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_in")))
    inside = saved(inside.groupBy("number", "room", F.shiftright("_key", SLICE_SHIFT).alias("slice"), "_key")
                   .agg(F.sum("size").alias("words"), F.count("*").alias("rows")))

    def reached(rows, order):  # where a source's room ends, and what is left of it there
        before = F.sum("words").over(Window.partitionBy("number").orderBy(order)) - F.col("words")
        return rows.withColumn("left", F.col("room") - before).where("left > 0 and words >= left")

    # First among slices of the keys, so that only the keys of one slice are sorted.
    ends = reached(inside.groupBy("number", "room", "slice").agg(F.sum("words").alias("words")), "slice")
    last = inside.drop("room").join(ends.select("number", "slice", F.col("left").alias("room")), ["number", "slice"])
    cuts = reached(last, "_key").select("number", F.col("_key").alias("cut_key"),
                                        F.floor(F.col("left") / F.col("rows")).alias("cut_words"))

    uses = stream.groupBy("number", "block").agg(F.sort_array(F.collect_list(
        F.struct("turn", "shard", (F.col("words") > F.col("room")).alias("cut")))).alias("plan"))
    plan = (buckets.join(uses, ["number", "block"], "left").join(cuts, "number", "left")
            .select("_source", "_in", F.struct("source_size", "target", "plan", "cut_key", "cut_words").alias("_plan")))
    if sums.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    names = [c for c in docs.columns if c not in ("source_size", "target", "taken", "uses")]
    joined = docs.select(names).join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_in")))
    words = lambda use: F.when(~use["cut"] | (F.col("_key") < F.col("_plan.cut_key")), F.col("size")).when(
        F.col("_key") == F.col("_plan.cut_key"), F.col("_plan.cut_words")).otherwise(0).cast("long")
    none = F.array().cast("array<struct<turn:int,shard:int,cut:boolean>>")
    uses = F.filter(F.transform(F.coalesce("_plan.plan", none), lambda use: F.struct(use["shard"], words(use).alias("words"))),
                    lambda use: use["words"] > 0)
    joined = joined.withColumns({"source_size": F.col("_plan.source_size"), "target": F.col("_plan.target"), "uses": uses})
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda a, use: a + use["words"])
    return joined.withColumn("taken", taken).drop("_key", "_bucket", "_source", "_in", "_plan")


def mixed_corpus(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The mixture itself: the rows of ``docs`` as often as they are used, shuffled within their shard.

    A large shard is cut into slices by the same hash that shuffles it, so that no task holds a whole one.
    The one document per source that is used in part keeps its first words.
    Documents without words are no part of a mixture.
    """
    total = docs.agg(F.sum(utf8_size(F.col("text")))).first()[0] or 0
    slices = math.ceil(BUDGET * total / (SLICE_BYTES << levels)) or 1
    used = mix_documents(docs, levels).withColumn("_use", F.explode("uses"))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)),
                                 F.lit(1), F.col("_use.words").cast("int")), "")
    text = F.when(F.col("_use.words") < F.col("size"), start).otherwise(F.col("text"))
    place = F.xxhash64("doc_id", "size", "_use.words")
    return (used.withColumn("text", text).repartition(F.col("_use.shard"), F.pmod(place, F.lit(slices)))
            .sortWithinPartitions("_use.shard", place).select(docs.columns))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the standard mixture of sources takes."""
    mixed = mix_documents(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "uses")
