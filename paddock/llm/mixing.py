"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled but repeatable order. A
document's virtual finish time is the number of words its source has sent up to
and including it, divided by the source's target; documents leave in order of
finish time until the word budget is spent. A source so sends words in
proportion to its target at every point of the mix, to within one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.order import running_totals
from paddock.llm.storage import saved

KEY = ["_unnamed", "_source"]


def source_targets(sources: DataFrame, weights: list[float], share: float, most: int) -> DataFrame:
    """Words each source should send.

    ``sources`` has one row per source with its ``source_size``. Weights repeat over
    the sources in code point order, the null source last. The sources share
    ``share`` times all words by weight; no target exceeds ``most`` times its
    source, and what that cuts off goes to the others, again by weight. In closed
    form, target = min(most x size, level x weight), where the level is the
    highest one that a prefix of the sources, sorted by size per weight, calls for.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighed = running_totals(sources, KEY, rank=F.lit(1)).withColumn(
        "weight", F.get(cycle, (F.col("rank") % len(weights)).cast("int")))
    weighed = weighed.withColumn("room", F.col("source_size") * F.lit(float(most))).withColumn(
        "room_per_weight", F.col("room") / F.col("weight"))
    filled = saved(running_totals(weighed, ["room_per_weight", *KEY], full=F.col("room"), used=F.col("weight")),
                   "source-levels")
    total = filled.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weight")).first()
    budget, weight = share * (total["words"] or 0), total["weight"] or 0.0
    level = filled.agg(F.max((F.lit(budget) - F.col("full")) / (F.lit(weight) - F.col("used")))).first()[0] or 0.0
    return filled.select(*KEY, "source_size", "start",
                         F.least("room", F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words). Returns one row per input row: these
    columns, ``source_size``, ``target``, ``copies`` (0 to ``most``) and ``taken`` (copies x size).
    A second copy of a document queues after the whole first round of its source.

    Null sources form one source, null ids are ordinary documents, and repeated
    rows queue separately. Documents without words take no room and get 0 copies.
    Extra columns of ``docs`` are not read. An empty table gives an empty result.
    """
    narrow = docs.select(
        "doc_id", "source", F.col("size").cast("long").alias("size"), F.col("source").isNull().alias("_unnamed"),
        F.coalesce("source", F.lit("")).alias("_source"), F.xxhash64("doc_id", F.lit(seed)).alias("_shuffle"))
    queued = saved(running_totals(saved(narrow, "sizes"), [*KEY, "_shuffle", "doc_id", "size"], sent=F.col("size")),
                   "queues")
    sources = queued.groupBy(*KEY).agg(F.sum("size").alias("source_size"), F.min("sent").alias("start"))
    targets = saved(source_targets(sources, weights, share, most), "targets")
    budget = round(targets.agg(F.sum("target")).first()[0] or 0.0)

    timed = queued.join(targets, KEY).withColumn(
        "finish", F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda copy: F.when(
            (F.col("size") > 0) & (F.col("target") > 0),
            (F.col("sent") - F.col("start") + F.col("size") + copy * F.col("source_size")) / F.col("target"))))
    entry = ["finish", *KEY, "_shuffle", "doc_id"]
    entries = timed.select("size", *KEY, "_shuffle", "doc_id", F.explode("finish").alias("finish")).where(
        F.col("finish").isNotNull())
    leaving = running_totals(entries, entry, before=F.col("size"))
    # The last entry that fits the budget; whatever sorts after it stays out.
    last = leaving.where(F.col("before") + F.col("size") <= F.lit(budget)).agg(F.max("finish")).first()[0]
    copies = F.size(F.filter("finish", lambda t: t <= F.lit(last if last is not None else -1.0)))
    return timed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                        (copies * F.col("size")).alias("taken"))
