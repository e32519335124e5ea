"""Mix the documents of several sources to target weights by weighted fair queueing.

Each source sends its documents in a random order, and again from the start if its target asks
for more words than it has.  A document's virtual finish time is the number of words that its
source has sent with it, divided by the source's target.  Serving documents by finish time
keeps all sources in proportion at every point of the mix.  At time 1 every source has sent
its target, so that is where the total budget is used up and the queue is cut.

A running total over a source is not made in one task.  Documents are dealt to a fixed grid of
slots by their random order, slots are summed, and only the slot totals are added up one after
another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SLOTS_LOG = 12


def running_total(rows: DataFrame, group: list[str], order: list[str], slot: Column, size: str, name: str) -> DataFrame:
    """Add column `name`: the sum of `size` over the rows of the group up to this one.

    `slot` must be an integer that never falls along `order`, with few values, so that each
    slot holds a small share of the rows.
    """
    placed = rows.withColumn("slot", slot)
    totals = placed.groupBy(*group, "slot").agg(F.sum(size).alias("slot_size"))
    before = Window.partitionBy(*group).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(g).alias(f"{g}_of") for g in group],
        F.col("slot").alias("slot_of"),
        F.coalesce(F.sum("slot_size").over(before), F.lit(0)).alias("so_far"),
    )
    same = F.col("slot") == F.col("slot_of")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"{g}_of"))
    inside = Window.partitionBy(*group, "slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.withColumn("inside", F.sum(size).over(inside))
        .join(starts, same)
        .withColumn(name, F.col("inside") + F.col("so_far"))
        .select(*rows.columns, name)
    )


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """`source`, `source_size` and `target` words of every source.

    Sources in code-point order, null last, get `weights` in turn.  Together their targets are
    `share` times all words.  No target is above `most` times its source; what is cut off goes
    to the other sources by weight.  So there is one level L with target = min(most * size,
    L * weight), and the sources with the smallest size per weight are the full ones.
    """
    everything = Window.partitionBy()  # one row per source
    ranked = sizes.withColumn(
        "nth", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighed = ranked.withColumn("weight", F.element_at(listed, (F.col("nth") % len(weights) + 1).cast("int")))
    by_room = everything.orderBy(F.col("source_size") / F.col("weight"), "nth")
    full = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(share)
    # The level if just the sources before this one were full; the first that fits is the one.
    level = (budget - F.coalesce(F.sum("source_size").over(full), F.lit(0)) * F.lit(most)) / F.sum("weight").over(rest)
    levelled = weighed.withColumn("level", level)
    limit = F.col("source_size") * F.lit(most)
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.struct(F.col("source_size") / F.col("weight"), "nth", "level"))
    final = F.coalesce(F.min(fits).over(everything).getField("level") * F.col("weight"), limit)
    return levelled.select("source", "source_size", F.least(limit, final).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per row of `docs`: how often the mix takes it, and when.

    Returns `doc` (the key), `size` (words of the text, 0 for null), `source_size` (words of its
    source), `target` (words that the mix takes from its source), `copies` (how often the mix
    takes the document, never more than `most`), `taken` (copies times size) and `finish_time`
    (when the first copy is served; the mix ends at 1).

    Each source stays below its target by less than one document.  The order depends on
    `seed`, key and text alone, so reruns agree.  Equal rows are separate documents.  Documents
    without words are not taken.  A null source is a source of its own.
    """
    sized = docs.select(
        docs[key].alias("doc"),
        docs[source].alias("source"),
        F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), docs[key], docs[text]).alias("turn"),
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    slot = F.shiftrightunsigned("turn", 64 - SLOTS_LOG)
    sent = running_total(sized, ["source"], ["turn", "doc"], slot, "size", "sent")
    named = targets.withColumnRenamed("source", "source_of")
    queued = sent.join(named, F.col("source").eqNullSafe(F.col("source_of")))
    in_time = F.col("sent") <= F.col("target")
    copies = F.when((F.col("size") > 0) & in_time, F.floor((F.col("target") - F.col("sent")) / F.col("source_size")) + 1)
    return queued.withColumn("copies", F.coalesce(copies, F.lit(0)).cast("bigint")).select(
        "doc",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
        F.when(F.col("target") > 0, F.col("sent") / F.col("target")).alias("finish_time"),
    )


def draw_mix(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix in serving order, with `copies` and `finish_time`.

    The result is sorted over the whole mix by ranges of the finish time.  Documents that the
    mix does not take are left out.  A key must name one document.
    """
    served = mix_sources(docs, weights, key=key, text=text, source=source).where("copies > 0")
    served = served.groupBy(F.col("doc").alias(key)).agg(F.max("copies").alias("copies"), F.min("finish_time").alias("finish_time"))
    new = {"copies", "finish_time"}
    return docs.drop(*[c for c in docs.columns if c.lower() in new]).join(served, key).orderBy("finish_time", key)
