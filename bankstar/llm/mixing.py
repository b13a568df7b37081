"""Mixing the sources of a corpus to target weights.

The words of the mix are shared out by weight. A source can be repeated only so
often, so sources that would need more stay at that cap and the others share the
rest by weight (capped water-filling). A source's documents are then taken whole as
many times as its share allows, plus once more for a seeded part of them: in sampling
order, every document that still fits into the words left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankstar.llm.common import WORD, read_table, stored

WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
SEED = 17
RANGE_BITS = 12
FIRST, LAST = -(1 << 63), (1 << 63) - 1


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int) -> Column:
    """A document's fixed place in its source's sampling order."""
    return F.xxhash64("doc_id", F.lit(seed))


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to ``totals`` (source, source_size), one row per source.

    Sources in code point order, null last, take the weights in turn. In order of
    size per weight, a source is clamped while the level that the remaining words
    would reach lies above its cap; the first source below its cap sets the level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) + F.col("cap") - F.sum("cap").over(
        by_cap.rowsBetween(Window.unboundedPreceding, Window.currentRow))) / F.sum("weight").over(rest)
    return (totals.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                                                F.col("level")), ignorenulls=True).over(everything))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .drop("weight", "cap", "level"))


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = SEED) -> DataFrame:
    """One row per source: source_size, target, ``epochs`` (whole repetitions of every
    document), and ``spans`` of the sampling order in which documents are taken once more:
    those between the places ``after`` and ``upto`` that have ``most`` words at most.

    ``sizes`` has doc_id, source and size. A span ends at the first document that does not
    fit; that one is left out, and the next span goes on behind it with those that can
    still fit, until none can. A span's end is found in two steps, so that no source has
    to be sorted whole: first the range of the order that holds it, then its place there.
    """
    placed = sizes.select("source", "size", draw(seed).alias("place")).withColumn(
        "range", F.shiftright("place", 64 - RANGE_BITS))
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, max_epochs)
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size")) + 1e-9), F.lit(0))
    targets = stored(targets.withColumn("epochs", whole), "mix-targets")
    left = targets.select("source", F.lit(FIRST).alias("upto"),
                          (F.col("target") - F.col("epochs") * F.col("source_size") + 1e-6).alias("gap"))
    running = Window.partitionBy("source").orderBy("range")
    in_range = Window.partitionBy("source", "range").orderBy("place")
    spans = left.select("source", F.struct(F.col("upto").alias("after"), "upto", F.col("gap").alias("most"))
                        .alias("span")).limit(0)
    while True:
        fitting = placed.alias("p").join(left.alias("l"), F.expr("p.source <=> l.source")).where(
            "place > upto and size > 0 and size <= gap").select("p.*", "upto", "gap")
        ends = (fitting.groupBy("source", "range", "upto", "gap").agg(F.sum("size").alias("size"))
                .withColumn("so_far", F.sum("size").over(running))
                .groupBy("source", F.col("upto").alias("after"), F.col("gap").alias("most"))
                .agg(F.min(F.when(F.col("so_far") > F.col("gap"), F.struct(
                    "range", (F.col("gap") - F.col("so_far") + F.col("size")).alias("room")))).alias("end")))
        ends = stored(ends.select("source", "after", "most", "end.range", "end.room"), "mix-ranges")
        if ends.isEmpty():
            break
        stops = (fitting.alias("f").join(ends.alias("e"), F.expr("f.source <=> e.source and f.range = e.range"))
                 .select("f.source", "f.range", "place", "size", "room")
                 .withColumn("so_far", F.sum("size").over(in_range))
                 .groupBy("source").agg(
                     F.min(F.when(F.col("so_far") > F.col("room"), F.col("place"))).alias("stop"),
                     F.min(F.when(F.col("so_far") <= F.col("room"), F.col("room") - F.col("so_far"))
                           .otherwise(F.col("room"))).alias("gap")))
        left = stored(ends.alias("e").join(stops.alias("s"), F.expr("e.source <=> s.source"), "left").select(
            "e.source", "after", F.coalesce("stop", F.lit(LAST)).alias("upto"), "most",
            F.coalesce("gap", F.lit(0.0)).alias("gap")), "mix-places")
        spans = spans.union(left.select("source", F.struct("after", "upto", "most")))
    spans = spans.groupBy("source").agg(F.collect_list("span").alias("spans"))
    plan = targets.alias("t").join(spans.alias("s"), F.expr("t.source <=> s.source"), "left")
    return stored(plan.select("t.*", "s.spans"), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, size: Column, seed: int = SEED) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``copies``, how often the mix takes it, and its
    source's source_size and target. ``size`` is the row's count of words."""
    rows = docs.select(F.struct("*").alias("row"), F.col("source"), draw(seed).alias("place"), size.alias("size"))
    once_more = F.exists("m.spans", lambda s: (F.col("d.place") > s["after"]) & (F.col("d.place") < s["upto"])
                         & (F.col("d.size") <= s["most"]))
    return (rows.alias("d").join(plan.alias("m"), F.expr("d.source <=> m.source"))
            .select("row", "m.source_size", "m.target",
                    (F.col("m.epochs") + F.coalesce(once_more.cast("long"), F.lit(0))).alias("copies")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
        seed: int = SEED) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (doc_id, text, source and any more columns), each
    as often as the mix takes it.

    A null text has no words, a null source is a source of its own. Equal rows that share a
    doc_id are taken together. An empty table gives an empty mix. The same rows and
    seed give the same mix.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    chosen = with_copies(docs, mixing_plan(sizes, weights, max_epochs, seed), word_count(F.col("text")), seed)
    copies = F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return chosen.select("row", copies).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all documents takes, with its source's
    size and target."""
    docs = read_table(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return with_copies(sizes, mixing_plan(sizes), F.col("size")).select(
        "row.doc_id", "row.size", "source_size", "target",
        (F.col("copies") * F.col("row.size")).alias("taken"), "row.source")
