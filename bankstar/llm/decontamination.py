"""Search for benchmark items inside documents.

Windows as long as an item get a SimHash fingerprint. An index over blocks of the
fingerprints finds every item within ``RADIUS`` differing bits: with one block more
than that, at least one block agrees. The similarity of the five-word shingles, each
weighted by how often it occurs, then decides.

Fingerprints are only made where an item can be. A window as similar as asked for
lacks few of the item's shingles, in whatever order it has them. So every window is
taken that holds enough shingles of items of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.llm.common import bound, read_table, shingle_hashes, stored, words_of

SHINGLE = 5
SIMILARITY = 0.8
BITS = 64
# Fingerprints of shingle sets with similarity 0.8 differ in 10 bits on average, with a
# standard deviation of 3.
RADIUS = 20


def fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is the majority of that bit over all shingle hashes."""
    def bit(k: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, k).cast("int"))
        return F.when(2 * ones > F.size(shingles), F.lit(1)).otherwise(0)

    bits = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), bit)
    return F.aggregate(bits, F.lit(0).cast("long"),
                       lambda value, b: F.shiftleft(value, 1).bitwiseOR(b.cast("long")))


def blocks(value: Column, radius: int = RADIUS) -> Column:
    """The fingerprint in ``radius`` + 1 blocks of bits, each with its number."""
    edges = [k * BITS // (radius + 1) for k in range(radius + 2)]
    return F.array(*[F.struct(F.lit(k).alias("no"), F.shiftrightunsigned(value, low).bitwiseAND(
        F.lit((1 << (high - low)) - 1)).alias("bits")) for k, (low, high) in enumerate(zip(edges, edges[1:]))])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Sum of the smaller over the sum of the larger weight of every shingle."""
    def weight(of: Column, shingle: Column) -> Column:
        return F.size(F.filter(of, lambda x: x == shingle))

    both = F.aggregate(F.array_intersect(a, b), F.lit(0),
                       lambda n, s: n + F.least(weight(a, s), weight(b, s)))
    return both / (F.size(a) + F.size(b) - both)


def item_shingles(items: DataFrame) -> DataFrame:
    """item_id, n_words and shingles of the items that have any."""
    return (items.select("item_id", F.size(words_of(F.col("text"))).alias("n_words"),
                         shingle_hashes(F.col("text"), SHINGLE).alias("shingles"))
            .where("size(shingles) > 0"))


def likely_windows(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Where items may stand: doc_id and ``places`` (start, n_words; in words).

    A window and an item with a and b shingles are as similar as asked for only if they
    share similarity / (1 + similarity) * (a + b) of them. At a text's end, windows may be
    shorter than the item.
    """
    known = stored(items.select("n_words", F.explode("shingles").alias("shingle")).distinct(), "item-shingles")
    hits = (docs.select("doc_id", bound(shingle_hashes(F.col("text"), SHINGLE), lambda s: F.struct(
                F.size(s).alias("length"), s.alias("shingles"))).alias("d"))
            .select("doc_id", "d.length", F.posexplode("d.shingles").alias("pos", "shingle"))
            .join(known, "shingle").groupBy("doc_id", "length", "n_words")
            .agg(F.array_sort(F.collect_set("pos")).alias("hits")))
    width = F.col("n_words") - SHINGLE + 1

    def starts(least: Column) -> Column:
        """Starts of the windows with ``least`` hits: from each hit back to where the window
        still reaches the last of so many."""
        runs = F.transform(F.slice("hits", 1, F.greatest(F.size("hits") - least + 1, F.lit(0))), lambda hit, k: F.struct(
            F.greatest(F.get("hits", k + least - 1) - width + 1, F.lit(0)).alias("low"), hit.alias("high")))
        return F.flatten(F.transform(F.filter(runs, lambda r: r["low"] <= r["high"]),
                                     lambda r: F.sequence(r["low"], r["high"])))

    whole = F.ceil(width * F.lit(2 * similarity / (1 + similarity)) - 1e-9).cast("int")
    short = F.ceil(width * F.lit(similarity) - 1e-9).cast("int")
    found = F.array_union(starts(whole), F.filter(starts(short), lambda s: s > F.col("length") - width))
    places = F.transform(found, lambda s: F.struct(s.alias("start"), F.col("n_words").alias("n_words")))
    return (hits.select("doc_id", F.explode(places).alias("place")).groupBy("doc_id")
            .agg(F.collect_set("place").alias("places")))


def find_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
               radius: int = RADIUS) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, similarity, start, n_words.

    One row per document and item, with the most similar window, in words from the
    document's start; the first of equally similar ones. ``docs`` needs doc_id and text,
    ``benchmark`` item_id and text. Null texts, rows without a doc_id and items of fewer
    than five words match nothing. Rows that share a doc_id count as one document, an
    item that occurs twice is reported once. Either table may be empty.
    """
    docs = docs.select("doc_id", "text")
    items = stored(item_shingles(benchmark), "items")
    places = stored(likely_windows(docs.where("doc_id is not null"), items, similarity), "item-windows")
    words = docs.join(places, "doc_id").select("doc_id", F.explode("places").alias("place"), "text")
    window = bound(words_of(F.col("text")), lambda w: F.array_join(
        F.slice(w, F.col("place.start") + 1, F.col("place.n_words")), " "))
    windows = stored(words.select("doc_id", "place.start", "place.n_words", window.alias("passage")), "windows")
    # Many documents may share a passage; each distinct one is compared once.
    passages = windows.select("passage").distinct().withColumn(
        "shingles", shingle_hashes(F.col("passage"), SHINGLE)).where("size(shingles) > 0")

    def indexed(rows: DataFrame, *columns: str) -> DataFrame:
        marked = stored(rows.withColumn("print", fingerprint(F.col("shingles"))), "fingerprints")
        return marked.select(*columns, "shingles", "print", F.explode(blocks(F.col("print"), radius)).alias("block"))

    near = (indexed(passages, "passage").alias("p").join(
        indexed(items, "item_id").alias("i"),
        (F.col("p.block") == F.col("i.block"))
        & (F.bit_count(F.col("p.print").bitwiseXOR(F.col("i.print"))) <= radius))
        .select("passage", "item_id", F.col("p.shingles").alias("a"), F.col("i.shingles").alias("b")).distinct())
    alike = near.select("passage", "item_id", weighted_similarity(F.col("a"), F.col("b")).alias("similarity")) \
        .where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best")
    return (windows.join(alike, "passage").groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start"), "best.n_words"))


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    return docs.join(find_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in the documents."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
