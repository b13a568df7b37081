"""Near-duplicate documents by bottom-k sketches.

A document is the set of its five-word shingles, hashed with one function; its sketch
holds the ``SKETCH`` smallest hashes. Documents with equal sets are one class, and only
classes are compared:

* Inverted lists of the retained values propose pairs. Alike sketches share most of
  their values, so at least one is among the rarer half of either sketch; only those
  are listed, which keeps passages that many documents share out of the lists.
* The sketch of the union, made from the two sketches, estimates the similarity and
  drops pairs that are far off.
* The full sets decide.

A list of more than ``SHORT_LIST`` documents, such as that of a large group of near
copies, is not paired off. All its documents are compared with one of them, the
centre. Two documents whose link does not follow from that must share some of what
sets them apart from the centre, and are found by the rarest of it (``around_centres``).
So long lists lose no link either. Links join classes to components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.llm.common import flat_bytes, read_table, stored, text_slices
from bankstar.llm.word_hashes import shingle_sets, word_hashes

SKETCH = 32
SHORT_LIST = 16
SIMILAR = 85  # per cent of the union that two linked sets share, at least
# An estimate from 32 values has a standard deviation of 0.063; this is 4.5 of them.
ESTIMATE_SLACK = 0.285


def sets_of(batch: pa.RecordBatch) -> list[np.ndarray]:
    return shingle_sets(*word_hashes(*flat_bytes(batch.column("text"))))


def digest_of(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *values]))


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set, and its smallest hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=2_000_000):
            sets = sets_of(batch)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(digest_of, sets), pa.binary()),
                "sketch": lists([s[:SKETCH] for s in sets])})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """id and shingles of the classes in ``wanted`` (id, doc_id, digest)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=2_000_000):
            sets = sets_of(batch)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "digest": pa.array(map(digest_of, sets), pa.binary()),
                                   "shingles": lists(sets)})

    # Ids alone select the texts, so that these are rarely shuffled.
    return (docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
            .mapInArrow(run, "doc_id long, digest binary, shingles array<long>")
            .dropDuplicates(["doc_id", "digest"]).join(wanted, ["doc_id", "digest"]).select("id", "shingles"))


def listed_values(classes: DataFrame) -> DataFrame:
    """The inverted lists: value, id, n and ``common``, over the rarer half of each sketch.

    ``common`` is high for documents whose values many others have too.
    """
    values = classes.select("id", "n", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    kept = (values.join(shared, "value").groupBy("id", "n", "k")
            .agg(F.sort_array(F.collect_list(F.struct("docs", "value"))).alias("values")))
    # Values that no other document has come first in the order and need no list.
    room = F.floor(F.col("k") / 2) + 1 - (F.col("k") - F.size("values"))
    common = F.aggregate("values", F.lit(0).cast("long"), lambda n, v: n + v["docs"])
    return kept.where(room > 0).select(
        "id", "n", common.alias("common"),
        F.explode(F.slice("values", F.lit(1), room.cast("int"))["value"]).alias("value"))


def sizes_allow(n: str, m: str, similar: int) -> str:
    return f"100 * least({n}, {m}) >= {similar} * greatest({n}, {m})"


def alike(both: Column, n: Column, m: Column, similar: int) -> Column:
    return 100 * both >= similar * (n + m - both)


def estimated(pairs: DataFrame, classes: DataFrame, similar: int) -> DataFrame:
    """The pairs (a, b) that the sketch of their union does not rule out."""
    sketches = classes.select("id", "sketch")
    with_both = (pairs.join(sketches.toDF("a", "sa"), "a").join(sketches.toDF("b", "sb"), "b"))
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    both = F.size(F.array_intersect(F.array_intersect("sa", "sb"), union))
    return with_both.where(both / F.size(union) >= similar / 100 - ESTIMATE_SLACK).select("a", "b")


def with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")


def linked_pairs(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike."""
    both = F.size(F.array_intersect("sa", "sb"))
    return with_sets(pairs, sets).where(alike(both, F.size("sa"), F.size("sb"), similar)).select("a", "b")


def shown_hashes(compared: DataFrame, similar: int) -> DataFrame:
    """The start of what sets each document apart from its centre, one row for each hash.

    ``compared`` has centre, id, the sizes m and n of their sets, ``linked``, and ``apart``,
    what only one of the two sets holds. Returns centre, id, n, linked, the size d of
    ``apart``, hash, and ``at``, its place.

    If documents x and y are alike, their sets differ in at most c * (n_x + n_y) hashes with
    c = (1 - s) / (1 + s). So ``apart`` of x and of y have at least
    (|x| + |y| - c * (n_x + n_y)) / 2 hashes in common; where this is not above 0, both are
    linked to the centre. In an order that all documents of a centre share, the first common
    one cannot stand near the end of either. The order is from rare to frequent ones, which
    keeps lists short; hashes of a single document come first and are not shown.
    """
    c = (100 - similar) / (100 + similar)
    reach = 1 + 100 / similar
    least = F.when(F.col("linked"), (F.size("apart") + c * (F.col("m") - F.col("n"))) / 2).otherwise(
        F.size("apart") - c * reach * F.col("n"))
    shown = F.size("apart") - F.greatest(F.ceil(least - 1e-6), F.lit(1)) + 1
    keys = ["centre", "id", "n", "linked", "d", "shown"]
    rows = compared.select("centre", "id", "n", "linked", F.size("apart").alias("d"), shown.cast("int").alias("shown"),
                           "apart").where("shown > 0").select(*keys, F.explode("apart").alias("hash"))
    shared = rows.groupBy("centre", "hash").agg(F.count("*").alias("docs")).where("docs > 1")
    order = rows.join(shared, ["centre", "hash"]).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("docs", "hash"))).alias("order"))
    alone = F.col("d") - F.size("order")
    return order.where(F.col("shown") > alone).select(
        "centre", "id", "n", "linked", "d", alone.alias("alone"),
        F.posexplode(F.slice("order", F.lit(1), F.col("shown") - alone)).alias("at", "o")).select(
        "centre", "id", "n", "linked", "d", (F.col("alone") + F.col("at")).alias("at"), "o.hash")


def around_centres(compared: DataFrame, sets: DataFrame, similar: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) that may be alike without both being linked to their centre, and links.

    Documents that show the same hash are paired. Where they are many, all are first
    compared with one of them, the head, and those linked to it are not paired with each other.
    """
    shown = stored(shown_hashes(compared, similar), "apart")
    found = shown.groupBy("centre", "hash").agg(
        F.count("*").alias("docs"), F.min(F.struct("linked", "id")).alias("first")).where("docs > 1 and not first.linked")
    rows = stored(shown.join(found.select(
        "centre", "hash", F.when(F.col("docs") > SHORT_LIST, F.col("first.id")).alias("head")), ["centre", "hash"]), "apart-lists")
    spokes = rows.where("id != head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(linked_pairs(spokes, sets, similar), "head-links")
    rows = stored(rows.join(links.toDF("head", "id").withColumn("near", F.lit(True)), ["head", "id"], "left").withColumn(
        "near", F.coalesce("near", F.col("id") == F.col("head"), F.lit(False))), "apart-rows")
    c = (100 - similar) / (100 + similar)
    common = f"greatest(1, ceil((x.d + y.d - {c} * (x.n + y.n)) / 2 - 1e-6))"
    pairs = rows.where("not near").alias("x").join(rows.alias("y"), F.expr(
        f"""x.centre = y.centre and x.hash = y.hash and (x.id < y.id or y.near) and not (x.linked and y.linked)
        and {sizes_allow('x.n', 'y.n', similar)} and x.at <= x.d - {common} and y.at <= y.d - {common}"""))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct(), links


def class_links(docs: DataFrame, classes: DataFrame, similar: int) -> DataFrame:
    """Links (a, b) between classes (id, doc_id, digest, n, sketch) of documents."""
    listed = stored(listed_values(classes), "inverted-lists")
    centre = F.max(F.struct("common", (-F.col("id")).alias("before"), "n"))
    heads = listed.groupBy("value").agg(F.count("*").alias("docs"), centre.alias("c")).where("docs > 1")
    entries = stored(listed.join(heads, "value").select(
        "value", "id", "n", "docs", (-F.col("c.before")).alias("centre"), F.col("c.n").alias("m")), "list-entries")
    short = entries.where(F.col("docs") <= SHORT_LIST)
    pairs = short.alias("x").join(short.alias("y"), F.expr(
        f"x.value = y.value and x.id < y.id and {sizes_allow('x.n', 'y.n', similar)}")).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    pairs = stored(estimated(pairs, classes, similar), "pairs")
    spokes = stored(entries.where((F.col("docs") > SHORT_LIST) & (F.col("id") != F.col("centre"))).select(
        F.col("centre").alias("a"), F.col("id").alias("b")).distinct(), "spokes")
    ids = pairs.union(spokes).select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = stored(classes.join(ids, "id").select("id", "doc_id", "digest"), "wanted")
    sets = stored(full_sets(docs, wanted), "sets", "none")

    both, n, m = F.size(F.array_intersect("sa", "sb")), F.size("sa"), F.size("sb")
    apart = F.concat(F.array_except("sb", "sa"), F.array_except("sa", "sb"))
    compared = stored(with_sets(spokes, sets).select(
        F.col("a").alias("centre"), F.col("b").alias("id"), n.alias("m"), m.alias("n"),
        alike(both, n, m, similar).alias("linked"), apart.alias("apart")), "compared")
    around, links = around_centres(compared, sets, similar)
    return (linked_pairs(pairs.union(around).distinct(), sets, similar).union(links)
            .union(compared.where("linked").select("centre", "id")))


def connected(links: DataFrame) -> DataFrame:
    """The smallest node (component) that each node of ``links`` (a, b) can reach.

    Every round hangs each node's larger neighbours, then its smaller ones, on the
    smallest of them, until only stars are left.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("b", "a"))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        ends = edges.join(least, "a")
        moved = ends.where("b > a").select("b", "least") if larger else \
            ends.where("b != least").select("b", "least").union(least.select("a", "least"))
        return moved.toDF("a", "b").distinct()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("id", "component")
        before = state
        edges = stored(hang(hang(edges, True), False), "edges")


def links_by_id(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) between the classes of different texts under one doc_id."""
    several = sketches.where("n_shingles > 0").groupBy("doc_id").agg(
        F.min("digest").alias("one"), F.max("digest").alias("other")).where("one != other")
    ends = sketches.join(several, "doc_id").where("digest != one and n_shingles > 0").select("one", "digest")
    ids = classes.select("digest", "id")
    return ends.join(ids.toDF("one", "a"), "one").join(ids.toDF("digest", "b"), "digest").select("a", "b")


def find_groups(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """doc_id, n_shingles and component_id, the group's smallest doc_id, of each row of ``docs``
    (doc_id, text). ``similar`` is the least similarity of a link, in per cent.

    Null and blank texts have no shingles and are groups of their own. Rows without a
    doc_id are left out. Different texts that share a doc_id are in one group.
    An empty table gives no rows.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    sketches = stored(sketch(docs), "sketches")
    first = F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("c")
    classes = stored(sketches.where("n_shingles > 0").groupBy("digest").agg(first).select(
        F.monotonically_increasing_id().alias("id"), "digest", "c.doc_id", F.col("c.n_shingles").alias("n"),
        "c.sketch"), "classes")
    linked = connected(class_links(docs, classes, similar).union(links_by_id(sketches, classes)))
    named = classes.select("id", "digest", "doc_id").join(linked, "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("digest", "component_id")
    return sketches.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_copies(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``docs`` with the rows of one doc_id, the smallest, for each group of near duplicates.

    All columns stay, and so do rows without a doc_id. Of rows that share the doc_id and
    the text, one stays.
    """
    dropped = find_groups(docs, similar).where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(kept.join(repeated, "doc_id").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    groups = find_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
