"""Nearest neighbours by cosine, with an adaptive scan of the dimensions.

Vectors are put into lists by their nearest centre; a query looks only into the lists
nearest to it. Within a list, vectors are compared in a randomly rotated space, a few
columns at a time. After each column block the partial distance estimates the whole
one, and a test abandons candidates that are almost surely farther away than the best
found so far. That limit starts from the query's nearest rows of a small sample, holds in
all its lists, and tightens whenever nearer rows turn up. What is left is compared exactly, on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankstar.llm.common import read_table, stored

NEIGHBOURS = 5
SAMPLE = 20_000
PER_LIST = 1_000
MOST_LISTS = 1_024
COVERED = 0.95
BLOCK_ROWS = 2_048
STEP_ROWS = 512  # rows compared before the limit is looked at again
KNOWN_ROWS = 2_000  # sampled rows that give each query its first limit
COLUMNS = 16
DOUBT = 2.1  # standard deviations a partial distance must lie beyond the limit
SEED = 11


def usable(vectors: DataFrame) -> DataFrame:
    """id and vector (doubles) of the rows that take part.

    Null and zero vectors, and those with null or non-finite parts, do not; nor do
    vectors of another length than most have.
    """
    rows = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).select(
        "id", F.col("vector").cast("array<double>").alias("vector")).where(
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        "and exists(vector, x -> x != 0)")
    length = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows")) \
        .agg(F.max(F.struct("rows", "n"))["n"]).first()[0]
    return rows.where(F.size("vector") == F.lit(length))


def matrix(values: pa.Array) -> np.ndarray:
    """A list column as a matrix, one row for each list."""
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def centres(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means centres of unit vectors, from a seeded start."""
    rng = np.random.default_rng(SEED)
    found = sample[rng.permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = (sample @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), found)
    return found


def probes_needed(sample: np.ndarray, found: np.ndarray, count: int, covered: float) -> int:
    """Into how many lists a query must look to meet the share ``covered`` of its neighbours.

    Measured on the sample, whose neighbours are farther apart than those in the table.
    """
    asked = sample[:1_000]
    near = np.argsort(-(asked @ sample.T), axis=1)[:, 1:count + 1]
    rank = np.argsort(np.argsort(-(asked @ found.T), axis=1), axis=1)
    ranks = np.take_along_axis(rank, (sample @ found.T).argmax(1)[near], axis=1)
    return int(np.quantile(ranks, covered, method="higher")) + 1 if ranks.size else 1


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))[0]


def first_limits(queries: np.ndarray, known: np.ndarray, count: int) -> np.ndarray:
    """Squared distances within which each query has at least ``count`` rows of ``known``."""
    if len(known) < count:
        return np.full(len(queries), np.inf)
    return 2 - 2 * np.partition(queries @ known.T, len(known) - count, axis=1)[:, len(known) - count]


def scan(query: np.ndarray, rows: np.ndarray, count: int, limit: float = np.inf) -> np.ndarray:
    """Rows that may be among the ``count`` nearest to ``query``; all are rotated unit vectors.

    Rows farther than ``limit`` (a squared distance) are known not to be.
    """
    size, slack = len(query), 1e-9
    kept, distances = np.zeros(0, np.int64), np.zeros(0)
    for first in range(0, len(rows), STEP_ROWS):
        alive = np.arange(first, min(first + STEP_ROWS, len(rows)))
        partial = np.zeros(len(alive))
        for start in range(0, size, COLUMNS):
            stop = min(start + COLUMNS, size)
            partial += ((rows[alive, start:stop] - query[start:stop]) ** 2).sum(1)
            doubt = (1 + DOUBT / np.sqrt(stop)) ** 2 if stop < size else 1.0
            near = partial * size / stop <= (limit + slack) * doubt
            alive, partial = alive[near], partial[near]
            if not len(alive):
                break
        kept, distances = np.concatenate([kept, alive]), np.concatenate([distances, partial])
        if len(kept) >= count:
            limit = min(limit, np.partition(distances, count - 1)[count - 1])
            near = distances <= limit + slack
            kept, distances = kept[near], distances[near]
    return kept


def search(vectors: DataFrame, is_query: str, count: int = NEIGHBOURS, covered: float = COVERED) -> DataFrame:
    """The ``count`` nearest rows of every query: query_id, rank, id, score (cosine).

    ``vectors`` has id and vector; ``is_query`` is a condition on id. A query is no
    neighbour of its own; equal scores go to the smaller id. As many lists are probed as
    the share ``covered`` of the neighbours needs, and until they hold enough rows, so
    that a small table gives all its rows. The centres are learned from about ``SAMPLE``
    rows; every row is listed. Rows that share an id count once
    each. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors), "vectors")
    total = rows.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    pick = F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1_000_000)) < F.lit(1_000_000 * SAMPLE / total)
    sample = rows.where(pick).toArrow()["vector"].combine_chunks()
    sample = sample if len(sample) else rows.limit(1).toArrow()["vector"].combine_chunks()
    learned = unit(matrix(sample))
    means = spark.sparkContext.broadcast(centres(learned, min(MOST_LISTS, max(1, total // PER_LIST))))
    probes = probes_needed(learned, means.value, count, covered)
    known = spark.sparkContext.broadcast(learned[:KNOWN_ROWS])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest = (unit(matrix(batch.column("vector"))) @ means.value.T).argmax(1)
                yield batch.append_column("list", pa.array(nearest.astype(np.int32)))

    listed = stored(rows.mapInArrow(assign, "id long, vector array<double>, list int"), "vector-lists")
    sizes = np.zeros(len(means.value), np.int64)
    for row in listed.groupBy("list").count().collect():  # at most MOST_LISTS rows
        sizes[row["list"]] = row["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                asking = unit(matrix(batch.column("vector")))
                order = np.argsort(-(asking @ means.value.T), axis=1)
                held = np.cumsum(sizes[order], axis=1)
                enough = np.maximum((held <= count).sum(1) + 1, probes)
                # One more than asked for, as the query may be in the sample.
                limits = first_limits(asking, known.value, count + 1)
                yield batch.select(["id", "vector"]).append_column("limit", pa.array(limits)).append_column(
                    "lists", pa.array([o[:n] for o, n in zip(order.astype(np.int32), enough)], pa.list_(pa.int32())))

    # Lists are cut into blocks of about BLOCK_ROWS, so that no long list is one task's work.
    blocks = F.element_at(F.array(*[F.lit(int(n) // BLOCK_ROWS + 1) for n in sizes]), F.col("list") + 1)
    held = listed.groupBy("list", F.pmod(F.xxhash64("id"), blocks).alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("rows"))
    asked = (rows.where(is_query).mapInArrow(probe, "id long, vector array<double>, limit double, lists array<int>")
             .select("id", "vector", "limit", F.explode("lists").alias("list")))
    share = max(1, asked.count() // (BLOCK_ROWS * len(sizes)))
    asked = asked.groupBy("list", F.pmod(F.xxhash64("id"), F.lit(share)).alias("part")).agg(
        F.collect_list(F.struct("id", "vector", "limit")).alias("queries"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                (ids, x), (asking, q) = ((v.field("id").to_numpy(), matrix(v.field("vector"))) for v in (
                    batch.column("rows")[k].values, batch.column("queries")[k].values))
                limits = batch.column("queries")[k].values.field("limit").to_numpy()
                turn = rotation(x.shape[1])
                turned, turned_q = unit(x) @ turn, unit(q) @ turn
                norms = np.sqrt((x * x).sum(1))
                out = []
                for i, query in enumerate(q):
                    near = scan(turned_q[i], turned, count + 1, limits[i])
                    near = near[ids[near] != asking[i]]
                    score = (x[near] * query).sum(1) / (norms[near] * np.sqrt((query * query).sum()))
                    best = np.lexsort((ids[near], -score))[:count]
                    out.append((np.full(len(best), asking[i]), ids[near][best], score[best]))
                query_id, found, score = (np.concatenate(c) for c in zip(*out))
                yield pa.record_batch({"query_id": query_id, "id": found, "score": score})

    found = held.join(asked, "list").select("rows", "queries").mapInArrow(
        compare, "query_id long, id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
            .select("query_id", "rank", "id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every fiftieth one."""
    table = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search(table, "id % 50 = 0").withColumnRenamed("id", "vec_id")
