"""A bigram language model with Katz backoff over a whole corpus.

Counts of n-grams seen up to ``LARGEST_DISCOUNTED`` times are discounted by Good-Turing.
What a history's followers lose goes to the words never seen after it, in proportion to
their unigram probability; the backoff weight of each history is the exact quotient of
the two sums, so that its probabilities add up to one. One further unigram event stands
for all unseen words.

The model is as large as the corpus is varied, so no task holds it. Documents are kept
in blocks. Each block sends its distinct n-grams, sorted by hash and cut into ranges, to
the partitions of the n-gram table, which add up the counts of all blocks and answer
every block in the order it asked. A second exchange does the same for the sums behind
the backoff weights. A frequent n-gram costs one entry a block, however often it occurs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.llm.common import flat_bytes, id_remainder, read_table, stored, text_slices
from bankstar.llm.word_hashes import BASE, mixed, word_hashes
from bankstar.session import fresh_work_path

BLOCK_BYTES = 16_000_000
BLOCKS_PER_PART = 2
LARGEST_DISCOUNTED = 5
HELD_OUT = 0
START, END = np.uint64(1), np.uint64(2)
UNIGRAMS, BIGRAMS, BACKOFF = 1, 2, 3

REQUEST = "part int, block long, kind int, size long, keys binary, a binary, b binary"
ANSWER = "part int, block long, kind int, size long, a binary, b binary"


def blocked(docs: DataFrame, learn: Column) -> DataFrame:
    """doc_id, text and ``learn`` with the number of their block, cut by text size."""
    ready = docs.select("doc_id", "text", learn.alias("learn"), F.spark_partition_id().alias("task"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = 0
        for batch in text_slices(batches, limit=BLOCK_BYTES // 8):
            held += len(flat_bytes(batch.column("text"))[0])
            block = (batch.column("task").to_numpy().astype(np.int64) << 32) + held // BLOCK_BYTES
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": batch.column("text").cast(pa.string()),
                                   "learn": batch.column("learn"), "block": block})

    return ready.mapInArrow(run, "doc_id long, text string, learn boolean, block long")


class Block:
    """The tokens of a block's documents and its distinct unigrams and bigrams.

    Every document is its words and an end; the first token's history is the start.
    """

    def __init__(self, docs: pa.Table):
        texts = docs.column("text").combine_chunks().cast(pa.large_string())
        words, bounds = word_hashes(*flat_bytes(texts))
        self.sizes = np.diff(bounds) + 1
        self.ends = np.cumsum(self.sizes)
        tokens = np.full(self.ends[-1], END)
        tokens[np.arange(len(words)) + np.repeat(np.arange(len(self.sizes)), self.sizes - 1)] = words
        before = np.concatenate([[START], tokens[:-1]])
        before[self.ends - self.sizes] = START
        self.learn = np.repeat(docs.column("learn").to_numpy(), self.sizes)
        both = np.concatenate([tokens, [START]])
        self.words, at = np.unique(both, return_inverse=True)
        self.token, start = at[:-1], at[-1]
        self.before = np.concatenate([[start], self.token[:-1]])
        self.before[self.ends - self.sizes] = start
        self.start = start
        self.pairs, self.first, self.pair = np.unique(
            mixed(before * np.uint64(BASE) + tokens), return_index=True, return_inverse=True)

    def counts(self, at: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(at, self.learn, size).astype(np.uint32)


def cut(block: int, kind: int, keys: np.ndarray, a: np.ndarray, b: np.ndarray, parts: int) -> list[dict]:
    """Sorted keys with their values, one row for each range of the key space.

    Keys are written as differences, byte by byte of equal rank, which compress well.
    """
    edges = np.searchsorted(keys, np.array([k * (1 << 64) // parts for k in range(1, parts)], np.uint64))
    out = []
    for part, (i, j) in enumerate(zip([0, *edges], [*edges, len(keys)])):
        if j > i:
            steps = np.diff(keys[i:j], prepend=np.uint64(0))
            out.append({"part": part, "block": block, "kind": kind, "size": int(j - i),
                        "keys": steps.view(np.uint8).reshape(-1, 8).T.tobytes(),
                        "a": a[i:j].tobytes(), "b": b[i:j].tobytes()})
    return out


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def grouped(requests: pa.Table) -> Iterator[tuple[int, list[dict], np.ndarray, np.ndarray, np.ndarray]]:
    """Per kind: the requests, their joint distinct keys' places, and each first occurrence."""
    rows = requests.to_pylist()
    for kind in sorted({r["kind"] for r in rows}):
        asked = sorted((r for r in rows if r["kind"] == kind), key=lambda r: r["block"])
        keys = np.concatenate([np.cumsum(np.ascontiguousarray(np.frombuffer(
            r["keys"], np.uint8).reshape(8, -1).T).view(np.uint64).ravel()) for r in asked])
        _, first, at = np.unique(keys, return_index=True, return_inverse=True)
        yield kind, asked, first, at, np.cumsum([0, *(r["size"] for r in asked)])


def add_counts(requests: pa.Table) -> pa.Table:
    """For every key asked for, its count in the corpus and whether this block is the first
    to ask; and, as block -1, how many n-grams have each small count."""
    out = []
    for kind, asked, first, at, edges in grouped(requests):
        total = np.bincount(at, np.concatenate([np.frombuffer(r["a"], np.uint32) for r in asked]))
        owner = np.zeros(len(at), bool)
        owner[first] = True
        answer = total[at].astype(np.uint32)
        for r, i, j in zip(asked, edges, edges[1:]):
            out.append({"part": r["part"], "block": r["block"], "kind": kind, "size": r["size"],
                        "a": answer[i:j].tobytes(), "b": np.packbits(owner[i:j]).tobytes()})
        small = np.bincount(np.minimum(total, LARGEST_DISCOUNTED + 2).astype(int), minlength=LARGEST_DISCOUNTED + 3)
        out.append({"part": asked[0]["part"], "block": -1, "kind": kind, "size": int(total.sum()),
                    "a": small.astype(np.int64).tobytes(), "b": b""})
    return pa.Table.from_pylist(out, arrow_schema(ANSWER))


def add_sums(requests: pa.Table) -> pa.Table:
    """For every history asked for, what is left of its own and of the unigram probabilities
    once all its followers are taken off."""
    out = []
    for kind, asked, _, at, edges in grouped(requests):
        left = [(1 - np.bincount(at, np.concatenate([np.frombuffer(r[v], np.float32) for r in asked])))[at]
                .astype(np.float32) for v in "ab"]
        for r, i, j in zip(asked, edges, edges[1:]):
            out.append({"part": r["part"], "block": r["block"], "kind": kind, "size": r["size"],
                        "a": left[0][i:j].tobytes(), "b": left[1][i:j].tobytes()})
    return pa.Table.from_pylist(out, arrow_schema(ANSWER))


def discounts(small: np.ndarray) -> np.ndarray:
    """Good-Turing factors for the counts 0 to ``LARGEST_DISCOUNTED`` + 1 (the last: 1).

    ``small`` says how many n-grams have each count. Where these are too few for factors
    between 0 and 1, half a count is taken off instead.
    """
    k = LARGEST_DISCOUNTED
    r = np.arange(1, k + 1)
    n = small.astype(float)
    factors = (r - 0.5) / r
    if (n[1:k + 2] > 0).all():
        lost = (k + 1) * n[k + 1] / n[1]
        turing = ((r + 1) * n[2:k + 2] / (r * n[1:k + 1]) - lost) / (1 - lost) if lost < 1 else factors
        if ((turing > 0) & (turing < 1)).all():
            factors = turing
    return np.concatenate([[0.0], factors, [1.0]])


class Smoothing:
    """What all blocks need to know: discount factors, number of tokens and of distinct ones."""

    def __init__(self, stats: dict[int, tuple[int, np.ndarray]], documents: int):
        empty = (0, np.zeros(LARGEST_DISCOUNTED + 3, np.int64))
        total, words = stats.get(UNIGRAMS, empty)
        self.factors = {UNIGRAMS: discounts(words), BIGRAMS: discounts(stats.get(BIGRAMS, empty)[1])}
        self.tokens = total - documents  # the start is counted as a history only
        self.distinct = int(words[1:].sum()) - (documents > 0)
        if documents:
            words = words.copy()
            words[min(documents, LARGEST_DISCOUNTED + 2)] -= 1
        small = np.arange(LARGEST_DISCOUNTED + 1)
        lost = ((1 - self.factors[UNIGRAMS][:-1]) * small * words[:LARGEST_DISCOUNTED + 1]).sum()
        # Without small counts nothing was taken off; one further token then stands for the unseen.
        self.scale = max(self.tokens, 1) + (1 if lost <= 0 else 0)
        self.unseen = max(lost, 1 if lost <= 0 else 0) / self.scale

    def discounted(self, kind: int, counts: np.ndarray) -> np.ndarray:
        return self.factors[kind][np.minimum(counts, LARGEST_DISCOUNTED + 1)] * counts

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discounted(UNIGRAMS, counts) / self.scale, self.unseen)


def answers(rows: pa.Table, kind: int, kinds: tuple[type, type]) -> list[np.ndarray]:
    """A block's answers of one kind, put together in the order of its keys."""
    got = sorted((r for r in rows.to_pylist() if r["kind"] == kind), key=lambda r: r["part"])
    out = []
    for name, dtype in zip("ab", kinds):
        pieces = [np.unpackbits(np.frombuffer(r[name], np.uint8), count=r["size"]) if dtype is bool
                  else np.frombuffer(r[name], dtype) for r in got]
        out.append(np.concatenate(pieces))
    return out


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores every text with a model of those rows of ``docs`` (doc_id, text) where ``learn`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens the model has seen),
    train_tokens, base_score (additive unigram smoothing, for comparison) and score, the
    model's log10 probability of the text. A null text is an end alone. Every row is
    scored, also repeated ones and those without a doc_id. With nothing to learn from,
    every token is unseen and has probability one.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"blocks_{uuid.uuid4().hex}"
    # Bucketed, so that answers come to the blocks and texts are not moved again.
    (blocked(docs, F.coalesce(learn, F.lit(False))).write.bucketBy(buckets, "block")
     .option("compression", "zstd").option("path", fresh_work_path(spark, "llm", "text-blocks")).saveAsTable(table))
    blocks = spark.table(table)
    # The n-gram table is cut by the corpus' size, so that no part outgrows a task's memory.
    parts = max(buckets, blocks.select("block").distinct().count() // BLOCKS_PER_PART)

    def ask(rows: pa.Table) -> pa.Table:
        block, number = Block(rows), rows.column("block")[0].as_py()
        counts = block.counts(block.token, len(block.words))
        counts[block.start] = np.count_nonzero(rows.column("learn"))
        nothing = np.zeros(0, np.uint8)
        return pa.Table.from_pylist(
            cut(number, UNIGRAMS, block.words, counts, nothing, parts)
            + cut(number, BIGRAMS, block.pairs, block.counts(block.pair, len(block.pairs)), nothing, parts),
            arrow_schema(REQUEST))

    counted = stored(blocks.groupBy("block").applyInArrow(ask, REQUEST)
                     .groupBy("part").applyInArrow(add_counts, ANSWER), "ngram-counts")
    stats: dict[int, tuple[int, np.ndarray]] = {}
    for row in counted.where("block = -1").toLocalIterator():  # two rows for each part
        size, small = stats.get(row["kind"], (0, 0))
        stats[row["kind"]] = size + row["size"], small + np.frombuffer(row["a"], np.int64)
    smoothing = Smoothing(stats, blocks.where("learn").count())

    def sum_up(rows: pa.Table, got: pa.Table) -> pa.Table:
        block = Block(rows)
        (words, _), (pairs, owner) = (answers(got, kind, (np.uint32, bool)) for kind in (UNIGRAMS, BIGRAMS))
        own = (owner > 0) & (pairs > 0)
        at = block.first[own]
        history, token = block.before[at], block.token[at]
        sums = [np.bincount(history, p, len(block.words)).astype(np.float32) for p in (
            smoothing.discounted(BIGRAMS, pairs[own]) / words[history], smoothing.unigram(words[token]))]
        return pa.Table.from_pylist(cut(rows.column("block")[0].as_py(), BACKOFF, block.words, *sums, parts),
                                    arrow_schema(REQUEST))

    replies = counted.where("block >= 0")
    left = stored(blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(sum_up, REQUEST)
                  .groupBy("part").applyInArrow(add_sums, ANSWER), "backoff-sums")

    result = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def evaluate(rows: pa.Table, got: pa.Table) -> pa.Table:
        block = Block(rows)
        (words, _), (pairs, _) = (answers(got, kind, (np.uint32, bool)) for kind in (UNIGRAMS, BIGRAMS))
        own, others = (x.astype(float) for x in answers(got, BACKOFF, (np.float32, np.float32)))
        # A history without small counts lost nothing: one further count stands for unseen followers.
        full = own < 1e-6
        total = words + full
        weight = np.where(words == 0, 1.0, np.where(full, 1 / np.maximum(total, 1), own) / np.maximum(others, 1e-9))
        seen = pairs[block.pair]
        count = words[block.token]
        p = np.where(seen > 0, smoothing.discounted(BIGRAMS, seen) / np.maximum(total[block.before], 1),
                     weight[block.before] * smoothing.unigram(count))
        base = (count + 0.1) / (smoothing.tokens + 0.1 * (smoothing.distinct + 1))
        starts = block.ends - block.sizes
        return pa.table({
            "doc_id": rows.column("doc_id"), "n_tokens": block.sizes,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(starts), smoothing.tokens),
            "base_score": np.add.reduceat(np.log10(base), starts),
            "score": np.add.reduceat(np.log10(p), starts)})

    scores = stored(blocks.groupBy("block").cogroup(replies.union(left).groupBy("block"))
                    .applyInArrow(evaluate, result), "scores")
    spark.sql(f"DROP TABLE {table}")
    return scores


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The model's score of every document, learned from nine tenths of them."""
    held_out = id_remainder(F.col("doc_id"), 10) == HELD_OUT
    return score(read_table(spark, folder, "documents"), ~held_out).withColumn("held_out", held_out)
