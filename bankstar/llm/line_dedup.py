"""Removal of passages that an earlier document already has, line by line.

A passage is a run of lines with at least ``LEAST_WORDS`` words. Every line of a passage
lies in a shortest one: the shortest from some line on, or the shortest up to some line.
Each shortest passage leads from a document to the earliest one that holds it, so even
one in very many documents gives one pair for each of them. The two documents' passages
are aligned by patience diff: passages that occur once in both hold the alignment, and
equal neighbours extend it. What stands in another order is aligned again, until the
documents share nothing more. The lines of aligned passages are deleted from the later
document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.llm.common import flat_bytes, read_table, stored, text_slices
from bankstar.llm.word_hashes import BASE, INVERSE, mixed, powers, word_hashes

LEAST_WORDS = 20


def hashed_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and word count of every line, by its words, and where each text's lines start."""
    cut = pc.split_pattern(texts, "\n")
    words, bounds = word_hashes(*flat_bytes(cut.flatten()))
    sizes = np.diff(bounds)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], sizes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words) + 1)[place])])
    offsets = cut.offsets.to_numpy()
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64), sizes, offsets - offsets[0]


def passage_table(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id and its shortest passages in text order: their hashes, first lines, and the
    lines after their last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=2_000_000):
            lines, words, offsets = hashed_lines(batch.column("text"))
            count = len(lines)
            upto = np.concatenate([[0], np.cumsum(words)])
            at = np.arange(count)
            first = np.concatenate([at, np.searchsorted(upto, upto[1:] - least_words, "right") - 1])
            end = np.concatenate([np.searchsorted(upto, upto[:-1] + least_words), at + 1])
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            text = np.concatenate([text, text])
            fits = (first >= offsets[text]) & (end <= offsets[text + 1])
            first, end = np.divmod(np.unique(first[fits] * (count + 1) + end[fits]), count + 1)
            # One is added so that blank lines, whose hash is 0, count too.
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
                (lines.view(np.uint64) + np.uint64(1)) * powers(BASE, count + 1)[:count])])
            hashes = mixed((sums[end] - sums[first]) * powers(INVERSE, count + 1)[first]).view(np.int64)
            bounds = np.searchsorted(first, offsets)
            before = np.repeat(offsets[:-1], np.diff(bounds))
            starts = bounds.astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "passages": pa.ListArray.from_arrays(starts, hashes),
                "firsts": pa.ListArray.from_arrays(starts, (first - before).astype(np.int32)),
                "ends": pa.ListArray.from_arrays(starts, (end - before).astype(np.int32))})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, passages array<long>, firsts array<int>, ends array<int>")


def rising(values: list[int]) -> list[int]:
    """Positions of a longest rising subsequence."""
    tops: list[int] = []
    at: list[int] = []
    before = [-1] * len(values)
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        before[i] = at[k - 1] if k else -1
        tops[k:k + 1], at[k:k + 1] = [v], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal items that a patience diff of ``a`` and ``b`` aligns."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, m, j, n = todo.pop()
        while i < m and j < n and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            m, n = m - 1, n - 1
            pairs.append((m, n))
        if i == m or j == n:
            continue
        in_a, in_b = Counter(a[i:m]), Counter(b[j:n])
        places = {item: k for k, item in enumerate(a[i:m], i) if in_a[item] == 1 and in_b.get(item) == 1}
        if not places:  # every common item is repeated: their first occurrences hold the alignment
            places = {item: a.index(item, i, m) for item in in_a if item in in_b}
        shared = [(places.pop(item), k) for k, item in enumerate(b[j:n], j) if item in places]
        kept = [shared[k] for k in rising([x for x, _ in shared])]
        # The next part starts with an aligned item and grows forward; the one before grows backward.
        for (x, y), (u, v) in zip([(i, j), *kept], [*kept, (m, n)]):
            if kept:
                todo.append((x, u, y, v))
    return sorted(pairs, key=lambda p: p[1])


def repeated_lines(earlier: list[int], later: list[int], firsts: list[int], ends: list[int]) -> list[int]:
    """Lines of the passages in ``later`` that ``earlier`` holds too, in whatever order."""
    known, rest = set(), later
    while pairs := aligned(earlier, rest):
        known.update(rest[k] for _, k in pairs)
        rest = [passage for passage in rest if passage not in known]
    out, done = [], 0
    for passage, first, end in zip(later, firsts, ends):
        if passage in known:
            out += range(max(first, done), end)
            done = max(done, end)
    return out


def find_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id and ``removed``, the lines (from 0) that repeat a passage of an earlier document.

    Only documents that lose lines have a row. Earlier means a smaller doc_id. Null texts
    have no lines, rows without a doc_id take no part, and rows that share a doc_id are
    not compared with each other.
    """
    own = stored(passage_table(docs.where("doc_id is not null"), least_words), "passages")
    held = own.select("doc_id", F.explode(F.array_distinct("passages")).alias("passage"))
    first = held.groupBy("passage").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last")) \
        .where("last > earlier").drop("last")
    pairs = stored(held.join(first, "passage").where("doc_id > earlier").select("doc_id", "earlier").distinct(),
                   "overlaps")
    both = pairs.join(own, "doc_id").join(
        own.select(F.col("doc_id").alias("earlier"), F.col("passages").alias("before")), "earlier")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = [repeated_lines(*(column.as_py() for column in row)) for row in zip(
                *(batch.column(name) for name in ("before", "passages", "firsts", "ends")))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "removed": pa.array(removed, pa.list_(pa.int32()))})

    return (both.select("doc_id", "passages", "firsts", "ends", "before").mapInArrow(run, "doc_id long, removed array<int>")
            .where("size(removed) > 0").groupBy("doc_id")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("removed")))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with those lines deleted from ``text``, and their count as ``removed_lines``.

    Other columns stay as they are; a document may be left with an empty text.
    """
    found = stored(find_repeats(docs, least_words), "repeats")
    removed = F.col("r.removed")
    rest = F.filter(F.split("d.text", "\n"), lambda line, k: ~F.array_contains(removed, k))
    text = F.when(removed.isNull(), F.col("d.text")).otherwise(F.array_join(rest, "\n")).alias("text")
    return docs.alias("d").join(found.alias("r"), F.expr("d.doc_id = r.doc_id"), "left").select(
        *[text if c == "text" else F.col(f"d.`{c}`") for c in docs.columns],
        F.coalesce(F.size(removed), F.lit(0)).alias("removed_lines"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
