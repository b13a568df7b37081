"""Phrases whose words occur together more often than their parts would by chance.

Texts are parsed into chunks: a piece of text between punctuation marks is one chunk, or
several where it holds words whose hash makes them cut points. As only content decides on
cuts, repeated passages give equal chunks. A chunk also has the next ``MOST_WORDS`` - 1 words,
so each phrase stands whole in the chunk that its first word belongs to, and is counted there
only. The distinct chunks and their frequencies form a dictionary.

Phrases are counted inside the distinct chunks, weighted by frequency. Most are rare, so
hashes are counted before any phrase is written out: those of words, then of pairs, and so
on. A phrase can only be frequent if both phrases one word shorter are, and a bitmap of fixed
size, made from the frequent hashes, rules out most others. The phrases that are left are
counted by their words. Equal hashes only let infrequent phrases through, which these exact
counts drop.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankstar.llm.common import binaries, flat_bytes, read_table, spread, stored, text_slices
from bankstar.llm.word_hashes import BASE, mixed, range_hashes, word_ranges

MOST_WORDS = 5
LEAST_COUNT = 100
BEST = 2000
CUT_EVERY = 64  # words, on average
BITMAP_WIDTH = 26  # leading bits of a key that the bitmap tells apart
PART_WIDTH = 8  # leading bits of a key that say where it is counted
KEYS_HELD = 2_000_000  # counted in a task before they are sent on
NO_LANGUAGE = "und"

SPACE, BREAK = 32, 10
# A-Z as a-z, punctuation and line ends as one mark between pieces, tabs as spaces.
_plain = np.arange(256, dtype=np.uint8)
_plain[65:91] += 32
_plain[[10, 11, 12, 13, *b".,;:!?"]] = BREAK
_plain[9] = SPACE


def chunks_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Per chunk: its text's number, its words joined by spaces, and how many of them are its own."""
    data = _plain[data]
    starts, ends = word_ranges((data != SPACE) & (data != BREAK), offsets)
    texts = np.searchsorted(offsets, starts, "right") - 1
    piece = np.cumsum(data == BREAK)[starts] + texts
    opens = np.concatenate([[True], piece[1:] != piece[:-1]])[:len(starts)]
    cuts = range_hashes(data, starts, ends) % np.uint64(CUT_EVERY) == 0
    first = np.flatnonzero(opens | cuts)
    after = np.append(first[1:], len(starts))
    piece_ends = np.append(np.flatnonzero(opens), len(starts))
    last = np.minimum(after + MOST_WORDS - 1, piece_ends[np.searchsorted(piece_ends, first, "right")])
    words = spread(first, last - first)
    sizes = ends[words] - starts[words] + 1  # with the byte after the word, made a space
    chunk_ends = np.cumsum(last - first)
    sizes[chunk_ends - 1] -= 1
    out = np.append(data, np.uint8(SPACE))[spread(starts[words], sizes)]
    word_ends = np.cumsum(sizes)
    out[np.delete(word_ends, chunk_ends - 1) - 1] = SPACE
    return texts[first], binaries(out, word_ends[chunk_ends - 1]).cast(pa.string()), after - first


def parse(docs: DataFrame) -> DataFrame:
    """The dictionary of ``docs`` (lang, text): lang, chunk, own, and n, its frequency."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, chunks, own = chunks_of(*flat_bytes(batch.column("text")))
            table = pa.table({"lang": batch.column("lang").take(pa.array(texts)), "chunk": chunks, "own": own})
            yield from table.group_by(["lang", "chunk", "own"]).aggregate([([], "count_all")]) \
                .rename_columns(["lang", "chunk", "own", "n"]).to_batches()

    return (docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
            .mapInArrow(run, "lang string, chunk string, own long, n long")
            .groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n")))


def gathered(batches: Iterator[pa.RecordBatch], limit: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= limit:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


class Words(NamedTuple):
    """The words of a batch of the dictionary, and the keys of the phrases that start with each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    room: np.ndarray  # words from here to the end of the chunk; 0 where no phrase is counted
    keys: list[np.ndarray]  # of the phrases of one word, of two, and so on


def hash_text(text: str) -> int:
    data = np.frombuffer(text.encode(), np.uint8)
    return int(range_hashes(data, np.array([0]), np.array([len(data)]))[0])


def words_in(batch: pa.RecordBatch, most: int) -> Words:
    data, offsets = flat_bytes(batch.column("chunk"))
    starts, ends = word_ranges(data != SPACE, offsets)
    bounds = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    place = np.arange(len(starts))
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([hash_text(x) for x in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()][row]
    words = np.append(range_hashes(data, starts, ends), np.zeros(most, np.uint64))
    run, keys = np.zeros(len(starts), np.uint64), []
    for k in range(most):
        run = run * np.uint64(BASE) + mixed(words[k:k + len(starts)] + np.uint64(k + 1))
        keys.append(mixed(run ^ salts))
    own = place - bounds[row] < batch.column("own").to_numpy()[row]
    return Words(data, starts, ends, row, np.where(own, bounds[row + 1] - place, 0), keys)


def known(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - BITMAP_WIDTH)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, where one of each stands, and the sums of their counts."""
    order = np.argsort(keys)
    heads = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0])[:len(keys)])
    sums = np.add.reduceat(counts[order], heads) if len(heads) else np.zeros(0, np.int64)
    return keys[order[heads]], order[heads], sums


def packed(keys: np.ndarray, counts: np.ndarray, least: int) -> pa.RecordBatch:
    """Counts by key, one row for each part of the keys: 32 bits of a key, and its count up to ``least``."""
    keys, _, counts = summed(keys, counts)
    ends = np.searchsorted(keys >> np.uint64(64 - PART_WIDTH), np.arange(1 << PART_WIDTH), "right")
    rows = pa.record_batch({
        "part": np.arange(1 << PART_WIDTH, dtype=np.int32),
        "keys": binaries((keys >> np.uint64(32 - PART_WIDTH)).astype(np.uint32), ends),
        "counts": binaries(np.minimum(counts, least).astype(np.uint32), ends)})
    return rows.filter(pa.array(np.diff(ends, prepend=0) > 0))


def frequent_keys(dictionary: DataFrame, size: int, frequent: np.ndarray | None, least: int) -> np.ndarray:
    """A bitmap of the keys that phrases of ``size`` words have ``least`` times, at least.

    ``frequent``, the bitmap of shorter phrases, rules most others out beforehand.
    """
    bitmap = dictionary.sparkSession.sparkContext.broadcast(frequent)  # 2^BITMAP_WIDTH bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for part in text_slices(gathered(batches), "chunk", 16_000_000):
            words = words_in(part, size)
            taken = words.room >= size
            if bitmap.value is not None:
                shorter = known(words.keys[size - 2], bitmap.value)
                taken &= shorter & np.append(shorter[1:], False)
            taken = np.flatnonzero(taken)
            found, _, n = summed(words.keys[size - 1][taken], part.column("n").to_numpy()[words.row[taken]])
            keys.append(found)
            counts.append(n)
            held += len(found)
            if held >= KEYS_HELD:
                yield packed(np.concatenate(keys), np.concatenate(counts), least)
                keys, counts, held = [], [], 0
        if held:
            yield packed(np.concatenate(keys), np.concatenate(counts), least)

    def add(parts: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(parts.column(c).to_pylist()), np.uint32) for c in ("keys", "counts"))
        keys, _, counts = summed(keys, counts.astype(np.int64))
        bits = np.zeros(1 << BITMAP_WIDTH - PART_WIDTH, bool)
        bits[keys[counts >= least] >> np.uint32(32 + PART_WIDTH - BITMAP_WIDTH)] = True
        return pa.table({"part": parts.column("part")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    found = (dictionary.mapInArrow(count, "part int, keys binary, counts binary")
             .groupBy("part").applyInArrow(add, "part int, bits binary"))
    out = np.zeros((1 << PART_WIDTH, 1 << BITMAP_WIDTH - PART_WIDTH - 3), np.uint8)
    for row in found.collect():  # 2^BITMAP_WIDTH bits
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def counted(dictionary: DataFrame, frequent: np.ndarray) -> DataFrame:
    """lang, phrase, size and count f of the phrases whose key is in the bitmap ``frequent``."""
    bitmap = dictionary.sparkSession.sparkContext.broadcast(frequent)  # 2^BITMAP_WIDTH bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(gathered(batches), "chunk", 16_000_000):
            words = words_in(part, MOST_WORDS)
            for size, keys in enumerate(words.keys, 1):
                taken = np.flatnonzero((words.room >= size) & known(keys, bitmap.value))
                _, first, counts = summed(keys[taken], part.column("n").to_numpy()[words.row[taken]])
                picked = taken[first]
                lengths = words.ends[picked + size - 1] - words.starts[picked]
                phrases = binaries(words.data[spread(words.starts[picked], lengths)], np.cumsum(lengths))
                yield pa.record_batch({
                    "lang": part.column("lang").take(pa.array(words.row[picked])), "phrase": phrases.cast(pa.string()),
                    "size": np.full(len(picked), size, np.int32), "f": counts})

    return (dictionary.mapInArrow(run, "lang string, phrase string, size int, f long")
            .groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")))


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``MOST_WORDS`` words that occur ``least`` times in a language (lang,
    phrase, size, f), and the number of all words per language (lang, n)."""
    dictionary = stored(parse(docs), "chunks")
    frequent = None
    for size in range(1, MOST_WORDS + 1):
        found = frequent_keys(dictionary, size, frequent, least)
        frequent = found if frequent is None else frequent | found
    phrases = stored(counted(dictionary, frequent).where(F.col("f") >= least), "phrases")
    return phrases, dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``MOST_WORDS`` words with a >= ``least`` occurrences is cut in two; l and r
    are the occurrences of its parts, n all words of the language, and the score is 1000 * a * n
    / (l * r), rounded down, for the cut where it is lowest. Phrases that only occur inside a
    longer one are left out. Order: score, then a, both descending, then phrase.

    A null text is empty, a null language 'und'. Repeated rows count as often as they stand
    there. An empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, least)
    parts = phrases.select("lang", "phrase", "f")
    longer = phrases.where("size > 1").withColumn("w", F.split("phrase", " "))
    inner = longer.where("size > 2").select("lang", "f", F.explode(F.array(
        F.array_join(F.slice("w", F.lit(1), F.col("size") - 1), " "),
        F.array_join(F.slice("w", F.lit(2), F.col("size") - 1), " "))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    kept = longer.join(around, ["lang", "phrase"], "left").where("around is null or around < f")
    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), "w", "size", F.explode(
        F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    scored = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"])
              .join(parts.toDF("lang", "right", "r"), ["lang", "right"])
              .join(F.broadcast(totals), "lang")  # one row for each language
              .withColumn("score", F.expr("(cast(1000 as decimal(38, 0)) * a * n) div (cast(l as decimal(38, 0)) * r)")))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("c"))
    order = Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "c.l", "c.r", "n", "c.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language in the ``documents`` table."""
    return collocations(read_table(spark, folder, "documents"))
