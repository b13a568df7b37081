"""Language identification by prediction by partial matching (PPM).

For each language a sparse tree of byte contexts, up to ``DEEP`` bytes deep, holds how
often each byte followed each context. An unseen byte escapes to the next shorter
context, with the bytes already seen there excluded, so every context's
probabilities add up to one. The counts are frozen after learning; a text's code
length under each language is then exact, and the shortest one names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.llm.common import flat_bytes, id_remainder, read_table, spread, text_slices

UNKNOWN = "und"
DEEP = 4  # bytes of the longest contexts
SYMBOLS = 230  # byte values that texts can hold, capital letters A-Z apart
SAMPLE_BYTES = 500_000  # learned from for each language
PASSAGE = 500  # bytes; the sample is made of passages from everywhere in the texts
PIECE = 1_000_000  # bytes looked up at a time
HELD_OUT = 2
# A text is in none of the learned languages if it takes FOREIGN times the bits per byte of
# the nearest one's own texts, and at least FOREIGN_BITS. Of the bits above that,
# SHORT_BITS are allowed, because a few words prove nothing. Words with digits don't count:
# keys and numbers cost many bits in every language.
FOREIGN = 2.0
FOREIGN_BITS = 6.0
SHORT_BITS = 64
WITH_DIGITS = r"[^\x20\x09-\x0D]*[0-9][^\x20\x09-\x0D]*"


def sample_labelled(labelled: DataFrame, size: int = SAMPLE_BYTES) -> DataFrame:
    """lang and passage (bytes): about ``size`` bytes of each language, all where there are fewer.

    Passages are picked by a hash of document, language and position, so the pick is repeatable.
    """
    labelled = labelled.where("text is not null and lang is not null")
    share = labelled.groupBy("lang").agg(
        (F.lit(float(size)) / F.greatest(F.sum(F.octet_length("text")), F.lit(1))).alias("share"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = flat_bytes(batch.column("text"))
            pieces = -(-np.diff(offsets) // PASSAGE)
            row, at = np.repeat(np.arange(len(pieces)), pieces), spread(np.zeros_like(pieces), pieces)
            mixed = (batch.column("seed").to_numpy().view(np.uint64)[row]
                     + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            picked = (mixed >> np.uint64(11)) / 2.0 ** 53 < batch.column("share").to_numpy()[row]
            row, start = row[picked], (offsets[row] + at * PASSAGE)[picked]
            ends = np.minimum(start + PASSAGE, offsets[row + 1])
            yield pa.record_batch({"lang": batch.column("lang").take(pa.array(row)), "passage": pa.array(
                [data[a:b].tobytes() for a, b in zip(start, ends)], pa.binary())})

    return (labelled.join(F.broadcast(share), "lang")  # one row for each language, as in the model
            .select("lang", "text", "share", F.xxhash64("doc_id", "lang").alias("seed"))
            .mapInArrow(cut, "lang string, passage binary"))


def fold_table() -> np.ndarray:
    """Each byte's folded value: A-Z as a-z, all other bytes as they are."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    return fold


def lowest_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & np.uint64((1 << 8 * count) - 1)


def grams_of(data: np.ndarray, offsets: np.ndarray, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte from ``start`` to ``stop`` with the ``DEEP`` bytes before it, and its text's number.

    Packed into one number, the byte itself lowest. Spaces stand before every text.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, start, stop)))
    since = np.arange(start, stop) - offsets[text]
    low = max(0, start - DEEP)
    part = fold_table()[data[low:stop]].astype(np.uint64)
    part = np.concatenate([np.full(DEEP - (start - low), 32, np.uint64), part])
    grams = np.zeros(stop - start, np.uint64)
    for back in range(DEEP + 1):
        byte = part[DEEP - back:len(part) - back]
        grams |= np.where(since < back, np.uint64(32), byte) << np.uint64(8 * back)
    return grams, text


def position(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` stands in the sorted ``keys``, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTree:
    """Bits of every byte after every context of one language, one level for each depth.

    A level has the seen pairs of context and byte with their bits, and the seen contexts
    with the bits that an escape from them costs.
    """

    def __init__(self, passages: list[bytes]):
        data = np.frombuffer(b"".join(passages), np.uint8)
        grams, _ = grams_of(data, np.cumsum([0, *map(len, passages)]), 0, len(data))
        self.levels = []
        shorter_keys = shorter = None
        for depth in range(DEEP + 1):
            keys, counts = np.unique(lowest_bytes(grams, depth + 1), return_counts=True)
            contexts, first, kinds = np.unique(keys >> np.uint64(8), return_index=True, return_counts=True)
            below = np.full(len(keys), 1 / SYMBOLS) if shorter is None else \
                shorter[np.searchsorted(shorter_keys, lowest_bytes(keys, depth))]
            unseen = 1 - np.add.reduceat(below, first)
            escape = np.where(unseen > 1e-9, kinds, 0)
            total = np.add.reduceat(counts, first) + escape
            p = counts / np.repeat(total, kinds)
            back = np.where(escape > 0, escape / total / np.maximum(unseen, 1e-9), 1.0)
            self.levels.append((keys, -np.log2(p).astype(np.float32), contexts, -np.log2(back).astype(np.float32)))
            shorter_keys, shorter = keys, p
        self.usual = float((counts * -np.log2(p)).sum() / counts.sum())  # bits per byte of its own texts

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each gram after the bytes before it."""
        out, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for depth in range(DEEP, -1, -1):
            keys, bits, contexts, back = self.levels[depth]
            wanted = lowest_bytes(grams[open_], depth + 1)
            at, seen = position(keys, wanted)
            out[open_[seen]] += bits[at[seen]]
            open_, wanted = open_[~seen], wanted[~seen]
            at, seen = position(contexts, wanted >> np.uint64(8))
            out[open_[seen]] += back[at[seen]]
        out[open_] += np.log2(SYMBOLS)
        return out


class PpmModel:
    """A context tree for each language."""

    def __init__(self, samples: dict[str, list[bytes]]):
        self.languages = sorted(k for k, passages in samples.items() if any(passages))
        self.trees = [ContextTree(samples[k]) for k in self.languages]
        self.usual = np.array([tree.usual for tree in self.trees])

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text under each language; every text starts after spaces."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        for start in range(0, len(data), PIECE):
            grams, text = grams_of(data, offsets, start, min(start + PIECE, len(data)))
            distinct, which = np.unique(grams, return_inverse=True)
            for k, tree in enumerate(self.trees):
                out[:, k] += np.bincount(text, tree.bits(distinct)[which], len(out))
        return out


def learn(labelled: DataFrame, size: int = SAMPLE_BYTES) -> PpmModel:
    """A model of the languages in ``labelled`` (doc_id, text, lang), from a bounded sample.

    The sample holds about ``size`` bytes of a language.
    """
    samples: dict[str, list[bytes]] = {}
    for row in sample_labelled(labelled, size).toLocalIterator():
        samples.setdefault(row["lang"], []).append(bytes(row["passage"]))
    return PpmModel(samples)


def with_letters(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def best(model: PpmModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: whether its language can be told, the language with the shortest code
    length, that language's share, and its bits per byte."""
    data, offsets = flat_bytes(texts)
    told = with_letters(texts)
    bits = model.code_lengths(data, offsets)
    if not model.languages:
        nothing = np.zeros(len(texts))
        return told & False, nothing.astype(int), nothing, nothing
    language = bits.argmin(1)
    least = bits.min(1)
    share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
    return told, language, share, least / np.maximum(np.diff(offsets), 1)


def in_learned_language(model: PpmModel, texts: pa.Array) -> np.ndarray:
    """Whether each text has letters and a code length that a learned language explains.

    Where no language was learned, letters are enough.
    """
    if not model.languages:
        return with_letters(texts)
    words = pc.replace_substring_regex(texts, WITH_DIGITS, "")
    _, language, _, bits = best(model, words)
    above = bits - np.maximum(FOREIGN * model.usual[language], FOREIGN_BITS)
    return with_letters(texts) & (above * pc.binary_length(words).to_numpy(zero_copy_only=False) <= SHORT_BITS)


def predict(docs: DataFrame, model: PpmModel) -> DataFrame:
    """doc_id, lang_pred, score and bits_per_byte of each row of ``docs`` (doc_id, text).

    ``score`` is the share of the best language when all learned ones are equally
    likely beforehand. A text that is null or has no letter, and every text where no
    language was learned, gets ``und`` with score 0. Equal code lengths go to the
    language that comes first in code point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in text_slices(batches, limit=1_000_000):
            told, language, score, bits = best(shared.value, batch.column("text"))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array(names[np.where(told, language, -1)], pa.string()),
                "score": np.where(told, score, 0.0), "bits_per_byte": np.where(told, bits, 0.0)})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, bits_per_byte double")


def with_language(docs: DataFrame, model: PpmModel) -> DataFrame:
    """The rows of ``docs`` in a learned language, or with any letter where none was learned;
    all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [in_learned_language(shared.value, part.column("text"))
                    for part in text_slices([batch], limit=1_000_000)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them.

    Documents whose id has the remainder ``HELD_OUT`` are held out of learning.
    """
    docs = read_table(spark, folder, "documents")
    model = learn(docs.where(id_remainder(F.col("doc_id"), 4) != HELD_OUT))
    return predict(docs, model).select(
        "doc_id", (id_remainder(F.col("doc_id"), 4) == HELD_OUT).alias("held_out"),
        "lang_pred", "score", "bits_per_byte")
