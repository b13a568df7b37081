"""Token ids of a corpus in compact binary files.

Texts are encoded with a given tokenizer; the ids are written with one canonical
Huffman code for the whole corpus, made from the global counts of the ids, and
read back with a lookup table. Every document is a block of its own that can be
decoded alone, and within it every ``CHECKPOINT`` ids a bit offset is kept, so
that all stretches of a long document are decoded side by side.

A store is a folder with two parquet datasets: ``codes`` (token_id, bits), which
defines the canonical code, and ``blocks`` (part, doc_id, first, n_tokens, bits,
checkpoints), one row per document in ascending order of part and, within it,
of doc_id and ``first``, the position of its first id within the part.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankstar.llm.common import binaries, flat_bytes, read_table, spread, stored, text_slices
from bankstar.session import fresh_work_path

END_ID = 0
CHECKPOINT = 256
CODE_BITS = 16
KNOWN_PIECES = 1_200_000
TOKENIZER_FILE = "byte_bpe_50k.json"

_encoders: dict[str, "PieceEncoder"] = {}


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces already seen.

    A byte-level tokenizer always starts a new unit at a single space before a
    visible character. So a text may be cut there, and each distinct piece needs
    encoding once. Texts with other spacing, or with the string of a special token, which
    the tokenizer reads as that token, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([r"( [\pZ\pC\s])", "( $)", *special])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.starts_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_piece[[i for t, i in vocabulary.items() if t.startswith("Ġ")]] = True
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids, self.begin, self.length = (np.zeros(0, np.int64) for _ in range(3))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: list[str]) -> None:
        """Encodes pieces that follow a space, a hundred in one text, and keeps their ids."""
        if not pieces:
            return
        joined = ["".join(" " + p for p in pieces[i:i + 100]) for i in range(0, len(pieces), 100)]
        ids = np.concatenate([np.asarray(x, np.int64) for x in self.encode(joined)])
        begin = np.flatnonzero(self.starts_piece[ids])
        if len(begin) != len(pieces):
            raise ValueError("the tokenizer joins a space with what stands before it")
        self.slots.update(zip(pieces, range(len(self.begin), len(self.begin) + len(pieces))))
        self.begin = np.concatenate([self.begin, begin + len(self.ids)])
        self.length = np.concatenate([self.length, np.diff(np.append(begin, len(ids)))])
        self.ids = np.concatenate([self.ids, ids])

    def regular(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their count per text, for texts with single spaces before visible characters."""
        cut = pc.split_pattern(texts, " ")
        offsets = cut.offsets.to_numpy()
        coded = cut.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
        offsets = offsets - offsets[0]
        codes, pieces = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False)
        heads = codes[offsets[:-1]]
        inner = np.ones(len(codes), bool)
        inner[offsets[:-1]] = False
        used = np.zeros(len(pieces), bool)
        used[codes[inner]] = True
        if len(self.slots) > KNOWN_PIECES:
            self.forget()
        inside = pieces[used].tolist()
        self.learn([p for p in inside if p not in self.slots])
        slot = np.zeros(len(pieces), np.int64)
        slot[used] = np.fromiter(map(self.slots.__getitem__, inside), np.int64, len(inside))
        first = self.encode(pieces[heads].tolist())
        first_ids = np.concatenate([np.asarray(x, np.int64) for x in first])
        first_length = np.array([len(x) for x in first], np.int64)
        pool = np.concatenate([self.ids, first_ids])
        begin, length = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        begin[inner], length[inner] = self.begin[slot[codes[inner]]], self.length[slot[codes[inner]]]
        begin[offsets[:-1]] = len(self.ids) + np.cumsum(first_length) - first_length
        length[offsets[:-1]] = first_length
        return pool[spread(begin, length)], np.add.reduceat(length, offsets[:-1])

    def batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text's followed by the end id, and their count per text."""
        odd = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), np.int64)
        regular, whole = (np.flatnonzero(x) for x in (~odd, odd))
        ids = [np.zeros(0, np.int64)]
        if len(regular):
            got, counts[regular] = self.regular(texts.take(pa.array(regular)))
            ids.append(got)
        if len(whole):
            lists = self.encode(texts.take(pa.array(whole)).to_pylist())
            counts[whole] = [len(x) for x in lists]
            ids += [np.asarray(x, np.int64) for x in lists]
        order = np.concatenate([regular, whole])
        begin = np.empty(len(texts), np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order]
        out = np.full(counts.sum() + len(texts), END_ID, np.int64)
        out[spread(np.cumsum(counts + 1) - counts - 1, counts)] = np.concatenate(ids)[spread(begin, counts)]
        return out, counts + 1


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, n_tokens and the ids (little-endian, 16 bits where the vocabulary allows it)."""
    key = str(zlib.crc32(tokenizer_json.encode()))
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders[key] = PieceEncoder(tokenizer.value)
        encoder = _encoders[key]
        kind = id_type(len(encoder.starts_piece))
        for batch in text_slices(batches):
            ids, counts = encoder.batch(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": counts,
                                   "ids": binaries(ids.astype(kind), np.cumsum(counts))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def id_counts(encoded: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs: one small table of counts per task, added up by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in text_slices(batches, "ids"):
            got = np.bincount(flat_bytes(batch.column("ids"))[0].view(kind))
            total = got + np.pad(total, (0, len(got) - len(total))) if len(got) > len(total) else \
                total + np.pad(got, (0, len(total) - len(got)))
        at = np.flatnonzero(total)
        yield pa.record_batch({"id": at, "n": total[at]})

    rows = (encoded.select("ids").mapInArrow(run, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def code_lengths(counts: np.ndarray, limit: int = CODE_BITS) -> np.ndarray:
    """Bits per id of the best prefix code with at most ``limit`` bits; 0 where the count is 0.

    Package-merge: per bit level, the cheapest pairs of the level below are merged
    with the ids themselves; an id's length is the number of levels that take it.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(len(used) - 1).bit_length())
    leaves = np.sort(counts[used])
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(limit):
        both = np.concatenate([leaves, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(leaves))
        both = both[order]
        packages = both[:len(both) // 2 * 2].reshape(-1, 2).sum(1)
    take, bits = 2 * len(used) - 2, np.zeros(len(used), np.int64)
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        bits[:n] += 1
        take = 2 * (take - n)
    lengths[used[np.argsort(counts[used], kind="stable")]] = bits
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; they follow from the lengths alone."""
    codes = np.zeros(len(lengths), np.int64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths.max())
        sizes = 1 << (top - lengths[order])
        codes[order] = (np.cumsum(sizes) - sizes) >> (top - lengths[order])
    return codes


def write_bits(ids: np.ndarray, counts: np.ndarray, codes: np.ndarray, lengths: np.ndarray):
    """The documents' codes in 16-bit words (each document starts a word), the words per
    document, and each document's checkpoints with their number."""
    bits = lengths[ids]
    ends = np.cumsum(counts)
    run = np.cumsum(bits)
    before = np.concatenate([[0], run])[ends - counts]
    words = (run[ends - 1] - before + 15) // 16
    word_start = np.cumsum(words) - words
    inside = run - bits - np.repeat(before, counts)
    at = inside + np.repeat(word_start * 16, counts)
    shift = 48 - (at & 15) - bits
    value = codes[ids] << shift
    out = np.zeros(int(words.sum()) + 2, np.int64)
    for k in range(3):
        part = np.bincount((at >> 4) + k, (value >> (32 - 16 * k)) & 0xFFFF, len(out) + 2)
        out += part[:len(out)].astype(np.int64)
    marks = (counts + CHECKPOINT - 1) // CHECKPOINT
    picked = spread(np.zeros(len(counts), np.int64), marks) * CHECKPOINT + np.repeat(ends - counts, marks)
    return out[:-2].astype(">u2"), words, inside[picked].astype("<u4"), marks


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For every value of the next ``width`` bits, the id it starts with and that id's length."""
    if not lengths.any():
        return np.zeros(2, np.int64), np.zeros(2, np.int64), 1
    width = int(lengths.max())
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    ids = np.repeat(order, 1 << (width - lengths[order]))
    ids = np.pad(ids, (0, (1 << width) - len(ids)))
    return ids, lengths[ids], width


def read_bits(words: np.ndarray, word_start: np.ndarray, counts: np.ndarray, checkpoints: np.ndarray,
              table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """All ids of the documents: every checkpoint's stretch advances by one id per step."""
    symbol, length, width = table
    marks = (counts + CHECKPOINT - 1) // CHECKPOINT
    nth = spread(np.zeros(len(counts), np.int64), marks)
    left = np.minimum(CHECKPOINT, np.repeat(counts, marks) - nth * CHECKPOINT)
    put = np.cumsum(left) - left
    at = checkpoints.astype(np.int64) + np.repeat(word_start * 16, marks)
    words = np.concatenate([words.astype(np.int64), [0, 0, 0]])
    windows = (words[:-2] << 32) | (words[1:-1] << 16) | words[2:]
    order = np.argsort(-left, kind="stable")
    at, put, left = at[order], put[order], left[order]
    out = np.zeros(int(counts.sum()), np.int64)
    for step in range(int(left[0]) if len(left) else 0):
        n = int(np.searchsorted(-left, -step, "left"))
        here = at[:n]
        key = (windows[here >> 4] >> (48 - width - (here & 15))) & ((1 << width) - 1)
        out[put[:n] + step] = symbol[key]
        at[:n] += length[key]
    return out


def write_store(docs: DataFrame, path: str, tokenizer_json: str) -> None:
    """Encodes ``docs`` (doc_id, text) and writes a store below ``path``.

    A null text counts as empty and holds the end id alone. Rows that share a
    doc_id follow one another, the shorter first. Rows without a doc_id come first.
    An empty table gives an empty store.
    """
    spark = docs.sparkSession
    size = len(json.loads(tokenizer_json)["model"]["vocab"]) + 1024
    kind = id_type(size)
    encoded = stored(encode_texts(docs, tokenizer_json), "token-ids")
    lengths = code_lengths(id_counts(encoded, kind))
    codes = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(pa.table({"token_id": used, "bits": lengths[used]})).coalesce(1) \
        .write.parquet(path + "/codes")
    code = spark.sparkContext.broadcast((codes, lengths))
    parts = max(1, encoded.rdd.getNumPartitions())
    cuts = np.unique(encoded.agg(F.percentile_approx(
        "doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or [])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            counts = batch.column("n_tokens").to_numpy()
            words, sizes, marks, n_marks = write_bits(
                flat_bytes(batch.column("ids"))[0].view(kind).astype(np.int64), counts, *code.value)
            doc_id = batch.column("doc_id")
            part = np.searchsorted(cuts, pc.fill_null(doc_id, -1 << 63).to_numpy(), "left")
            yield pa.record_batch({"doc_id": doc_id, "n_tokens": counts,
                                   "bits": binaries(words, np.cumsum(sizes)),
                                   "checkpoints": binaries(marks, np.cumsum(n_marks)),
                                   "part": part.astype(np.int32)})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = 0
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            yield batch.append_column("first", pa.array(first + np.cumsum(counts) - counts))
            first += int(counts.sum())

    schema = "doc_id long, n_tokens long, bits binary, checkpoints binary, part int"
    (encoded.mapInArrow(pack, schema)
     .repartitionById(len(cuts) + 1, F.col("part"))
     .sortWithinPartitions("doc_id", "n_tokens", "bits")
     .mapInArrow(place, schema + ", first long")
     .write.option("compression", "none").parquet(path + "/blocks"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens (with the end
    id) and ids (little-endian unsigned 32-bit integers), decoded from the files."""
    code = spark.read.schema("token_id long, bits long").parquet(path + "/codes").toPandas()
    lengths = np.zeros(int(code["token_id"].max()) + 1 if len(code) else 0, np.int64)
    lengths[code["token_id"]] = code["bits"]
    table = spark.sparkContext.broadcast(decode_table(lengths))
    blocks = spark.read.schema("doc_id long, n_tokens long, bits binary, checkpoints binary, "
                               "part int, first long").parquet(path + "/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "bits"):
            counts = batch.column("n_tokens").to_numpy()
            words, offsets = flat_bytes(batch.column("bits"))
            marks, _ = flat_bytes(batch.column("checkpoints").cast(pa.large_binary()))
            ids = read_bits(words.view(">u2"), offsets[:-1] // 2, counts, marks.view("<u4"), table.value)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": counts,
                                   "part": batch.column("part"), "first": batch.column("first"),
                                   "ids": binaries(ids.astype("<u4"), np.cumsum(counts))})

    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = sizes.select(F.col("part"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (blocks.mapInArrow(run, "doc_id long, n_tokens long, part int, first long, ids binary")
            .join(F.broadcast(before), "part")  # one row for each part
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids"))


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer's definition; ``TOKENIZER_DIR`` names the folder where no path is given."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def corpus_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Writes ``docs`` to a new store and returns, from its files, each document's place,
    length and checksum: doc_id, start, n_tokens, ids_crc32."""
    path = fresh_work_path(docs.sparkSession, "llm", "token-store")
    write_store(docs, path, tokenizer_text(tokenizer_path))
    return read_store(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token store of the ``documents`` table, as place, length and checksum per document."""
    return corpus_tokens(read_table(spark, folder, "documents"))
