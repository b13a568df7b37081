"""Encoding and decoding with the byte-pair models of the sentencepiece library.

The library joins neighbouring pieces of a text, always those that make the best-scored
piece, the leftmost first. The same result follows without any order of joins: a row of
pieces is the encoding if and only if each two neighbours, joined on their own, fall back into
the same two. So the encoder goes through a text once. It takes the longest piece that an
Aho-Corasick automaton finds at a position and that its left neighbour allows, then shorter
ones. Where none is left it steps back and marks the position in a bitfield, so that no
position fails twice.

No piece goes on over a space that follows another character. So a text falls into units, a
word with the spaces before it, and workers remember the ids of units that they have seen.
"""

from __future__ import annotations

import codecs
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bankstar.llm.common import read_table, text_slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
UNIT = re.compile(f"{SPACE}*[^{SPACE}]*")
KNOWN_UNITS = 500_000
KNOWN_LENGTH = 64  # longer units are encoded each time
NEVER = float("inf")

codecs.register_error("each-byte", lambda error: ("�" * (error.end - error.start), error.end))

_models: dict[int, "PieceModel"] = {}


class PieceModel(dict):
    """The pieces of a model; as a dictionary, the ids (32-bit integers as bytes) of each unit."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        every = range(self.library.vocab_size())
        special = {i for i in every if self.library.is_control(i) or self.library.is_unknown(i)}
        byte_ids = [i for i in every if self.library.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model has no pieces for single bytes")
        self.first_byte = byte_ids[0]
        self.ids = {self.library.id_to_piece(i): i for i in every if i not in special and not self.library.is_byte(i)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that go on over a space")
        if max(map(len, self.ids)) > 63:
            raise ValueError("the model has pieces of over 63 characters")
        self.ranks = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.neighbours = {a + b for piece in self.ids for a, b in zip(piece, piece[1:])}
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.pieces.add_word(piece, len(piece))
        self.pieces.make_automaton()
        self.parts = [b""] * len(every)
        for piece, i in self.ids.items():
            self.parts[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(byte_ids):
            self.parts[i] = bytes([value])
        self.allowed = lru_cache(1 << 18)(self.stays_apart)

    def __missing__(self, unit: str) -> bytes:
        cuts = [0, *(i for i in range(1, len(unit)) if unit[i - 1:i + 1] not in self.neighbours), len(unit)]
        if len(cuts) > 2:  # no piece holds the characters on both sides of a cut
            found = b"".join(self[unit[a:b]] for a, b in zip(cuts, cuts[1:]))
        else:
            ids = array("i")
            for piece in self.split(unit):
                if piece in self.ids:
                    ids.append(self.ids[piece])
                else:
                    ids.extend(self.first_byte + b for b in piece.encode())
            found = ids.tobytes()
        if len(unit) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_UNITS:
                self.clear()
            self[unit] = found
        return found

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether joining ``left`` + ``right`` anew, character by character, gives just these two."""
        parts, rank = list(left + right), self.ranks.get
        ranks = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], NEVER)
        return parts == ([left, right] if left else [right])

    def split(self, text: str) -> list[str]:
        """The pieces of a text in which spaces are already written as in pieces."""
        # Bit n of an entry: a piece of n characters starts here. A single character always counts.
        sizes = array("Q", [2]) * len(text) + array("Q", [0])
        for end, size in self.pieces.iter(text):
            sizes[end - size + 1] |= 1 << size
        failed, allowed = bytearray(len(text) // 8 + 1), self.allowed
        pieces, tried, before, at = [], [], "", 0
        left = sizes[0]  # the sizes that are yet to try here
        while at < len(text):
            while left:
                size = left.bit_length() - 1
                left ^= 1 << size
                end = at + size
                piece = text[at:end]
                if not failed[end >> 3] >> (end & 7) & 1 and allowed(before, piece):
                    pieces.append(piece)
                    tried.append(left)
                    before, at, left = piece, end, sizes[end]
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(pieces.pop())
                before, left = pieces[-1] if pieces else "", tried.pop()
        return pieces

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, UNIT.findall(self.library.normalize(text))))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts first; a byte that is not part
        of a character becomes U+FFFD."""
        data = b"".join(map(self.parts.__getitem__, ids.tolist()))
        return data[data[:1] == b" ":].decode(errors="each-byte")


def model_of(data: bytes) -> PieceModel:
    key = zlib.crc32(data)
    if key not in _models:
        _models[key] = PieceModel(data)
    return _models[key]


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ids of each row of ``docs`` (doc_id, text), without begin or end ids.

    ``model`` is the content of a model file: byte-pair pieces, with pieces for single bytes. A
    null text is empty and has no ids. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model_of(shared.value)
        for batch in text_slices(batches):
            ids = [pieces.encode(text) for text in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the text of its column ``ids`` in place of that column."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    rest = encoded.drop("ids", "text")
    columns = rest.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model_of(shared.value)
        for batch in batches:
            ids = batch.column("ids")
            flat, bounds = ids.flatten().to_numpy(), np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
            texts = [pieces.decode(flat[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield batch.select(columns).append_column("text", pa.array(texts, pa.string()))

    return encoded.select(*columns, "ids").mapInArrow(run, rest.withColumn("text", F.lit("")).schema)


def model_file(path: str | None = None) -> bytes:
    """A model file's content; ``TOKENIZER_DIR`` names the folder where no path is given."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of ids, and digests of the ids and of the text decoded from them."""
    model = model_file()
    encoded = encode(read_table(spark, folder, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return decode(encoded, model).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
