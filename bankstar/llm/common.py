"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.session import fresh_work_path

# A word is a longest run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read back.

    Cuts the lineage: later stages reread the files, whatever executors are lost.
    """
    path = fresh_work_path(df.sparkSession, "llm", name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The lower-cased words of a text as an array; empty for null or blank text."""
    clean = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))),
                             r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.when(clean == "", F.array().cast("array<string>")).otherwise(
        F.split(clean, WORD_GAP))


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a fixed way to divide documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that each holds about ``limit`` bytes of text at most.

    Null texts become empty. A single longer text stays whole, in a batch of its own.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        kind = pa.large_binary() if pa.types.is_binary(batch.column(at).type) or \
            pa.types.is_large_binary(batch.column(at).type) else pa.large_string()
        column_values = pc.fill_null(batch.column(at).cast(kind), b"" if kind == pa.large_binary() else "")
        batch = batch.set_column(at, column, column_values)
        ends = np.cumsum(pc.fill_null(pc.binary_length(column_values), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all (large) strings or binaries in one array, and the offsets of each."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``data`` as binary values; ``ends`` are element positions."""
    offsets = np.concatenate([[0], ends]).astype(np.int32) * data.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the ranges (start, length), one range after another."""
    lengths = np.asarray(lengths, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column, width: int = 5) -> Column:
    """64-bit hashes of all runs of ``width`` lower-cased words of a text, in order.

    Empty where the text has fewer words.
    """
    def hashes(words: Column) -> Column:
        return F.when(F.size(words) >= width, F.transform(
            F.sequence(F.lit(0), F.size(words) - width),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])))

    return F.coalesce(bound(words_of(text), hashes), F.array().cast("array<bigint>"))
