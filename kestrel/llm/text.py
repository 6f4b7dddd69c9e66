"""Vectorised text helpers for Arrow batches: slices, words and n-gram hashes.

Texts are handled as UTF-8 bytes.  All separators used here are ASCII, so a
word's bytes are the same whether it is cut from bytes or from characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kestrel.runtime import shared_work_dir

#: Bytes of text that one vectorised step takes; longer texts stand alone.
SLICE_BYTES = 1 << 20
#: Words hashed at a time, so that a very long text needs no more memory.
WORDS_AT_ONCE = 1 << 17

WHITESPACE = b" \t\n\x0b\x0c\r"


def word_table(separators: bytes, lower: bool) -> np.ndarray:
    """Byte to byte: separators become 0, and A-Z lower case if asked for."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = 255  # no byte of a text has this value
    table[list(separators)] = 0
    return table


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``max_bytes`` of text and at least one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(lengths, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offsets of each text in them; a null is empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word."""
    inside = table[data] != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalising steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _coefficients(n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def word_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """A 64-bit multilinear hash of each word, the same on every machine."""
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    weights = _coefficients(int((ends - starts).max()))
    for k in range(0, len(starts), WORDS_AT_ONCE):
        s, e = starts[k : k + WORDS_AT_ONCE], ends[k : k + WORDS_AT_ONCE]
        lengths = e - s
        at = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
        letters = table[data[place + np.repeat(s, lengths)]].astype(np.uint64)
        out[k : k + WORDS_AT_ONCE] = mixed(np.add.reduceat(letters * weights[place], at))
    return out


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on (shorter by ``n`` - 1)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    weights = _coefficients(n) | np.uint64(1)
    size = len(words) - n + 1
    total = words[:size] * weights[0]
    for k in range(1, n):
        total += words[k : k + size] * weights[k]
    return mixed(total)


def counts_per_text(data: np.ndarray, offsets: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text have their flag (one for each byte value) set."""
    total = np.concatenate([[0], np.cumsum(flags[data], dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stored in the shared work folder and read back, with no lineage."""
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(schema: StructType, added: str) -> StructType:
    """``schema`` followed by the columns ``added`` (DDL), for ``mapInArrow``."""
    return StructType([*schema.fields, *StructType.fromDDL(added).fields])
