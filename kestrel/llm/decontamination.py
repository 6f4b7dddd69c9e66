"""Find and remove benchmark passages in training documents.

Texts are normalised to words: A-Z lower-cased, every other ASCII character
but a-z and 0-9 a separator.  A benchmark item gives one window of ``n`` words
from each of its positions, or one shorter window if it has fewer words.  The
windows' hashes are broadcast; each document's windows are looked up in one
scan, without a shuffle, and every hash hit is verified word by word.

A benchmark larger than ``BLOCK_BYTES`` is split by item and the documents are
scanned once for each block, so the broadcast stays bounded.

Null and empty texts have no words and are never hit; an item without words
has no window; an item without an id marks words but is not listed; repeated
items count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import (
    ngram_hashes,
    slices,
    text_bytes,
    with_columns,
    word_bounds,
    word_hashes,
    word_table,
)

WINDOW_WORDS = 10
#: Bytes of benchmark text whose windows are broadcast at once.
BLOCK_BYTES = 32 << 20

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TABLE = word_table(SEPARATORS, lower=True)
HITS = "n_words long, hits array<struct<first:int,last:int>>, items array<string>"


class Windows:
    """The windows of some benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str | None, str | None]], n: int):
        data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
        starts, ends, firsts = word_bounds(data, offsets, TABLE)
        hashes = word_hashes(data, starts, ends, TABLE)
        self.found: dict[int, dict[int, tuple[bytes, set[str]]]] = {}
        for (item, _), low, high in zip(items, firsts[:-1], firsts[1:], strict=True):
            size = min(n, high - low)
            if not size:
                continue
            of_size = self.found.setdefault(int(size), {})
            for k, value in enumerate(ngram_hashes(hashes[low:high], size).tolist(), int(low)):
                words = normalised(data, starts[k : k + size], ends[k : k + size])
                of_size.setdefault((value, words), set()).update([item] if item else [])
        self.sieves = {size: _sieve(of_size) for size, of_size in self.found.items()}

    def scan(self, batch: pa.RecordBatch, text: str):
        """For each text: words, hit words (flags), start and end bytes, items found."""
        data, offsets = text_bytes(batch.column(text))
        starts, ends, firsts = word_bounds(data, offsets, TABLE)
        hashes = word_hashes(data, starts, ends, TABLE)
        hit = np.zeros(len(starts), bool)
        items: dict[int, set[str]] = {}
        for size, of_size in self.found.items():
            values = ngram_hashes(hashes, size)
            for k in np.flatnonzero(self.sieves[size][values >> np.uint64(44)]).tolist():
                row = int(np.searchsorted(firsts, k, side="right")) - 1
                if k + size > firsts[row + 1]:
                    continue
                words = normalised(data, starts[k : k + size], ends[k : k + size])
                known = of_size.get((int(values[k]), words))
                if known is not None:
                    hit[k : k + size] = True
                    items.setdefault(row, set()).update(known)
        return data, offsets, starts, ends, firsts, hit, items


def _sieve(keys) -> np.ndarray:
    """A flag for each value of a hash's upper 20 bits, to pass over most windows."""
    flags = np.zeros(1 << 20, bool)
    flags[np.array([value for value, _ in keys], np.uint64) >> np.uint64(44)] = True
    return flags


def normalised(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The words between the given bytes, joined by one space."""
    return b" ".join(
        TABLE[data[s:e]].tobytes() for s, e in zip(starts.tolist(), ends.tolist(), strict=True)
    )


def blocks(benchmark: DataFrame, n: int, block_bytes: int) -> Iterator[Windows]:
    """Windows of the benchmark, a bounded share of its items at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / block_bytes))
    for k in range(count):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k)
        yield Windows([tuple(row) for row in block.collect()], n)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = WINDOW_WORDS,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``.

    ``hits`` are the runs of words inside any occurring window (first and last
    word, from 0), in order and apart; ``items`` the ids with a window there.
    Columns of these names in ``docs`` are replaced.
    """
    found = docs.drop("n_words", "hits", "items")
    names = found.columns
    for windows in blocks(benchmark, n, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(windows)

        def scan(batches, shared=shared):
            for batch in slices(batches, text):
                *_, firsts, hit, items = shared.value.scan(batch, text)
                before = "hits" in batch.schema.names
                runs = []
                for row in range(batch.num_rows):
                    flags = hit[firsts[row] : firsts[row + 1]]
                    for run in batch.column("hits")[row].as_py() if before else ():
                        flags[run["first"] : run["last"] + 1] = True
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags, [0]])))
                    runs.append(
                        [
                            {"first": a, "last": b - 1}
                            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)
                        ]
                    )
                    if before:
                        items.setdefault(row, set()).update(batch.column("items")[row].as_py())
                added = [
                    pa.array(np.diff(firsts), pa.int64()),
                    pa.array(runs, pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()}))),
                    pa.array(
                        [sorted(items.get(r, ())) for r in range(batch.num_rows)],
                        pa.list_(pa.string()),
                    ),
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in names), *added],
                    [*names, "n_words", "hits", "items"],
                )

        found = found.mapInArrow(scan, with_columns(docs.select(*names).schema, HITS))
    return found


def hit_words() -> F.Column:
    """How many words the ``hits`` of ``find_passages`` hold."""
    return F.aggregate(
        "hits", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1
    )


def remove_documents(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those that hold any benchmark passage."""
    found = find_passages(docs, benchmark, n)
    return found.where(F.size("hits") == 0).select(*docs.columns)


def remove_passages(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with each benchmark passage cut out, from its first word to its last."""
    found = find_passages(docs, benchmark, n)
    names = found.drop("n_words", "hits", "items").columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, firsts = word_bounds(data, offsets, TABLE)
            texts = batch.column("text").to_pylist()
            for row, runs in enumerate(batch.column("hits").to_pylist()):
                if not runs:
                    continue
                parts, at = [], offsets[row]
                for run in runs:
                    parts.append(data[at : starts[firsts[row] + run["first"]]].tobytes())
                    at = ends[firsts[row] + run["last"]]
                texts[row] = b"".join([*parts, data[at : offsets[row + 1]].tobytes()]).decode()
            columns = {c: batch.column(c) for c in names} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return found.mapInArrow(cut, docs.select(*names).schema).select(*docs.columns)
