"""Remove lines that many documents repeat, reversibly and in increments.

A line's key is a 128-bit hash of the line stripped of ASCII white space at
both ends, with A-Z lower-cased; only lines of ``MIN_CHARS`` characters or more
have one.  A ``LineIndex`` holds

* ``references``: one row for each key and document holding it, the exact
  record, so that documents can be added and deleted;
* ``repeated``: the keys that at least ``min_docs`` documents hold, with their
  count and the document that keeps the line (the largest doc_id);
* ``filters``: one cuckoo filter of repeated keys for each of ``SHARDS`` shards.
  Keys that become repeated are inserted and keys that no longer are get
  deleted.  Only a shard whose filter is full gets a new one, twice as large.

``drop_repeated`` probes every line against the filter of its shard; the few lines
that pass are checked against the exact table.  Filters are broadcast by groups of
shards of about ``MAX_FILTER_BYTES``, each of which probes its own shards' lines.

A null text counts as one empty line.  Rows with a null doc_id are left as
they are.  Rows that repeat a doc_id count as one document.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.cuckoo import CuckooFilter
from kestrel.llm.text import WHITESPACE, slices, with_columns, written

MIN_CHARS = 40
MIN_DOCS = 5
SHARDS = 64
MAX_FILTER_BYTES = 64 << 20
#: Holds the keys to drop beside the caller's columns.
_DROP = "_keys_of_lines_to_drop"


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """The key of a line in UTF-8, or None if it is too short to have one."""
    line = line.strip(WHITESPACE)
    if len(line) < min_chars or (not line.isascii() and len(line.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line.lower())


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    min_docs: int


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """key and doc_id of every document's long lines, once for each document."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, rows = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                lines = (text or "").encode().split(b"\n")
                own = {line_key(line, min_chars) for line in lines} - {None}
                found += own
                rows += [row] * len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), batch.column("doc_id").take(pa.array(rows, pa.int64()))],
                ["key", "doc_id"],
            )

    known = docs.where("doc_id is not null").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return known.mapInArrow(keys, f"key binary, doc_id {kind}")


def index_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> LineIndex:
    """The index of all lines of ``docs``."""
    return _indexed(line_references(docs), None, min_docs)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after the arrival of ``docs``."""
    return _indexed(index.references.union(line_references(docs)), index, index.min_docs)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index after the deletion of the documents in ``doc_ids`` (doc_id)."""
    left = index.references.join(doc_ids, "doc_id", "left_anti").select("key", "doc_id")
    return _indexed(left, index, index.min_docs)


def _indexed(references: DataFrame, before: LineIndex | None, min_docs: int) -> LineIndex:
    references = written(references, "line-references")
    repeated = written(
        references.groupBy("key")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs),
        "repeated-lines",
    )
    keys = repeated.select("key", F.lit(True).alias("gained"))
    if before is None:
        changes, filters = keys, None
    else:
        lost = before.repeated.join(repeated, "key", "left_anti")
        changes = keys.join(before.repeated, "key", "left_anti").union(
            lost.select("key", F.lit(False))
        )
        filters = before.filters
    return LineIndex(references, repeated, _changed_filters(filters, changes, repeated), min_docs)


def _shard(key: F.Column) -> F.Column:
    return (F.crc32(key) % SHARDS).cast("int")


def _changed_filters(filters: DataFrame | None, changes: DataFrame, repeated: DataFrame) -> DataFrame:
    """The shards' filters after inserting gained keys and deleting lost ones.

    Those that can't take all gained keys are made anew from the ``repeated`` keys.
    """
    spark = changes.sparkSession
    filters = spark.createDataFrame([], "shard int, cells binary") if filters is None else filters

    def change(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        if len(old) and not len(new):
            return old
        keys = _numbers(new["key"])
        gained = new["gained"].to_numpy(bool)
        if not len(old):
            held = CuckooFilter.holding(keys[gained])
        else:
            held = CuckooFilter.from_bytes(old["cells"].iloc[0])
            for key in keys[~gained].tolist():
                held.remove(key)
            if not all(map(held.add, keys[gained].tolist())):
                held = None
        cells = None if held is None else held.to_bytes()
        return pd.DataFrame({"shard": [(old if len(old) else new)["shard"].iloc[0]], "cells": [cells]})

    def make(keys: pd.DataFrame) -> pd.DataFrame:
        held = CuckooFilter.holding(_numbers(keys["key"]), spare=2)
        return pd.DataFrame({"shard": [keys["shard"].iloc[0]], "cells": [held.to_bytes()]})

    changed = written(
        filters.groupBy("shard")
        .cogroup(changes.withColumn("shard", _shard(F.col("key"))).groupBy("shard"))
        .applyInPandas(change, "shard int, cells binary"),
        "line-filters",
    )
    full = [r["shard"] for r in changed.where("cells is null").select("shard").collect()]
    if not full:
        return changed
    keys = repeated.select("key", _shard(F.col("key")).alias("shard")).where(F.col("shard").isin(full))
    larger = keys.groupBy("shard").applyInPandas(make, "shard int, cells binary")
    return written(changed.where("cells is not null").union(larger), "line-filters")


def _numbers(keys: Iterable[bytes]) -> np.ndarray:
    """The first half of each key as a number."""
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _shard_groups(filters: DataFrame) -> list[list[int]]:
    """The shards in groups whose filters take about ``MAX_FILTER_BYTES`` together."""
    groups, size = [], MAX_FILTER_BYTES
    for shard, n in sorted(filters.select("shard", F.octet_length("cells")).collect()):
        if size + n > MAX_FILTER_BYTES:
            groups.append([])
            size = 0
        groups[-1].append(shard)
        size += n
    return groups


def _probed(references: DataFrame, filters: DataFrame) -> DataFrame:
    """Those of ``references`` whose key is in one of ``filters``."""
    shared = references.sparkSession.sparkContext.broadcast(dict(map(tuple, filters.collect())))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {shard: CuckooFilter.from_bytes(cells) for shard, cells in shared.value.items()}
        for batch in batches:
            keys = batch.column("key").to_pylist()
            numbers = _numbers(keys)
            shards = np.fromiter((zlib.crc32(key) % SHARDS for key in keys), np.int64, len(keys))
            passed = np.zeros(len(keys), bool)
            for shard in np.unique(shards).tolist():
                own = np.flatnonzero(shards == shard)
                if shard in held:
                    passed[own] = held[shard].contains(numbers[own])
            yield batch.filter(pa.array(passed))

    return references.mapInArrow(probe, references.schema)


def repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """doc_id and ``drop``, the keys of lines that the document must lose."""
    candidates = index.references.limit(0)
    for group in _shard_groups(index.filters):
        candidates = candidates.union(_probed(index.references, index.filters.where(F.col("shard").isin(group))))
    return (
        candidates.join(index.repeated, "key")
        .where("doc_id <> keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("drop"))
    )


def drop_repeated(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs``, which ``index`` covers, without repeated lines but in their keepers.

    Adds n_lines (before), n_dropped and kept_sha256 (of the text left, in
    lower-case hexadecimal), replacing columns of these names.
    """
    names = docs.drop("n_lines", "n_dropped", "kept_sha256").columns
    gone = repeated_lines(docs, index).withColumnRenamed("drop", _DROP)
    marked = docs.select(*names).join(gone, "doc_id", "left")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            n_lines, n_dropped, digests = [], [], []
            for row, gone in enumerate(batch.column(_DROP).to_pylist()):
                lines = (texts[row] or "").encode().split(b"\n")
                gone = set(gone or ())
                kept = [x for x in lines if line_key(x) not in gone] if gone else lines
                if len(kept) < len(lines):
                    texts[row] = b"\n".join(kept).decode()
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
                digests.append(hashlib.sha256(b"\n".join(kept)).hexdigest())
            columns = {name: batch.column(name) for name in names}
            columns |= {
                "text": pa.array(texts, pa.string()),
                "n_lines": pa.array(n_lines, pa.int64()),
                "n_dropped": pa.array(n_dropped, pa.int64()),
                "kept_sha256": pa.array(digests, pa.string()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    added = "n_lines long, n_dropped long, kept_sha256 string"
    return marked.mapInArrow(drop, with_columns(docs.select(*names).schema, added))
