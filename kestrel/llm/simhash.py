"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits.  Each shingle (three words in a row) casts
one vote for every bit with its XXH64; a bit is set where more than half of the
votes are.  Documents link where their fingerprints differ in at most two bits.

The index splits a fingerprint into two segments and holds each fingerprint once
under the value of either one.  Of two bits that differ, either at most one lies
in the first segment or none in the second.  So a search takes the Hamming ball
of radius one around its first segment and the very value of its second, fetches
what the index holds there, and compares whole fingerprints.  Only the
half of the ball that sets a bit is needed, since the other document of a pair
finds those that clear one.

Many near copies of one long text share a segment, and comparing them one by one
would grow with the square of their number.  Where the index holds more than
``CROWDED`` fingerprints under one value, everything that looks there is linked
in another exact way: each takes every fingerprint one bit away from its own, and
all that meet at such a point differ in at most two bits.  At most 65 can meet.

Only different fingerprints are searched; documents that share one are alike
already.  Null, empty and blank texts have the fingerprint zero, which links like
any other.  Texts of any length are read whole, in bounded memory.  Repeated rows
count once each and share their result.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.text import written
from kestrel.operators.relational import is_small

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DIFFERENT_BITS = 2
SEGMENT_BITS = 32
#: Fingerprints under one segment value that a search compares one by one.
CROWDED = 64
#: Shingles whose votes are counted at a time.
VOTES_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The unsigned 64-bit fingerprint of one text."""
    data = (text or "").encode("utf-8", "replace").lower()
    words = data.split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    spaced = b" ".join(words)
    last = ends[SHINGLE_WORDS - 1 :].tolist() or [len(spaced)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(last), VOTES_AT_ONCE):
        part = zip(first[k : k + VOTES_AT_ONCE], last[k : k + VOTES_AT_ONCE])
        hashes = np.array([digest(spaced[i:j], HASH_SEED) for i, j in part], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(last)).tobytes(), "big")


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and the signed 64-bit ``fingerprint`` of each document's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    ids = docs.select("doc_id").schema
    return docs.select("doc_id", "text").mapInArrow(run, ids.add("fingerprint", "long"))


def _segments(mark: Column) -> tuple[Column, Column]:
    return F.shiftrightunsigned(mark, SEGMENT_BITS), mark.bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))


def _index(marks: DataFrame) -> DataFrame:
    """Each fingerprint under the value of either segment."""
    values = F.array(*_segments(F.col("fingerprint")))
    return marks.select("fingerprint", F.posexplode(values).alias("segment", "value"))


def _searches(marks: DataFrame) -> DataFrame:
    """The segment values under which each fingerprint looks for others."""
    first, second = _segments(F.col("mark"))
    bits = F.array(*(F.lit(1 << k) for k in range(SEGMENT_BITS)))
    ball = F.transform(F.filter(bits, lambda b: first.bitwiseAND(b) == 0), lambda b: first.bitwiseOR(b))
    looked = F.concat(
        F.array(F.struct(F.lit(0).alias("segment"), first.alias("value"))),
        F.array(F.struct(F.lit(1).alias("segment"), second.alias("value"))),
        F.transform(ball, lambda v: F.struct(F.lit(0).alias("segment"), v.alias("value"))),
    )
    return marks.select(F.col("fingerprint").alias("mark")).select("mark", F.inline(looked))


def _meeting_links(marks: DataFrame) -> DataFrame:
    """Links of fingerprints that are at most one bit away from a common point."""
    mark = F.col("fingerprint")
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << k).cast("long") for k in range(63)), F.lit(-(1 << 63)))
    points = marks.select(mark, F.explode(F.transform(flips, lambda b: mark.bitwiseXOR(b))).alias("point"))
    met = points.groupBy("point").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    return met.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b").distinct()


def close_fingerprints(marks: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that join all ``fingerprint`` values at most two bits apart.

    ``marks`` holds different values.  Every link is a true one; a pair without a
    link of its own is joined through others.
    """
    index = _index(marks)
    searches = _searches(marks)
    full = index.groupBy("segment", "value").count().where(F.col("count") > crowded).drop("count")
    full = written(full, "crowded-segments")
    side = F.broadcast(full) if is_small(full) else full
    place = ["segment", "value"]
    apart = F.bit_count(F.col("mark").bitwiseXOR(F.col("fingerprint")))
    found = (
        searches.join(side, place, "left_anti")
        .join(index, place)
        .where((apart > 0) & (apart <= MAX_DIFFERENT_BITS))
        .select(F.col("mark").alias("a"), F.col("fingerprint").alias("b"))
    )
    rest = searches.join(side, place, "left_semi").select(F.col("mark").alias("fingerprint")).distinct()
    return found.union(_meeting_links(rest))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (signed) and component_id, the smallest doc_id that
    links lead to, for every row of ``docs`` (doc_id, text)."""
    marked = written(with_fingerprints(docs), "fingerprints")
    marks = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "different-fingerprints")
    nodes = connected_components(close_fingerprints(marks.select("fingerprint")))
    grouped = marks.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = grouped.join(least, "component").select("fingerprint", "component_id")
    return marked.join(written(classes, "fingerprint-classes"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
