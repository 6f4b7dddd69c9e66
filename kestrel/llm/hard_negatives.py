"""Hard negatives: for an anchor and each of its positives, the rows of other labels
that are nearly as similar to the anchor as the positive is.

Candidates are stored once as Parquet blocks along a Hilbert curve through the
vectors' most varying dimensions, so that a block holds similar vectors.  Each block
has a zone map: the least and greatest value of every dimension.  Interval arithmetic
turns a zone map into bounds of an anchor's scores in the block, and a block is passed
over if they lie outside the anchor's windows or below what was found before.  A window
reaches from ``lowest`` to ``highest`` percent of a positive's score.  Positives are
found first, among the rows of the anchor's label.

Scores are exact inner products of integers, each component x becoming
floor(``scale`` * x).  Higher scores come first, ties by smaller vec_id.

Neighbouring blocks form a section, and anchors are dealt into parts.  One task compares
a section with a part, of at most about ``SECTION_BYTES`` and ``PART_BYTES``, and returns
only the first rows for each window.  Neither blocks nor anchors pass through the driver.

Rows with a null label or vector, or with a null, infinite or NaN component, take no
part, nor do those with components so large that a score could pass ``LARGEST_SCORE``.  A
shorter vector counts as ending in zeros.  Exact repeated rows count once.  No rows,
no anchors or no positives give an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.text import written

SCALE = 256
BLOCK_ROWS = 4096
#: Sections of a table that is too small to fill as many of ``SECTION_BYTES``.
SECTIONS = 32
SECTION_BYTES, PART_BYTES = 32 << 20, 8 << 20
#: Anchors of a part that are compared with a block at a time.
ANCHORS_AT_ONCE = 1024
#: Percentages of a score are compared in 64 bits.
LARGEST_SCORE = 1 << 56
#: The curve's dimensions and bits for each make a key of at most 63 bits.
CURVE_DIMENSIONS, CURVE_BITS = 12, 5
#: Stands for a score where no row was found.
_NONE = -(1 << 62)

_BLOCK = "section bigint, ids binary, labels binary, vectors binary, are_anchors binary, low binary, high binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``cells``, whose values have
    ``bits`` bits (the transposition of Skilling, 2004)."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[k] = axis ^ swap
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in reversed(range(1, bits)):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit) & 1
    return key


def _matrix(lists: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of equal length, shorter ones followed by zeros."""
    lengths = np.diff(np.asarray(lists.offsets))
    values = np.asarray(lists.flatten(), np.float64)
    if (lengths == dimensions).all():
        return values.reshape(len(lists), dimensions)
    out = np.zeros((len(lists), dimensions))
    out[np.arange(dimensions) < lengths[:, None]] = values
    return out


def _read(data: bytes, kind: np.dtype | type = np.int64) -> np.ndarray:
    return np.frombuffer(data, kind)


def _blocks(rows: DataFrame, scale: int) -> tuple[DataFrame, int, np.dtype]:
    """The candidate blocks, written in the curve's order, and their vectors' dimensions and type."""
    ranges = (
        rows.select(F.posexplode("embedding").alias("at", "x"))
        .groupBy("at")
        .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.var_pop("x").alias("spread"), F.count("*").alias("n"))
        .collect()
    )  # one row for each dimension
    ranges.sort(key=lambda r: (-r["spread"], r["at"]))
    dimensions = max((r["at"] + 1 for r in ranges), default=1)
    on_curve = ranges[:CURVE_DIMENSIONS]
    places = [r["at"] for r in on_curve]
    low = np.array([r["low"] for r in on_curve], np.float64)
    width = np.array([r["high"] - r["low"] for r in on_curve], np.float64)
    width[width == 0] = 1
    limit = math.isqrt(LARGEST_SCORE // dimensions)
    largest = min(limit, 1 + max((scale * abs(r[side]) for r in ranges for side in ("low", "high")), default=0))
    kind = np.dtype(np.int16 if largest < 1 << 15 else np.int32 if largest < 1 << 31 else np.int64)
    section_rows = min(max((r["n"] for r in ranges), default=0) // SECTIONS, SECTION_BYTES // (kind.itemsize * dimensions))
    block_rows = max(1, min(BLOCK_ROWS, SECTION_BYTES // (kind.itemsize * dimensions)))
    section_blocks = max(1, section_rows // block_rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(2), dimensions)
            cells = np.minimum((vectors[:, places] - low) / width * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1)
            keys = hilbert_keys(cells, CURVE_BITS) if places else np.zeros(len(vectors), np.int64)
            whole = np.floor(vectors * scale)
            fits = (np.abs(whole) <= limit).all(1)
            packed = pa.array([v.tobytes() for v in whole[fits].astype(kind)], pa.binary())
            kept = batch.filter(pa.array(fits))
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1), pa.array(keys[fits]), packed, kept.column(3)],
                names=["vec_id", "label", "curve", "vector", "is_anchor"],
            )

    placed = rows.mapInArrow(place, "vec_id bigint, label bigint, curve bigint, vector binary, is_anchor boolean")
    order = ["curve", "vec_id", "label", "vector", F.desc("is_anchor")]
    ordered = placed.repartitionByRange("curve", "vec_id").sortWithinPartitions(*order)

    def block(number: int, held: list[tuple]) -> pa.RecordBatch:
        ids, labels, _, vectors, are_anchors = zip(*held)
        values = _read(b"".join(vectors), kind).reshape(len(held), -1)
        row = {
            "section": TaskContext.get().partitionId() << 32 | number // section_blocks,
            "ids": np.array(ids, np.int64).tobytes(),
            "labels": np.array(labels, np.int64).tobytes(),
            "vectors": values.tobytes(),
            "are_anchors": np.array(are_anchors, bool).tobytes(),
            "low": values.min(0).astype(np.int64).tobytes(),
            "high": values.max(0).astype(np.int64).tobytes(),
        }
        return pa.RecordBatch.from_pylist([row])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = 0, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[:4] == held[-1][:4]:
                    continue
                if len(held) == block_rows:
                    yield block(number, held)
                    number, held = number + 1, []
                held.append(row)
        if held:
            yield block(number, held)

    return written(ordered.mapInArrow(pack, _BLOCK), "candidate-blocks"), dimensions, kind


class _Zones:
    """The zone maps of a section's blocks."""

    def __init__(self, low: list[bytes], high: list[bytes]) -> None:
        # Single precision, widened to the next value outwards, still bounds each side.
        self.low = self._outwards(low, -np.inf)
        self.high = self._outwards(high, np.inf)

    @staticmethod
    def _outwards(sides: list[bytes], towards: float) -> np.ndarray:
        exact = [np.frombuffer(side, np.int64) for side in sides]
        near = [np.where(e.astype(np.float32) == e, e, np.nextafter(e.astype(np.float32), np.float32(towards))) for e in exact]
        return np.array(near, np.float32)

    def in_windows(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray, part: slice) -> np.ndarray:
        """Anchors by blocks: may a score lie in one of the anchor's windows?"""
        above, below = np.maximum(anchors, 0).astype(np.float64), np.minimum(anchors, 0).astype(np.float64)
        low, high = self.low[part].T.astype(np.float64), self.high[part].T.astype(np.float64)
        greatest, smallest = above @ high + below @ low, above @ low + below @ high
        slack = 1 + 1e-12 * (np.abs(greatest) + np.abs(smallest))  # rounding of the sums
        needed = np.zeros(greatest.shape, bool)
        for k in range(least.shape[1]):
            needed |= (greatest + slack >= least[:, k, None]) & (smallest - slack <= most[:, k, None])
        return needed


def _exact_type(anchors: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest type that holds every sum of products exactly."""
    longest = [math.sqrt((x.astype(np.float64) ** 2).sum(1).max(initial=0)) for x in (anchors, vectors)]
    largest = 1.001 * longest[0] * longest[1]  # no part of an inner product is larger
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


class _Found:
    """The first ``n`` rows of every window, by higher score and smaller id."""

    def __init__(self, least: np.ndarray, most: np.ndarray, n: int) -> None:
        self.least, self.most, self.n = least, most, n
        self.scores = np.full((least.size, n), _NONE)
        self.ids = np.zeros((least.size, n), np.int64)

    def wanted(self) -> np.ndarray:
        """The least score that can still enter each window."""
        return np.maximum(self.least, self.scores[:, -1].reshape(self.least.shape))

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        wanted = self.wanted()
        enters = (scores[:, None] >= wanted[anchors]) & (scores[:, None] <= self.most[anchors])
        row, k = np.nonzero(enters)
        windows, scores, ids = anchors[row] * self.least.shape[1] + k, scores[row], ids[row]
        changed = np.unique(windows)
        windows = np.concatenate([np.repeat(changed, self.n), windows])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        order = np.lexsort((ids, -scores, windows))
        windows = windows[order]
        place = np.arange(len(order)) - np.searchsorted(windows, windows)
        first = order[place < self.n]
        self.scores[changed], self.ids[changed] = scores[first].reshape(-1, self.n), ids[first].reshape(-1, self.n)


def _search(blocks: pa.Table, names: np.ndarray, labels: np.ndarray, anchors: np.ndarray, found: _Found, alike: bool) -> None:
    """Add to ``found`` the blocks' rows of the anchors' labels, or of others."""
    zones = _Zones(blocks["low"].to_pylist(), blocks["high"].to_pylist())
    for b in range(blocks.num_rows):
        needed = np.flatnonzero(zones.in_windows(anchors, found.wanted(), found.most, slice(b, b + 1)))
        ids, of = (_read(blocks[c][b].as_py()) for c in ("ids", "labels"))
        vectors = _read(blocks["vectors"][b].as_py(), anchors.dtype).reshape(len(ids), -1)
        if alike:
            same = np.isin(of, labels[needed])
            ids, of, vectors = ids[same], of[same], vectors[same]
        if not len(needed) or not len(ids):
            continue
        kind = _exact_type(anchors[needed], vectors)
        scores = anchors[needed].astype(kind) @ vectors.T.astype(kind)
        start, stop = 0, 64
        while start < len(ids):  # a few rows first, as they rule out most of the others
            part = scores[:, start:stop]
            least, most = found.wanted()[needed].min(1), found.most[needed].max(1)
            enters = (part >= least.astype(kind)[:, None]) & (part <= most.astype(kind)[:, None])
            enters &= (of[start:stop] == labels[needed, None]) == alike
            row, column = np.divmod(np.flatnonzero(enters), enters.shape[1])
            if alike:
                other = ids[start + column] != names[needed[row]]
                row, column = row[other], column[other]
            if len(row):
                found.add(needed[row], part[row, column].astype(np.int64), ids[start + column])
            start, stop = stop, 4 * stop


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    lowest: int = 80,
    highest: int = 100,
    scale: int = SCALE,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label (integers) and embedding.  The positives of an
    anchor are its first ``positives`` other rows of the same label.  For each of
    them the first ``negatives`` rows of other labels are returned whose score is
    from ``lowest`` to ``highest`` percent of the positive's.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    rows = vectors.where(F.col("label").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        "embedding",
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    blocks, dimensions, kind = _blocks(rows, scale)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, packed, are_anchors in zip(*(c.to_pylist() for c in batch.columns)):
                at = _read(are_anchors, bool)
                values = _read(packed, kind).reshape(-1, dimensions)[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_read(ids)[at]), pa.array(_read(labels)[at]), pa.array([v.tobytes() for v in values], pa.binary())],
                    names=["vec_id", "label", "vector"],
                )

    anchors = written(
        blocks.select("ids", "labels", "vectors", "are_anchors").mapInArrow(marked, "vec_id bigint, label bigint, vector binary"),
        "anchors",
    )
    parts = 1 + anchors.count() * kind.itemsize * dimensions // PART_BYTES
    # One number for each section; by a name of its own, as the blocks are joined with themselves.
    sections = F.broadcast(blocks.select(F.col("section").alias("section")).distinct())

    def compared(some: DataFrame, compare, schema: str) -> DataFrame:
        """What ``compare`` finds for each part of the anchors in each section."""
        dealt = some.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).crossJoin(sections)
        stored = blocks.select(
            "section", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")).alias("part"),
            "ids", "labels", "vectors", "low", "high",
        )
        return stored.groupBy("section", "part").cogroup(dealt.groupBy("section", "part")).applyInArrow(compare, schema)

    def pieces(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
        """Some anchors at a time, with their ids, labels and vectors."""
        table = table.sort_by("label")
        for k in range(0, table.num_rows, ANCHORS_AT_ONCE):
            piece = table.slice(k, ANCHORS_AT_ONCE)
            values = _read(b"".join(piece["vector"].to_pylist()), kind).reshape(-1, dimensions)
            yield piece, piece["vec_id"].to_numpy(), piece["label"].to_numpy(), values

    def together(found: list[list[np.ndarray]], names: list[str]) -> pa.Table:
        columns = [np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*found)] or [np.zeros(0, np.int64)] * len(names)
        return pa.table(dict(zip(names, columns)))

    def find_positives(section: pa.Table, part: pa.Table) -> pa.Table:
        out = []
        for _, ids, labels, values in pieces(part):
            everything = np.full((len(ids), 1), _NONE + 1)
            found = _Found(everything, -everything, positives)
            _search(section, ids, labels, values, found, alike=True)
            row, place = np.nonzero(found.scores != _NONE)
            out.append([ids[row], found.ids[row, place], found.scores[row, place]])
        return together(out, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(section: pa.Table, part: pa.Table) -> pa.Table:
        out = []
        for piece, ids, labels, values in pieces(part):
            of = np.full((2, len(ids), positives), -1, np.int64)
            for row, held in enumerate(piece["found"].to_pylist()):
                for slot, one in enumerate(held):
                    of[:, row, slot] = one["positive_id"], one["positive_score"]
            # A negative score has no window, or one that holds no number.
            least = np.where(of[1] < 0, LARGEST_SCORE * 2, -(-lowest * of[1] // 100))
            most = np.where(of[1] < 0, -2 * LARGEST_SCORE, highest * of[1] // 100)
            found = _Found(least, most, negatives)
            _search(section, ids, labels, values, found, alike=False)
            window, place = np.nonzero(found.scores != _NONE)
            names = ids[window // positives], of[0].ravel()[window], of[1].ravel()[window]
            out.append([*names, found.ids[window, place], found.scores[window, place]])
        return together(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    kinds = "anchor_id bigint, positive_id bigint, positive_score bigint"
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = (
        compared(anchors, find_positives, kinds)
        .withColumn("place", F.row_number().over(by_score))
        .where(F.col("place") <= positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    )
    with_positives = written(anchors.join(found, "vec_id"), "anchors-with-positives")
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        compared(with_positives, find_negatives, f"{kinds}, negative_id bigint, negative_score bigint")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
