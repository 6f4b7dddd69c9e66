"""Exact Jaccard self-join of documents on word shingles, by a token-group matrix.

A document's set holds its distinct shingles of five words (one shorter shingle
if it has fewer).  Two documents link when their sets' Jaccard similarity is at
least 0.75.  The join returns the linked classes without listing all pairs:

1. Documents with equal sets collapse into one representative.
2. Min-hash bands propose a leader for each representative.  Proposals that
   prove linked join into classes, and classes at least half alike into *groups*.
3. The *token-group matrix* holds, for each group, the union of its members'
   rarest shingles.  A link needs a minimum of such shingles in common, so the
   matrix bounds what a document can share with any member of a group.
4. Only groups that reach the bound, and a document's own group if it holds
   several classes, are opened: blocks of their members are compared with blocks
   of documents by a product of exact token matrices.

Steps 3 and 4 miss no link, whatever step 2 has grouped.  Shingles that very
many documents share come last in the order of rarity, so common passages
hardly enter the matrix.  Shingles are compared as 64-bit hashes.

Null and empty texts have an empty set and link with nothing.  doc_id must be
an integer and unique; rows without one are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.text import (
    WHITESPACE,
    mixed,
    ngram_hashes,
    slices,
    text_bytes,
    word_bounds,
    word_hashes,
    word_table,
    written,
)

SHINGLE_WORDS = 5
#: Documents link when 100 * common >= PERCENT * union.
PERCENT = 75
#: Classes share a group from this similarity on, so that many variants of one
#: text, few of them linked, do not each need a group.
GROUP_PERCENT = 50
#: Rare shingles that a linked pair has in common at least, if its sets are large enough.
SHARED = 4
BANDS, BAND_HASHES = 10, 2
#: Bytes of text over which common shingles are counted at a time, how often one
#: must occur there and in all, and how many are told apart.
COUNT_BYTES, LOCAL_COUNT, COMMON_COUNT, MAX_COMMON = 8 << 20, 3, 48, 1 << 20
#: Documents of a group that are compared at once.
BLOCK_DOCS = 64
#: Documents whose ids are broadcast to fetch their shingles; more are joined.
MAX_BROADCAST_IDS = 1_000_000

TABLE = word_table(WHITESPACE, lower=True)
FACTORS = mixed(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in rising order, and their offsets."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_bounds(data, offsets, TABLE)
    words = word_hashes(data, starts, ends, TABLE)
    values = ngram_hashes(words, SHINGLE_WORDS)
    parts, sizes = [], []
    for low, high in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if high - low >= SHINGLE_WORDS:
            own = np.sort(values[low : high - SHINGLE_WORDS + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            own = ngram_hashes(words[low:high], high - low) if high > low else values[:0]
        parts.append(own)
        sizes.append(len(own))
    return np.concatenate([values[:0], *parts]), np.cumsum([0, *sizes])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a digest of the set, and min-hash bands of each document."""
    for batch in slices(batches):
        values, offsets = shingle_sets(batch.column("text"))
        full = np.flatnonzero(np.diff(offsets))
        bands = np.zeros((batch.num_rows, BANDS), np.uint64)
        for k, factor in enumerate(FACTORS if len(full) else ()):
            least = np.minimum.reduceat(values * factor, offsets[full])
            bands[full, k // BAND_HASHES] = mixed(bands[full, k // BAND_HASHES] + least)
        digests = [
            xxhash.xxh3_128_digest(values[a:b].tobytes())
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        ]
        places = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(np.diff(offsets), pa.int64()),
                pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(places, pa.array(bands.ravel().view(np.int64))),
            ],
            ["doc_id", "n_shingles", "digest", "bands"],
        )


def _common_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=COUNT_BYTES):
        values, counts = np.unique(shingle_sets(batch.column("text"))[0], return_counts=True)
        often = counts >= LOCAL_COUNT
        yield pa.RecordBatch.from_arrays(
            [pa.array(values[often].view(np.int64)), pa.array(counts[often], pa.int64())],
            ["shingle", "n"],
        )


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles in rising order, and about how many documents hold each."""
    found = (
        docs.select("text")
        .mapInArrow(_common_counts, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= COMMON_COUNT)
        .orderBy(F.desc("n"), "shingle")
        .limit(MAX_COMMON)
        .toPandas()
    )
    values = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], found["n"].to_numpy(np.int64)[order]


def rare_shingles(docs: DataFrame) -> DataFrame:
    """doc_id and shingle for the rarest shingles of each document.

    A set of n shingles gives n - ceil(0.75 n) + ``SHARED`` of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = shared.value
        for batch in slices(batches):
            values, offsets = shingle_sets(batch.column("text"))
            if not len(values):
                continue
            rank = np.zeros(len(values), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, values), len(common) - 1)
                rank = np.where(common[at] == values, counts[at], 0)
            chosen, sizes = [], np.diff(offsets)
            spare = sizes + (-PERCENT * sizes) // 100
            taken = np.minimum(sizes, spare + SHARED)
            for low, size, take in zip(offsets.tolist(), sizes.tolist(), taken.tolist(), strict=False):
                own = rank[low : low + size]
                if own.any():
                    chosen.append(low + np.argsort(own, kind="stable")[:take])
                else:
                    chosen.append(np.arange(low, low + take))
            rows = np.repeat(np.arange(len(sizes)), taken)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()).take(pa.array(rows)),
                    pa.array(values[np.concatenate(chosen)].view(np.int64)),
                ],
                ["doc_id", "shingle"],
            )

    return docs.select("doc_id", "text").mapInArrow(rare, "doc_id long, shingle long")


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values, offsets = shingle_sets(batch.column("text"))
        lists = pa.ListArray.from_arrays(
            pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64))
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), lists], ["doc_id", "shingles"]
        )


def sets_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id and shingles of the documents in ``ids`` (doc_id)."""
    ids = ids.distinct()
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return written(
        docs.select("doc_id", "text")
        .join(ids, "doc_id", "left_semi")
        .mapInArrow(_shingle_lists, "doc_id long, shingles array<long>"),
        "shingle-sets",
    )


def alike_among(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that may share a group, and whether they are linked."""
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)
    common = F.size(F.array_intersect("x", "y")).cast("long")
    union = F.size("x") + F.size("y") - common
    return (
        pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
        .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
        .where(100 * common >= GROUP_PERCENT * union)
        .select("a", "b", (100 * common >= PERCENT * union).alias("linked"))
    )


def _led_pairs(sets: DataFrame) -> DataFrame:
    """Each document with the smallest one in each of its min-hash bands."""
    banded = sets.select("doc_id", F.posexplode("bands").alias("band", "value"))
    leaders = banded.groupBy("band", "value").agg(
        F.min("doc_id").alias("b"), F.count("*").alias("n")
    )
    return (
        banded.join(leaders.where("n > 1").drop("n"), ["band", "value"])
        .where("doc_id <> b")
        .select(F.col("doc_id").alias("a"), "b")
        .distinct()
    )


def _grouped(sets: DataFrame, alike: DataFrame, found: DataFrame) -> DataFrame:
    """``sets`` with class_id and group_id, the smallest class that theirs is alike to."""
    classes = written(
        sets.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("class_id")
        ),
        "similar-classes",
    )
    led = classes.select(F.col("doc_id").alias("a"), "class_id")
    leaders = classes.select(F.col("doc_id").alias("b"), F.col("class_id").alias("leader"))
    chosen = (
        alike.where("not linked")
        .join(led, "a")
        .join(leaders, "b")
        .groupBy("class_id")
        .agg(F.min("leader").alias("leader"))
    )
    return classes.join(chosen, "class_id", "left").select(
        "doc_id", "n_shingles", "class_id", F.least("class_id", "leader").alias("group_id")
    )


def _beyond(n: str) -> str:
    """How many shingles of a set of size ``n`` are not among its rare ones, in SQL."""
    return f"greatest(0, ceil({PERCENT} * {n} / 100) - {SHARED})"


def _needed(n: str, m: str) -> str:
    """Rare shingles that linked sets of sizes ``n`` and ``m`` share at least, in SQL.

    What they have in common is either rare in both or, for one of them, beyond
    its rare shingles.
    """
    common = f"ceil({PERCENT} * ({n} + {m}) / {100 + PERCENT})"
    return f"{common} - greatest({_beyond(n)}, {_beyond(m)})"


def _opened_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """doc_id and ``other`` for each group that may hold a link of the document.

    Of two groups, the documents of the smaller one are held against the larger.
    """
    own = Window.partitionBy("shingle")
    repeated = rare_shingles(docs).withColumn("n", F.count("*").over(own)).where("n > 1")
    apart = written(
        repeated.select("doc_id", "shingle")
        .join(groups.drop("class_id", "n_classes"), "doc_id")
        .withColumn("first_group", F.min("group_id").over(own))
        .withColumn("last_group", F.max("group_id").over(own))
        .where("first_group <> last_group")
        .drop("first_group", "last_group"),
        "rare-shingles",
    )
    matrix = apart.select(
        "shingle",
        F.col("group_id").alias("other"),
        F.col("group_size").alias("other_size"),
        "least_set",
        "largest_set",
    ).distinct()
    low = f"greatest(least_set, ceil({PERCENT} * n_shingles / 100))"
    high = f"least(largest_set, 100 * n_shingles div {PERCENT})"
    return (
        apart.drop("least_set", "largest_set")
        .join(matrix, "shingle")
        .where("struct(group_size, group_id) < struct(other_size, other)")
        .groupBy("doc_id", "n_shingles", "other", "least_set", "largest_set")
        .agg(F.count("*").alias("shared"))
        .withColumns({"low": F.expr(low), "high": F.expr(high)})
        .where("low <= high")
        .where(
            f"shared >= least({_needed('n_shingles', 'low')}, {_needed('n_shingles', 'high')}) - 1"
        )
        .select("doc_id", "other")
    )


def _least_linked(
    linked: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of ``linked``, the smallest id reachable in it."""
    far = np.iinfo(np.int64).max
    while True:
        before = left
        right = np.minimum(right, np.where(linked, left[:, None], far).min(axis=0))
        left = np.minimum(left, np.where(linked, right, far).min(axis=1))
        if np.array_equal(before, left):
            return left, right


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document of two blocks with the smallest one it reaches by links there.

    One product of their token matrices finds the links; a row for each document,
    not for each link, keeps the classes the same.
    """

    def matrix(block: list[dict], tokens: np.ndarray) -> np.ndarray:
        held = np.zeros((len(block), len(tokens)), np.float32)
        for row, doc in enumerate(block):
            values = np.asarray(doc["shingles"], np.int64)
            at = np.minimum(np.searchsorted(tokens, values), len(tokens) - 1)
            held[row, at[tokens[at] == values]] = 1
        return held

    for batch in batches:
        a, b = [], []
        for k in range(batch.num_rows):
            left, right = batch.column("queries")[k].as_py(), batch.column("members")[k].as_py()
            tokens = np.intersect1d(
                np.concatenate([doc["shingles"] for doc in left]),
                np.concatenate([doc["shingles"] for doc in right]),
            )
            if not len(tokens):
                continue
            common = (matrix(left, tokens) @ matrix(right, tokens).T).astype(np.int64)
            sizes = [np.array([len(doc["shingles"]) for doc in block]) for block in (left, right)]
            union = sizes[0][:, None] + sizes[1] - common
            linked = 100 * common >= PERCENT * union
            ids = [np.array([doc["doc_id"] for doc in block]) for block in (left, right)]
            for own, least in zip(ids, _least_linked(linked, *ids), strict=True):
                a.extend(own[own != least].tolist())
                b.extend(least[own != least].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _links_across_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) between documents of different classes, and some within one.

    Queries and members meet in blocks of about ``BLOCK_DOCS`` documents, so no
    row stands for a single pair.
    """
    own = groups.where("n_classes > 1").select("doc_id", F.col("group_id").alias("other"))
    opened = written(_opened_groups(docs, groups).union(own), "opened-groups")
    counts = opened.groupBy("other").agg(F.count("*").alias("n"))
    members = groups.join(counts, groups["group_id"] == counts["other"], "left_semi")
    sets = sets_of(opened.select("doc_id").union(members.select("doc_id")), docs)

    def blocks(rows: DataFrame, size: str, name: str) -> DataFrame:
        block = F.expr(f"pmod(xxhash64(doc_id), ceil({size} / {BLOCK_DOCS}))")
        return (
            rows.select("other", "doc_id", block.alias("block"))
            .join(sets, "doc_id")
            .groupBy("other", "block")
            .agg(F.collect_list(F.struct("doc_id", "shingles")).alias(name))
            .drop("block")
        )

    queries = blocks(opened.join(counts, "other"), "n", "queries")
    others = blocks(members.withColumn("other", F.col("group_id")), "group_size", "members")
    return queries.join(others, "other").drop("other").mapInArrow(_compare_blocks, "a long, b long")


def similar_classes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    sketches = written(
        docs.mapInArrow(
            _sketches, "doc_id long, n_shingles long, digest binary, bands array<long>"
        ),
        "shingle-sketches",
    )
    firsts = (
        sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    )
    copies = written(
        sketches.select("doc_id", "n_shingles", "digest")
        .join(firsts, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")),
        "shingle-copies",
    )
    sets = copies.where("doc_id = first_id and n_shingles > 0").select("doc_id", "n_shingles")
    leads = written(_led_pairs(sketches.join(sets.select("doc_id"), "doc_id")), "led-pairs")
    alike = written(alike_among(leads, docs), "similar-pairs")
    links = alike.where("linked").select("a", "b")
    found = connected_components(links)
    groups = _grouped(sets, alike, found)
    classes = groups.groupBy("group_id", "class_id").agg(
        F.count("*").alias("n"),
        F.min("n_shingles").alias("least_set"),
        F.max("n_shingles").alias("largest_set"),
    )
    sizes = classes.groupBy("group_id").agg(
        F.sum("n").alias("group_size"),
        F.count("*").alias("n_classes"),
        F.min("least_set").alias("least_set"),
        F.max("largest_set").alias("largest_set"),
    )
    groups = written(groups.join(sizes, "group_id"), "similar-groups")
    more = written(_links_across_groups(docs, groups), "similar-pairs")
    if not more.isEmpty():
        found = connected_components(links.union(more))
    return copies.join(found.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of each class of similar documents."""
    others = similar_classes(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
