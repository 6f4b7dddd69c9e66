"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Texts are read as lower-cased UTF-8 bytes, with every run of characters other
than letters and digits taken as one space.  The n-grams of 4 to 6 bytes fall
into 2^20 hash buckets.  From a bounded labelled sample Spark counts, for each
bucket, the toxic and clean documents that hold it; the buckets that separate
them best become features, each worth its log-count ratio, and a logistic
regression weighs them.  A text's score depends on which features occur
anywhere in it, so one toxic passage in a long text counts in full.

Null and empty texts hold no feature and get the score of the intercept.  If
only one label occurs, every score is near it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import ngram_hashes, slices, text_bytes, with_columns, word_table, written

SIZES = (4, 5, 6)
BUCKET_BITS = 20
#: Labelled documents of each label that the model learns from, about.
DOCS_PER_LABEL = 4_000
MAX_FEATURES = 4_096
#: Documents that must hold a feature at least, and how many standard errors
#: its frequencies among toxic and clean documents must lie apart.
MIN_DOCS = 4
MIN_ERRORS = 4

#: Separators are 0 here; letters are lower-cased.
TABLE = word_table(
    bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True
)


@dataclass(frozen=True)
class ToxicityModel:
    """``feature`` gives each bucket's feature from 1, or 0; ``weights`` their worth."""

    feature: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, buckets = occurrences(texts, self.feature > 0)
        total = np.bincount(rows, self.weights[self.feature[buckets]], len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -30, 30)))


def occurrences(texts: pa.Array, wanted: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each n-gram that a text holds, once for each pair."""
    data, offsets = text_bytes(texts)
    letters = TABLE[data]
    kept = np.ones(len(letters), bool)
    kept[1:] = (letters[1:] != 0) | (letters[:-1] != 0)
    places = np.concatenate([[0], np.cumsum(kept)])[offsets]
    letters = letters[kept].astype(np.uint64)
    found = []
    for n in SIZES:
        buckets = (ngram_hashes(letters, n) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        at = np.arange(len(buckets)) if wanted is None else np.flatnonzero(wanted[buckets])
        row = np.searchsorted(places, at, side="right") - 1
        whole = at + n <= places[row + 1]
        found.append((row[whole] << BUCKET_BITS) | buckets[at[whole]])
    pairs = np.unique(np.concatenate(found))
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def learn(docs: DataFrame, labels: DataFrame, per_label: int = DOCS_PER_LABEL) -> ToxicityModel:
    """A model of ``labels`` (doc_id, toxic) from about ``per_label`` documents of each label."""
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    sizes = dict(map(tuple, known.groupBy("toxic").count().collect()))
    toxic_share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if len(sizes) < 2:
        logit = float(np.clip(np.log(max(toxic_share, 1e-9) / max(1 - toxic_share, 1e-9)), -9, 9))
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.int16), np.zeros(1), logit)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, per_label / sizes[1]).otherwise(per_label / sizes[0])
    chosen = known.where(draw < share)
    sample = written(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"),
        "toxicity-sample",
    )
    seen = dict(map(tuple, sample.groupBy("toxic").count().collect()))
    n_toxic, n_clean = seen.get(1, 0), seen.get(0, 0)
    rate = {1: F.col("toxic") / max(1, n_toxic), 0: F.col("clean") / max(1, n_clean)}
    overall = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    error = F.sqrt(overall * (1 - overall) * (1 / max(1, n_toxic) + 1 / max(1, n_clean)))
    best = (
        sample.mapInArrow(_document_counts, "bucket int, toxic long, clean long")
        .groupBy("bucket")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= MIN_DOCS)
        .withColumn("errors", F.try_divide(F.abs(rate[1] - rate[0]), error))
        .where(F.col("errors") > MIN_ERRORS)
        .orderBy(F.desc("errors"), "bucket")
        .limit(MAX_FEATURES)
        .toPandas()
    )
    feature = np.zeros(1 << BUCKET_BITS, np.int16)
    feature[best["bucket"].to_numpy(np.int64)] = np.arange(1, len(best) + 1)
    toxic = (best["toxic"].to_numpy() + 1) / (n_toxic + 2)
    clean = (best["clean"].to_numpy() + 1) / (n_clean + 2)
    ratios = np.concatenate([[0], np.log(toxic / clean)])
    rows = sample.mapInArrow(_held_features(feature), "toxic int, held array<int>").toPandas()
    weights, intercept = _fit(rows["held"].tolist(), rows["toxic"].to_numpy(float), ratios)
    sampled = np.log(max(1, n_toxic) / max(1, n_clean))
    prior = np.log(toxic_share / (1 - toxic_share))
    return ToxicityModel(feature, weights, float(intercept + prior - sampled))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents of this task hold each bucket."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in slices(batches):
        rows, buckets = occurrences(batch.column("text"), None)
        toxic = np.asarray(batch.column("toxic"))[rows]
        for label in (0, 1):
            counts[label] += np.bincount(buckets[toxic == label], minlength=1 << BUCKET_BITS)
    held = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(held, pa.int32()), pa.array(counts[1][held]), pa.array(counts[0][held])],
        ["bucket", "toxic", "clean"],
    )


def _held_features(feature: np.ndarray):
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, buckets = occurrences(batch.column("text"), feature > 0)
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(feature[buckets].astype(np.int32))
            )
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists], ["toxic", "held"])

    return held


def _fit(held: list, toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on features worth their ``ratios``, with an L2 penalty (Adam)."""
    row = np.repeat(np.arange(len(held)), [len(x) for x in held])
    column = np.concatenate([np.zeros(0, np.int64), *held]).astype(np.int64)
    value = ratios[column]
    weights, intercept = np.full(len(ratios), 0.05), 0.0
    mean, square = np.zeros(len(ratios) + 1), np.zeros(len(ratios) + 1)
    for step in range(1, 301):
        logits = np.bincount(row, value * weights[column], len(held)) + intercept
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic
        slope = np.bincount(column, value * error[row], len(ratios)) / len(held)
        slope = np.append(slope + 1e-4 * weights, error.mean())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - 5 * move[-1]
    return weights * ratios, float(intercept)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 (clean) to 1 (toxic), replacing a column of that name."""
    kept = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.scores(batch.column(text)))],
                [*batch.schema.names, "score"],
            )

    return kept.mapInArrow(rate, with_columns(kept.schema, "score double"))
